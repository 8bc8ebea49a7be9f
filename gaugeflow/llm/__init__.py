"""Preparation of text corpora for language-model training: cleaning, dedup, counting, packing."""
