"""Column expressions shared by the text operators that run without Python workers."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space that separates words.
SPACE = " \t\n\x0b\f\r"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text that is not null."""
    return let(F.btrim(text, F.lit(SPACE)), lambda x: F.when(
        x == "", F.array().cast("array<string>")).otherwise(F.split(x, r"[\x20\x09-\x0D]+")))


def replaced(text: Column, characters: str, by: str = "") -> Column:
    """The text with each of some characters replaced. One pass a character is still faster than
    ``translate``, which looks up every letter."""
    return functools.reduce(lambda x, c: F.replace(x, F.lit(c), F.lit(by)), characters, text)
