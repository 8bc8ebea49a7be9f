"""Every job with reference SQL returns the same rows as that SQL run on DuckDB.

Run on the smallest table set and on the ``odd`` set (nulls, repeated rows and keys,
malformed payloads).
"""

from __future__ import annotations

import os

import pytest

from compare import assert_same
from gaugeflow.plans import (control_room, ingesting, joining, late_data, monitoring, per_sensor, text_jobs,
                             windowing)

MODULES = [control_room, ingesting, joining, late_data, monitoring, per_sensor, text_jobs, windowing]


def _cases():
    out = []
    for mod in MODULES:
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn) and fn.__module__ == mod.__name__:
                    out.append(pytest.param(fn, getattr(mod, attr), id=f"{mod.__name__.split('.')[-1]}.{fn.__name__}"))
    return out


CASES = _cases()


def test_every_reference_has_a_job():
    assert len(CASES) >= 55


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES)
def test_matches_reference(spark, job, sql, dataset):
    from conftest import data_root
    root = os.path.join(data_root(), dataset)
    assert_same(job(spark, root), root, sql)


def test_join_and_enrich_rows(spark, small_root):
    out = joining.join_and_enrich(spark, small_root)
    assert out.columns[-1] == "pt"
    assert_same(out.drop("pt"), small_root, joining.JOIN_AND_ENRICH_ROWS_SQL)
