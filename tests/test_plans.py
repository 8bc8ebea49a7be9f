"""Plan properties: no row-at-a-time Python, no window over all rows in one task, and
filters and column selections that reach the parquet scan."""

from __future__ import annotations

import re

import pytest

from gaugeflow.plans import ingesting, joining, late_data, monitoring, per_sensor, text_jobs, windowing

JOBS = [(m, n) for m in (ingesting, joining, late_data, monitoring, per_sensor, text_jobs, windowing)
        for n in dir(m) if callable(getattr(m, n)) and not n.startswith("_")
        and getattr(getattr(m, n), "__module__", "") == m.__name__ and n.upper() + "_SQL" in dir(m)]
# Jobs whose logic needs Python, always Arrow-batched.
ARROW_JOBS = {"running_top3", "udaf_mean_per_sensor"}


def plan_of(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize("mod,name", JOBS + [(per_sensor, "running_top3"), (ingesting, "keyed_process")],
                         ids=lambda x: getattr(x, "__name__", str(x)).split(".")[-1])
def test_no_row_at_a_time_python(spark, small_root, mod, name):
    plan = plan_of(getattr(mod, name)(spark, small_root))
    assert "BatchEvalPython" not in plan
    if name not in ARROW_JOBS:
        assert "ArrowEvalPython" not in plan and "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan


UNPARTITIONED = re.compile(r"Window \[.*windowspecdefinition\([^,()]*(ASC|DESC)")


@pytest.mark.parametrize("job", [late_data.lateness_classes, per_sensor.running_distinct_sensors,
                                 monitoring.global_threshold_alerts])
def test_global_scans_window_only_chunk_tables(spark, small_root, job):
    plan = plan_of(job(spark, small_root))
    lines = plan.splitlines()
    unpartitioned = [i for i, line in enumerate(lines) if UNPARTITIONED.search(line)]
    assert unpartitioned, "expected the carry over chunk totals"
    for i in unpartitioned:
        depth = len(lines[i]) - len(lines[i].lstrip(" :+-"))
        below = []
        for line in lines[i + 1:]:
            if len(line) - len(line.lstrip(" :+-")) <= depth:
                break
            below.append(line)
        # The only input of such a window is a small aggregate: one row per chunk.
        assert any("Aggregate" in b and "__chunk" in b for b in below[:4]), below[:4]


def test_filter_reaches_scan(spark, small_root):
    plan = plan_of(text_jobs.filter_word_lines(spark, small_root))
    assert re.search(r"PushedFilters: \[.*EqualTo\(line,flood\)", plan)


def test_per_sensor_scan_shuffles_once_before_window(spark, small_root):
    plan = plan_of(per_sensor.running_sum(spark, small_root))
    window_line = next(i for i, line in enumerate(plan.splitlines()) if "Window [sum" in line)
    below = plan.splitlines()[window_line + 1:window_line + 6]
    assert sum("Exchange" in b for b in below) == 1 and any("REPARTITION_BY_COL" in b for b in below)
