"""Laws the jobs must obey, checked on the small and dirty tables."""

import os

import pytest
from pyspark.sql import functions as F

from fixtures import MEASUREMENT_LOGS, lines_table
from evotrace.operators import entries as E
from evotrace.operators import readings as R
from evotrace.plans import console_charts as CC
from evotrace.plans import experiments as EX
from evotrace.plans import metric_files as MF
from evotrace.plans import populations as PO
from evotrace.sources.tables import CONSOLE_LINES, METRIC_LINES, read_lines


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def _as_dict(df, keys, value="value"):
    return {tuple(r[k] for k in keys): r[value] for r in df.collect()}


def test_result_does_not_depend_on_partitioning(spark, odd):
    lines = read_lines(spark, odd, CONSOLE_LINES)
    a = _as_dict(CC.best_fitness_curve(lines.repartition(1)), ["series", "tick"])
    b = _as_dict(CC.best_fitness_curve(lines.repartition(13, "line")), ["series", "tick"])
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) < 1e-9 for k in a)


def test_experiment_mean_never_exceeds_pooled_max(spark, odd):
    lines = read_lines(spark, odd, CONSOLE_LINES)
    mean = _as_dict(CC.best_fitness_curve(lines, layout=E.FIXED_DEPTH), ["series", "tick"])
    pooled = _as_dict(CC.best_fitness_pooled_curve(lines), ["series", "tick"])
    assert mean.keys() == pooled.keys()
    assert all(mean[k] <= pooled[k] + 1e-9 for k in mean)


def test_running_best_is_at_least_the_chart(spark, odd):
    chart = _as_dict(CC.best_fitness_chart(spark, odd), ["series", "tick"])
    running = _as_dict(EX.running_best_fitness_curve(spark, odd), ["series", "tick"])
    assert chart.keys() == running.keys()
    assert all(running[k] >= chart[k] - 1e-9 for k in chart)


def test_rotated_curve_covers_the_chart(spark, odd):
    chart = _as_dict(CC.best_fitness_chart(spark, odd), ["series", "tick"])
    rotated = _as_dict(CC.rotated_logs_best_fitness_curve(spark, odd), ["series", "tick"])
    assert set(chart) <= set(rotated)


def test_panel_statistics_are_ordered(spark, odd):
    for r in MF.agents_count_panel(spark, odd).collect():
        assert r["min_agents"] <= r["avg_agents"] <= r["max_agents"] <= r["total_agents"]


def test_single_experiment_curves_agree(spark):
    one = {k: v for k, v in MEASUREMENT_LOGS.items() if "/e1/" in k}
    lines = lines_table(spark, one)
    a = _as_dict(CC.best_fitness_curve(lines, root="/logs"), ["series", "tick"])
    b = _as_dict(CC.best_fitness_pooled_curve(lines, root="/logs"), ["series", "tick"])
    c = _as_dict(CC.energy_pooled_curve(lines, root="/logs"), ["series", "tick"])
    d = _as_dict(CC.energy_mean_curve(lines, root="/logs"), ["series", "tick"])
    assert a == b and c == d


def test_shifting_a_file_in_time_changes_nothing(spark, odd):
    lines = read_lines(spark, odd, METRIC_LINES)
    target = lines.select("path").where(F.col("path").endswith("/fitness")).first()["path"]
    parts = F.split("line", ",")
    shifted = lines.withColumn("line", F.when(
        (F.col("path") == target) & F.col("line").rlike(r"^\d+,"),
        F.concat((parts[0].cast("bigint") + 12345).cast("string"), F.lit(","),
                 F.array_join(F.slice(parts, 2, 100), ","))).otherwise(F.col("line")))
    keys = ["series", "tick"]
    assert _as_dict(MF.fitness_floor_curve(lines), keys) == _as_dict(MF.fitness_floor_curve(shifted), keys)
    cols = ["path", "second", "value"]
    before = R.file_seconds(R.last_per_timestamp(R.readings(lines).select(
        "path", "line_no", "timestamp", "value"))).select(*cols)
    after = R.file_seconds(R.last_per_timestamp(R.readings(shifted).select(
        "path", "line_no", "timestamp", "value"))).select(*cols)
    assert sorted(map(tuple, before.fillna(-1.0).collect())) == sorted(map(tuple, after.fillna(-1.0).collect()))


def test_time_to_target_is_monotone_in_the_target(spark, odd):
    low = _as_dict(EX.time_to_target(spark, odd, target=-800.0), ["series", "experiment"], "first_tick")
    high = _as_dict(EX.time_to_target(spark, odd, target=-300.0), ["series", "experiment"], "first_tick")
    for k, t in high.items():
        if t is not None:
            assert low[k] is not None and low[k] <= t


def test_metric_maps_nest_every_timeline(spark, odd):
    t = PO.population_timelines(spark, odd)
    nested = PO.metric_maps(t)
    assert nested.select(F.sum(F.size("metrics"))).first()[0] == t.count()


def test_require_clean_reports_the_first_bad_entry(spark):
    lines = lines_table(spark, {"/r/s/e/n/console.log": (
        "2024-01-01 10:00:01.000 [info] <0.1.0> <MEASUREMENT-1> <STEP-1> [{best_fitness,1-2}]")})
    with pytest.raises(E.RejectedEntries):
        E.require_clean(lines, root="/r")
    E.require_clean(lines_table(spark, {"/r/s/e/n/console.log": (
        "2024-01-01 10:00:01.000 [info] <0.1.0> <MEASUREMENT-1> <STEP-1> [{best_fitness,-2}]")}),
        root="/r")
