"""Hand-derived answers on small trees of logs and metric files."""

import math

import pytest

from fixtures import (MEASUREMENT_LOGS, METRIC_FILES, POPULATION_LOG, THROUGHPUT_LOGS,
                      lines_table)
from evotrace.operators import entries as E
from evotrace.operators import points as PT
from evotrace.plans import console_charts as CC
from evotrace.plans import metric_files as MF
from evotrace.plans import populations as PO
from evotrace.plans import throughput as TP


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def logs(spark):
    copies = [("/logs/2/e1/n1/console.log", 1), ("/logs/2/e2/n1/console.log", 0)]
    return lines_table(spark, MEASUREMENT_LOGS, copies=copies)


def test_best_fitness_curve_means_experiment_maxima(logs):
    got = rows(CC.best_fitness_curve(logs, root="/logs"), "series", "tick", "value")
    assert got == [("10", 1, -3.0), ("2", 1, -6.0), ("2", 2, -9.0), ("2", 10, -1.5)]


def test_pooled_best_fitness_takes_the_overall_maximum(logs):
    got = rows(CC.best_fitness_pooled_curve(logs, root="/logs"), "series", "tick", "value")
    assert got == [("10", 1, -3.0), ("2", 1, -4.0), ("2", 2, -9.0), ("2", 10, -1.5)]


def test_energy_curves_pool_or_weight_experiments(logs):
    pooled = rows(CC.energy_pooled_curve(logs, root="/logs"), "series", "tick", "value")
    means = rows(CC.energy_mean_curve(logs, root="/logs"), "series", "tick", "value")
    assert pooled == [("10", 1, 50.0), ("2", 1, 250.0), ("2", 2, 110.0), ("2", 10, 90.0)]
    assert means == [("10", 1, 50.0), ("2", 1, 300.0), ("2", 2, 110.0), ("2", 10, 90.0)]


def test_rotated_logs_join_their_node(logs):
    got = rows(CC.best_fitness_curve(logs, root="/logs", layout=E.WITH_ROTATED),
               "series", "tick", "value")
    assert ("2", 1, (999.0 + -4.0) / 2) in got


def test_entries_keep_the_last_value_of_a_repeated_name(logs):
    e = E.accepted(logs, root="/logs").where("tick = 2").collect()
    assert len(e) == 1 and e[0]["metrics"] == {"best_fitness": -9.0, "total_energy": 110.0}


def test_bad_numbers_reject_the_whole_entry(spark):
    t = lines_table(spark, {"/r/s/e/n/console.log": (
        "2024-01-01 10:00:01.000 [info] <0.1.0> <MEASUREMENT-1> <STEP-1> "
        "[{best_fitness,-5.0},{migration,1-2}]\n"
        "2024-01-01 10:00:02.000 [info] <0.1.0> <MEASUREMENT-2> <STEP-2> "
        "[{best_fitness,-2.1e-02},{total_energy,3}]\n"
        "2024-01-01 10:00:03.000 [info] <0.1.0> <MEASUREMENT-3> <STEP-3> []\n"
        "2024-01-01 10:00:04.000 [info] <0.1.0> <MEASUREMENT-4> [{best_fitness,-1}]\n"
        "2024-01-01 10:00:05.000 [info] <0.1.0> <MEASUREMENT-5> <STEP-5> [{best_fitness,-7}")}
    )
    reasons = rows(E.reject_reasons(t, root="/r"), "line_no", "reason")
    assert reasons == [(0, "bad_number"), (1, "missing_best_fitness")]
    assert CC.best_fitness_curve(t, root="/r").count() == 0


def test_throughput_window_and_divisor(spark):
    t = lines_table(spark, THROUGHPUT_LOGS)
    got = rows(TP.throughput_curve(t, root="/runs"), "nodes_count", "value")
    assert got == [(2, 1.75), (10, 5.0)]
    per_exp = rows(TP.experiment_rates(t, root="/runs"), "nodes_count", "experiment", "value", "ticks")
    assert per_exp == [(2, "e1", 3.0, 3), (2, "e2", 0.5, 1), (10, "e1", 5.0, 1)]
    assert rows(E.non_numeric_series(t, root="/runs"), "series") == [("big",)]


@pytest.fixture(scope="module")
def metric_lines(spark):
    return lines_table(spark, METRIC_FILES, copies=[("/results/A/e1/h1/n1/p1/agents_count", 2)])


def test_min_fitness_rebases_before_the_floor(metric_lines):
    got = rows(MF.fitness_floor_curve(metric_lines, root="/results"), "series", "tick", "value")
    assert got == [("A", 0, -9999.0), ("A", 1, -50.0), ("A", 2, -20.0)]


def test_agents_panel_truncates_means(metric_lines):
    got = rows(MF.agents_panel(metric_lines, root="/results"), "series", "tick", "min_agents",
               "max_agents", "avg_agents", "total_agents")
    assert got == [("A", 0, 12, 35, 23, 37), ("A", 1, 8, 9, 9, 14),
                   ("A", 2, 0, 3, 1, 3), ("A", 3, 40, 40, 40, 40)]


def test_empty_populations_count_below_ten(metric_lines):
    got = rows(MF.empty_populations_curve(metric_lines, root="/results"), "series", "tick", "value")
    assert got == [("A", 0, 0), ("A", 1, 0), ("A", 2, 2), ("A", 3, 0)]


def test_population_timelines_keep_line_order_and_wrap(spark):
    t = lines_table(spark, POPULATION_LOG, copies=[("/monitor/m/mon_1/n0/console.log", 0)])
    got = {(r["population"], r["metric"]): (r["xs"], r["ys"])
           for r in PO.timelines(PT.points(t)).collect()}
    assert got == {
        ("101", "agents_count"): ([86398], [10.0]),
        ("101", "total_energy"): ([86398, 86398, 1], [100.0, 90.0, 80.0]),
        ("102", "migration"): ([86399], [2.0]),
        ("102", "total_energy"): ([86399], [70.0]),
    }


def test_export_round_trip(spark, tmp_path):
    t = lines_table(spark, POPULATION_LOG)
    pts = PO.energy_points(t)
    out = str(tmp_path / "export")
    PO.export_by_population(pts, out)
    back = PO.read_export(spark, out)
    cols = ["path", "population", "line_no", "metric", "epoch", "value"]
    assert rows(back, *cols) == rows(pts, *cols)
    assert sorted(p.name for p in (tmp_path / "export").iterdir() if p.is_dir()) == [
        "population=101", "population=102"]


def test_nan_fitness_is_dropped_not_compared(metric_lines):
    vals = [r["value"] for r in MF.fitness_floor_curve(metric_lines, root="/results").collect()]
    assert not any(math.isnan(v) for v in vals)
