"""Bands, thinned curves, shifts, sessions, as-of joins and raw folders on made-up runs."""

import math
import os
import random
import re

import numpy as np
import pytest

from evotrace.operators import scans
from evotrace.plans import activity, comparison, experiments, metric_files, populations, sql_functions
from evotrace.streaming import changelog

LINE_SCHEMA = "path string, line_no bigint, line string"


def entry(second, tick, payload, origin="<0.1.0>"):
    return f"2026-03-01 00:{second // 60:02}:{second % 60:02}.000 [info] {origin} <MEASUREMENT-{tick}> <STEP-1> [{payload}]"


@pytest.fixture
def tables(spark, tmp_path):
    """Writes console lines, given as path and text, as a tables folder."""
    def write(files):
        rows = [(f"/data/evo/logs/{path}", k, line) for path, lines in files.items() for k, line in enumerate(lines)]
        spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(f"{tmp_path}/console_lines.parquet")
        return str(tmp_path)
    return write


def test_thinned_curve_keeps_four_points_of_every_column(spark):
    rand = random.Random(1)
    curve = {t: float(rand.randint(-9, 9)) for t in sorted(rand.sample(range(5, 3000), 900))}
    frame = spark.createDataFrame([("a", t, v) for t, v in curve.items()], "series string, tick long, value double")
    for width in (1, 7, 100, 5000):
        row = comparison.thinned(frame, ["series"], width).first()
        first, last = min(curve), max(curve)
        columns = {}
        for t, v in curve.items():
            columns.setdefault((t - first) * width // (last - first + 1), []).append((t, v))
        kept = {f(c, key=k) for c in columns.values() for f, k in (
            (min, None), (max, None), (min, lambda p: (p[1], p[0])), (max, lambda p: (p[1], -p[0])))}
        assert list(zip(row.xs, row.ys)) == sorted(kept) and len(row.xs) <= 4 * width and row.points == len(curve)
    assert len(row.xs) == len(curve)


def test_band_equals_a_plain_bootstrap(spark):
    rand = random.Random(2)
    runs = [(s, f"run{k}", t, rand.uniform(-100, 0)) for s, n in (("a", 30), ("b", 1), ("c", 2)) for k in range(n)
            for t in range(3) if n < 30 or rand.random() < 0.9]
    best = spark.createDataFrame([*runs, ("d", "x", 0, -5.0), ("d", "y", 0, -5.0)],
                                 "series string, experiment string, tick long, value double")
    seeds = {(r.series, r.experiment): r.seed for r in best.selectExpr("series", "experiment", "xxhash64(series, experiment) AS seed").collect()}
    draws = {k: comparison.redraw_weights(np.array([seed]).view(np.uint64), 500)[0].tolist() for k, seed in seeds.items()}
    found = comparison.band(best, redraws=500).collect()
    assert len(found) == 10
    for row in found:
        runs_here = [r for r in best.collect() if (r.series, r.tick) == (row.series, row.tick)]
        means = []
        for k in range(500):
            many = sum(draws[r.series, r.experiment][k] for r in runs_here)
            if many:
                means.append(sum(draws[r.series, r.experiment][k] * r.value for r in runs_here) / many)
        means.sort()
        at = int(0.025 * len(means))
        assert row.experiments == len(runs_here)
        assert row.value == pytest.approx(sum(r.value for r in runs_here) / len(runs_here))
        assert (row.low, row.high) == (pytest.approx(means[at]), pytest.approx(means[-1 - at]))
        assert min(r.value for r in runs_here) <= row.low <= row.high <= max(r.value for r in runs_here)


def test_redraw_weights_are_poisson():
    weights = comparison.redraw_weights(np.arange(200, dtype=np.uint64), 2000)
    for k in range(5):
        assert (weights == k).mean() == pytest.approx(math.exp(-1) / math.factorial(k), abs=0.004)
    assert abs(np.corrcoef(weights[:50]) - np.eye(50)).max() < 0.12


@pytest.mark.parametrize("levels", [[(100, 40)], [(50, 40), (60, 10), (30, 25)], [(1, 5)], [(20, 7), (20, 300)]])
def test_shifts_are_found(spark, tables, levels):
    rand = random.Random(3)
    values = [level + rand.choice([-1, 0, 1]) for many, level in levels for _ in range(many)]
    lines = [entry(t, t, f"{{reproduction,{v}}}") for t, v in enumerate(values)]
    flat = [entry(t, t, "{reproduction,4}") for t in range(30)]
    found = activity.throughput_shifts(spark, tables({"2/run/n0/console.log": lines + lines[:0], "2/flat/n0/console.log": flat})).collect()
    ends = np.cumsum([many for many, _ in levels]).tolist()
    parts = sorted((r.segment, r.first_tick, r.last_tick, r.ticks) for r in found if r.experiment == "run")
    assert parts == [(k, b - many, b - 1, many) for k, (b, (many, _)) in enumerate(zip(ends, levels), 1)]
    assert [(r.segment, r.ticks, r.level) for r in found if r.experiment == "flat"] == [(1, 30, 4.0)]


def test_silence_of_exactly_the_limit_parts_sessions(spark, tables):
    lines = [f"2026-03-01 00:0{m}:{s}" for m, s in ((0, "00.000 a"), (0, "59.999 b"), (1, "59.998 c"), (2, "59.998 d"), (2, "30.000 late"))]
    rows = activity.node_activity_sessions(spark, tables({"1/r/n/console.log": lines[:3], "1/r/n/console.log.1": [lines[3], "no clock"]})).collect()
    assert sorted((r.lines, r.silent_ms) for r in rows) == [(1, 60000), (3, None)]


def test_last_known_value(spark):
    rand = random.Random(4)
    rows = [(rand.choice("ab"), rand.randint(-50, 400), rand.choice([None, None, 1.5, 2.5, 3.5]), k) for k in range(400)]
    frame = spark.createDataFrame(rows, "k string, t long, v double, id long")
    for row in scans.last_known(frame, ["k"], "t", "v", "seen", block=16).collect():
        before = [(t, v) for k, t, v, _ in rows if k == row.k and t <= row.t and v is not None]
        assert row.seen == (max(before)[1] if before else None)


def test_curves_from_sql(spark, tables):
    folder = tables({"1/a/n0/console.log": [entry(0, 1, "{x,4}"), entry(0, 1, "{x,6}", "<0.2.0>")], "1/b/n0/console.log": [entry(0, 1, "{x,1}")]})
    for reducer, value in (("min", 2.5), ("max", 3.5), ("mean", 3.0), ("sum", 5.5)):
        assert list(map(tuple, sql_functions.sql_metric_curve(spark, folder, "x", reducer).collect())) == [("1", 1, value)]
    assert spark.sql("SELECT * FROM metric_curve()").collect() == []
    with pytest.raises(Exception, match="unknown reducer Sum"):
        spark.sql("SELECT * FROM metric_curve('x', 'Sum')").collect()


def test_readings_are_upserted_batch_after_batch(spark, tmp_path):
    rand = random.Random(7)
    rows = [(f"/data/evo/results/s/e/h/n/p{k % 3}/fitness", k, f"{rand.randint(1, 40)},{k}") for k in range(300)]
    want = {}
    for path, k, line in rows:
        want[path, int(line.split(",")[0])] = (float(k), k)
    rand.shuffle(rows)
    table = str(tmp_path / "table")
    for batch, start in enumerate((0, 100, 200, 100)):      # the last one is a batch merged before
        metric_files.upsert_readings(spark.createDataFrame(rows[start:start + 100], LINE_SCHEMA), table, batch)
    found = changelog.read_current(spark, table, "path string, timestamp bigint, value double, line_no bigint").collect()
    assert {(r.path, r.timestamp): (r.value, r.line_no) for r in found} == want and len(found) == len(want)


def test_upsert_deals_many_readings_to_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("evotrace.sources.tables.TASK_ROWS", 50)
    path = "/data/evo/results/s/e/h/n/p/fitness"
    rows = [(path, i, f"{1000 + i // 2},{i}") for i in range(1000)]
    metric_files.upsert_readings(spark.createDataFrame(rows, LINE_SCHEMA), str(tmp_path / "t"), 0)
    stored = changelog.read_current(spark, str(tmp_path / "t"), "path string, timestamp bigint, value double, line_no bigint")
    assert sorted(r["value"] for r in stored.collect()) == list(range(1, 1000, 2))
    assert len(stored.inputFiles()) > 10


def test_summary_combines_entries_without_sorting_them(spark, tables):
    rand = random.Random(9)
    files, seen = {}, []
    for node, origin in (("n0", "<0.1.0>"), ("n0", "<0.2.0>"), ("n1", "<0.1.0>")):
        for _ in range(150):
            tick, best = rand.randint(3, 90), rand.choice([None, -rand.randint(1, 99)])
            seen.append((tick, best))
            payload = "{total_energy,1}" if best is None else f"{{best_fitness,{best}}}"
            files.setdefault(f"1/run/{node}/console.log", []).append(entry(tick, tick, payload, origin))
    folder = tables(files)
    lines = spark.read.parquet(f"{folder}/console_lines.parquet")
    lines.union(lines.limit(100)).write.parquet(f"{folder}/twice/console_lines.parquet")
    summary = experiments.experiment_summary(spark, f"{folder}/twice")
    last = max(t for t, _ in seen)
    final = max((b for t, b in seen if t == last and b is not None), default=None)
    assert list(map(tuple, summary.collect())) == [("1", "run", 2, 3, 450, min(t for t, _ in seen), last, len({t for t, _ in seen}),
                                                    final, max(b for _, b in seen if b is not None))]
    assert "SortAggregate" not in summary._jdf.queryExecution().sparkPlan().toString()


def test_metric_maps_are_gathered_in_small_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("evotrace.sources.tables.TASK_LINES", 4000)
    monkeypatch.setattr(populations, "written", lambda df, name: df)
    path = "/data/evo/monitor/1/mon/n0/console.log"
    rows = [(path, k, f"2026-03-01 00:{k // 600:02}:00.000 [info] <0.{k % 3}.0> [{{fight,{k}}},{{death,{k % 7}}},{{x,-1}}]")
            for k in range(20_000)]
    rows += [*rows[::40], (path, 20_000, "2026-03-01 00:00:00.000 [info] <0.9.0> []"), (path, 20_001, "no entry")]
    random.Random(3).shuffle(rows)
    spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(f"{tmp_path}/population_lines.parquet")
    maps = populations.population_metric_maps(spark, str(tmp_path))
    found = {(r.path, r.population): {k: (v.xs, v.ys) for k, v in r.metrics.items()} for r in maps.collect()}
    lines = {str(p): range(p, 20_000, 3) for p in range(3)}
    assert found == {(path, p): {"fight": ([k // 600 * 60 for k in ks], list(ks)),
                                 "death": ([k // 600 * 60 for k in ks], [k % 7 for k in ks])} for p, ks in lines.items()}
    assert re.search(r"hashpartitioning\(path#\d+, run#\d+L?, 6\)", maps._jdf.queryExecution().sparkPlan().toString())


def test_metric_names_are_counted_without_sorting_pairs(spark, tables):
    files = {f"1/{run}/n{node}/console.log": [
        entry(k % 60, k, f"{{best_fitness,-{k}}},{{x,{k}}},{{x,{k + node}}}" if k % 2 else "{X,.5}") for k in range(200)]
        for run, node in (("a", 0), ("a", 1), ("b", 0))}
    files["2/a/n0/console.log"] = [entry(0, 1, "{x,1}"), entry(0, 2, "{x,1-2},{y,3}"), entry(0, 3, "none"), "no entry"]
    folder = tables(files)
    lines = spark.read.parquet(f"{folder}/console_lines.parquet")
    lines.union(lines.limit(150)).write.parquet(f"{folder}/twice/console_lines.parquet")
    found = experiments.metric_name_catalog(spark, f"{folder}/twice")
    assert sorted(map(tuple, found.collect())) == [
        ("1", "X", 300, 2, 0.5, 0.5), ("1", "best_fitness", 300, 2, -199.0, -1.0), ("1", "x", 300, 2, 1.0, 200.0), ("2", "x", 1, 1, 1.0, 1.0)]
    assert "SortAggregate" not in found._jdf.queryExecution().sparkPlan().toString()
