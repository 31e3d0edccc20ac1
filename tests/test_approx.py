"""Approximate jobs against exact brute-force answers: ranks within the allowed error."""

import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from evotrace.operators import entries as E
from evotrace.plans import experiments as EX
from evotrace.plans import throughput as TP
from evotrace.sources.tables import CONSOLE_LINES, read_lines


def _rank_ok(values, got, q):
    n = len(values)
    s = sorted(values)
    allowed = max(1, 0.01 * n)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    return any(abs(r - target) <= allowed for r in ranks)


def test_best_fitness_quantiles_within_rank_error(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    got = EX.approx_best_fitness_quantiles(spark, tables).collect()
    m = EX.experiment_best(read_lines(spark, tables, CONSOLE_LINES)).collect()
    groups = defaultdict(list)
    for r in m:
        groups[(r["series"], r["tick"])].append(r["value"])
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r["series"], r["tick"])]
        assert r["experiments"] == len(vals)
        assert _rank_ok(vals, r["median_value"], 0.5)
        assert _rank_ok(vals, r["p90_value"], 0.9)


def test_throughput_quartiles_within_rank_error(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    got = TP.approx_throughput_quantiles(spark, tables).collect()
    rates = TP.experiment_rates(read_lines(spark, tables, CONSOLE_LINES)).collect()
    groups = defaultdict(list)
    for r in rates:
        groups[r["nodes_count"]].append(r["value"])
    for r in got:
        vals = groups[r["nodes_count"]]
        assert r["experiments"] == len(vals)
        for q, col in ((0.25, "q1"), (0.5, "q2"), (0.75, "q3")):
            assert _rank_ok(vals, r[col], q)


def test_distinct_islands_exact_for_small_counts(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    got = {r["series"]: (r["islands"], r["experiments"])
           for r in EX.approx_distinct_islands(spark, tables).collect()}
    e = E.accepted(read_lines(spark, tables, CONSOLE_LINES),
                   ["series", "experiment", "node", "origin"])
    exact = {r["series"]: (r["i"], r["x"]) for r in e.groupBy("series").agg(
        F.count_distinct("experiment", "node", "origin").alias("i"),
        F.count_distinct("experiment").alias("x")).collect()}
    assert set(got) == set(exact)
    for s, (i, x) in exact.items():
        gi, gx = got[s]
        for g, want in ((gi, i), (gx, x)):
            if want <= 100:
                assert g == want
            else:
                assert abs(g - want) <= math.ceil(0.05 * want)


def test_node_clock_drift_matches_exact_medians(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    got = {(r["series"], r["experiment"], r["node"]): r
           for r in EX.node_clock_drift(spark, tables).collect()}
    from evotrace.functions import columns as C
    e = E.accepted(read_lines(spark, tables, CONSOLE_LINES), [
        "series", "experiment", "node", "tick",
        F.unix_millis(C.utc_clock(F.col("clock_text"))).alias("ms")]).collect()
    ticks = defaultdict(list)
    nodes = defaultdict(lambda: defaultdict(list))
    for r in e:
        ticks[(r["series"], r["experiment"], r["tick"])].append(r["ms"])
        nodes[(r["series"], r["experiment"], r["node"])][r["tick"]].append(r["ms"])

    def median(vals):
        s = sorted(vals)
        return s[math.ceil(0.5 * len(s)) - 1]

    assert set(got) == set(nodes)
    for key, per_tick in nodes.items():
        offsets = [min(v) - median(ticks[(key[0], key[1], t)]) for t, v in per_tick.items()]
        r = got[key]
        assert r["ticks"] == len(offsets)
        assert r["max_abs_offset_ms"] == max(abs(o) for o in offsets)
        assert _rank_ok(offsets, r["median_offset_ms"], 0.5)
