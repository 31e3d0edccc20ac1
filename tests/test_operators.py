"""Operators checked against brute-force versions and exact round trips."""

import random

import pandas as pd
from pyspark.sql import functions as F

from evotrace.operators import readings as R
from evotrace.operators import scans


def _random_series(seed, keys=3, n=400, gaps=True):
    rnd = random.Random(seed)
    rows = []
    for k in range(keys):
        order = rnd.sample(range(n * 3 if gaps else n), n)
        for o in order:
            rows.append((f"k{k}", o, rnd.choice([None, rnd.uniform(-5, 5)])))
    return rows


def test_running_max_matches_brute_force(spark):
    rows = _random_series(1)
    df = spark.createDataFrame(rows, "key string, o bigint, v double")
    got = scans.running_max(df, ["key"], "o", "v", "m", block=4, levels=2).toPandas()
    got_ex = scans.running_max(df, ["key"], "o", "v", "m", inclusive=False, block=16).toPandas()
    want = {}
    for key in {r[0] for r in rows}:
        best = None
        for _, o, v in sorted((r for r in rows if r[0] == key), key=lambda r: r[1]):
            before = best
            if v is not None:
                best = v if best is None else max(best, v)
            want[(key, o)] = (best, before)
    for r in got.itertuples():
        assert _same(r.m, want[(r.key, r.o)][0])
    for r in got_ex.itertuples():
        assert _same(r.m, want[(r.key, r.o)][1])
    assert len(got) == len(rows)


def test_previous_value_matches_brute_force(spark):
    rows = _random_series(2)
    df = spark.createDataFrame(rows, "key string, o bigint, v double")
    got = scans.previous_value(df, ["key"], "o", "v", "p", block=4, levels=2).toPandas()
    pdf = pd.DataFrame(rows, columns=["key", "o", "v"]).sort_values(["key", "o"])
    pdf["p"] = pdf.groupby("key")["v"].shift(1)
    want = {(r.key, r.o): r.p for r in pdf.itertuples()}
    assert len(got) == len(rows)
    for r in got.itertuples():
        assert _same(r.p, want[(r.key, r.o)])


def test_halo_windows_match_brute_force(spark):
    rows = [(k, o, v) for k, o, v in _random_series(3, gaps=False) if v is not None]
    df = spark.createDataFrame(rows, "key string, o bigint, v double")
    from pyspark.sql import Window
    h = scans.with_halo(df, "o", back=5, ahead=7, block=32)
    w = Window.partitionBy("key", "_scan_block").orderBy("o")
    out = (h.select("key", "o", "_own", F.sum("v").over(w.rangeBetween(-5, 7)).alias("s"))
           .where("_own").toPandas())
    full = spark.createDataFrame(rows, "key string, o bigint, v double")
    w2 = Window.partitionBy("key").orderBy("o").rangeBetween(-5, 7)
    want = {(r["key"], r["o"]): r["s"] for r in full.select("key", "o", F.sum("v").over(w2).alias("s")).collect()}
    assert len(out) == len(rows)
    for r in out.itertuples():
        assert abs(r.s - want[(r.key, r.o)]) < 1e-9


def test_upsert_any_split_and_replay_gives_the_same_table(spark):
    rnd = random.Random(5)
    rows = [(f"/f{rnd.randrange(3)}", rnd.randrange(20), rnd.uniform(0, 9), i) for i in range(300)]
    schema = "path string, timestamp bigint, value double, line_no bigint"
    whole = R.last_per_timestamp(spark.createDataFrame(rows, schema))
    table = spark.createDataFrame([], schema)
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    for i in range(0, len(shuffled), 70):
        batch = spark.createDataFrame(shuffled[i:i + 70], schema)
        table = R.merge_latest(table, batch)
        table = R.merge_latest(table, batch)  # a replayed batch changes nothing
    cols = ["path", "timestamp", "value", "line_no"]
    assert sorted(tuple(r[c] for c in cols) for r in table.collect()) == sorted(
        tuple(r[c] for c in cols) for r in whole.collect())


def _same(a, b):
    if a is None or (isinstance(a, float) and pd.isna(a)):
        return b is None or pd.isna(b)
    return b is not None and not pd.isna(b) and abs(a - b) < 1e-12
