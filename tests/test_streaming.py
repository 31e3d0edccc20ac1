"""Streaming jobs: stopped midway, restarted from their checkpoints, they end equal to
the batch jobs, with no row lost or written twice."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import diff, duck, duck_rows, spark_rows
from evotrace.catalog import JOBS
from evotrace.plans.expected_sql import BY_STREAM_JOB
from evotrace.streaming import changelog, once
from evotrace.streaming import jobs as J


def _split(table_file, out_dir, parts):
    """Write a line table into ``parts`` files in row order, returning their names."""
    t = pq.read_table(table_file)
    step = -(-t.num_rows // parts)
    names = []
    for i in range(parts):
        name = f"part-{i:03d}.parquet"
        pq.write_table(t.slice(i * step, step), os.path.join(out_dir, name))
        names.append(name)
    return names


def _stage(src_dir, dst_dir, names):
    for n in names:
        os.link(os.path.join(src_dir, n), os.path.join(dst_dir, n))


def _run_in_two_halves(spark, tmp_path, table, start):
    """Run a stream over the first half of the files, restart it with all of them,
    then restart once more with nothing new; return the output folder."""
    parts_dir, live = tmp_path / "parts", tmp_path / "live"
    parts_dir.mkdir()
    live.mkdir()
    names = _split(table, str(parts_dir), 6)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _stage(parts_dir, live, names[:3])
    for rounds in (1, 2, 3):
        lines = J.read_stream(spark, str(live), files_per_batch=1)
        queries = start(lines, out, ckpt)
        for q in queries if isinstance(queries, list) else [queries]:
            q.awaitTermination()
        if rounds == 1:
            _stage(parts_dir, live, names[3:])
    return out


@pytest.fixture
def odd_dir(data_dir):
    return os.path.join(data_dir, "odd")


def test_entries_ingest_survives_restart(spark, tmp_path, odd_dir):
    out = _run_in_two_halves(spark, tmp_path, os.path.join(odd_dir, "console_lines.parquet"),
                             lambda l, o, c: J.entries_stream(l, o, c, available_now=True))
    got, cols = spark_rows(J.read_entries(spark, out))
    want, _ = spark_rows(JOBS["measurement_entries"](spark, odd_dir).select(*cols))
    assert diff(got, want) is None
    bad, cols = spark_rows(J.read_rejects(spark, out))
    batch = JOBS["console_rejects"](spark, odd_dir).where("reason = 'bad_number'")
    assert diff(bad, spark_rows(batch.select(*cols))[0]) is None


def test_best_fitness_stream_survives_restart(spark, tmp_path, odd_dir):
    out = _run_in_two_halves(spark, tmp_path, os.path.join(odd_dir, "console_lines.parquet"),
                             lambda l, o, c: J.best_fitness_stream(l, o, c, available_now=True))
    got, cols = spark_rows(J.read_best_fitness_curve(spark, out))
    want, _ = spark_rows(JOBS["best_fitness_chart"](spark, odd_dir).select(*cols))
    assert diff(got, want) is None


def test_progress_stream_survives_restart(spark, tmp_path, odd_dir):
    out = _run_in_two_halves(spark, tmp_path, os.path.join(odd_dir, "console_lines.parquet"),
                             lambda l, o, c: J.progress_stream(l, o, c, available_now=True))
    got, cols = spark_rows(J.read_progress(spark, out))
    batch = JOBS["streaming_experiment_progress"](spark, odd_dir)
    want, _ = spark_rows(batch.select(*cols))
    assert diff(got, want) is None


def test_minute_stream_survives_restart(spark, tmp_path, odd_dir):
    out = _run_in_two_halves(spark, tmp_path, os.path.join(odd_dir, "console_lines.parquet"),
                             lambda l, o, c: J.reproduction_minutes_stream(
                                 l, o, c, available_now=True))
    got, cols = spark_rows(J.read_reproduction_minutes(spark, out))
    want, _ = spark_rows(JOBS["streaming_reproduction_per_minute"](spark, odd_dir).select(*cols))
    assert diff(got, want) is None


def test_alerts_are_emitted_once_across_restarts(spark, tmp_path, odd_dir):
    out = _run_in_two_halves(spark, tmp_path, os.path.join(odd_dir, "population_lines.parquet"),
                             lambda l, o, c: J.low_population_stream(l, o, c, available_now=True))
    got, cols = spark_rows(J.read_alerts(spark, out))
    from evotrace.plans import populations
    want, _ = spark_rows(populations.low_population_alerts(spark, odd_dir).select(*cols))
    assert diff(got, want) is None


def test_intervals_hold_every_number_once():
    rand = np.random.default_rng(1)
    starts = ends = np.zeros(0, np.int64)
    seen = set()
    for _ in range(200):
        numbers = np.unique(rand.integers(0, 1000, 20))
        fresh = numbers[once.unseen(numbers, starts, ends)]
        assert set(fresh.tolist()) == set(numbers.tolist()) - seen
        seen |= set(numbers.tolist())
        if len(fresh):
            starts, ends = once.joined(fresh, starts, ends)
        assert [x for a, b in zip(starts, ends) for x in range(a, b + 1)] == sorted(seen)
        assert (starts[1:] > ends[:-1] + 1).all()


def test_replayed_totals_count_once(spark, tmp_path):
    table, schema = str(tmp_path / "t"), "k string, n bigint"
    def add(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    assert changelog.read_current(spark, table, schema).collect() == []
    for batch, rows in ((0, [("a", 1), ("b", 2)]), (2, [("a", 10)]), (2, [("a", 10)]), (3, [("c", 5)]), (3, [("c", 5)])):
        changelog.merge_batch(spark.createDataFrame(rows, schema), table, batch, add)
    assert sorted(map(tuple, changelog.read_current(spark, table, schema).collect())) == [("a", 11), ("b", 2), ("c", 5)]


def test_late_copies_leave_totals_alone(spark, tmp_path, odd_dir):
    """The whole table arrives twice, the second time backwards."""
    live = tmp_path / "live"
    live.mkdir()
    table = pq.read_table(os.path.join(odd_dir, "console_lines.parquet"))
    pq.write_table(table, live / "1.parquet")
    pq.write_table(table.take(list(range(table.num_rows))[::-1]), live / "2.parquet")
    for start, read, job in ((J.progress_stream, J.read_progress, "streaming_experiment_progress"),
                             (J.reproduction_minutes_stream, J.read_reproduction_minutes, "streaming_reproduction_per_minute")):
        out = str(tmp_path / job)
        start(J.read_stream(spark, str(live), files_per_batch=1), out, out + "-ckpt", True).awaitTermination()
        got, columns = spark_rows(read(spark, out))
        assert diff(got, duck_rows(duck(odd_dir), BY_STREAM_JOB[job], columns)) is None


def test_replayed_changelog_batch_counts_once(spark, tmp_path):
    table = str(tmp_path / "t")
    schema = "k string, v double"
    first = spark.createDataFrame([("a", 1.0), ("b", 2.0)], schema)
    changelog.write_batch(first, table, 0)
    changelog.write_batch(first, table, 0)  # the same batch again, as after a restart
    changelog.write_batch(spark.createDataFrame([("a", 5.0)], schema), table, 1)
    rows = sorted(map(tuple, changelog.read_rows(spark, table, schema).select("k", "v", "batch_id").collect()))
    assert rows == [("a", 1.0, 0), ("a", 5.0, 1), ("b", 2.0, 0)]
    latest = sorted(map(tuple, changelog.read_latest(spark, table, ["k"], schema).collect()))
    assert latest == [("a", 5.0), ("b", 2.0)]


@pytest.mark.parametrize("job,table", [
    ("entries_stream_ingest", "console_lines"), ("streaming_best_fitness_curve", "console_lines"),
    ("streaming_reproduction_per_minute", "console_lines"), ("streaming_experiment_progress", "console_lines"),
    ("streaming_low_population_alerts", "population_lines")])
def test_jobs_read_tables_of_part_files(spark, tmp_path, odd_dir, job, table):
    spark.read.parquet(f"{odd_dir}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    parts, whole = (sorted(map(str, getattr(J, job)(spark, str(d)).collect())) for d in (tmp_path, odd_dir))
    assert parts == whole != []
