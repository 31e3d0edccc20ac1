"""A strict load writes all readings of a series and metric, or nothing."""

import pytest

from evotrace.operators import readings as R

LINES = [("/r/a/e/h/n/p/fitness", 0, "10,-1.5"), ("/r/a/e/h/n/p/fitness", 0, "10,-1.5"),
         ("/r/a/e/h/n/p/agents_count", 0, "10,5"), ("/r/a/e/h/n/p/agents_count", 7, "time;5"),
         ("/r/b/e/h/n/p/fitness", 3, "x,1")]


def test_clean_load_is_written(spark, tmp_path):
    lines = spark.createDataFrame(LINES, "path string, line_no bigint, line string")
    R.strict_load(lines, "a", "fitness", str(tmp_path / "out"), root="/r")
    assert [(r.timestamp, r.value) for r in spark.read.parquet(str(tmp_path / "out")).collect()] == [(10, -1.5)]


def test_load_with_a_bad_row_fails_and_writes_nothing(spark, tmp_path):
    lines = spark.createDataFrame(LINES, "path string, line_no bigint, line string")
    with pytest.raises(R.RejectedReadings, match="agents_count:7"):
        R.strict_load(lines, "a", "agents_count", str(tmp_path / "out"), root="/r")
    assert not (tmp_path / "out").exists()
