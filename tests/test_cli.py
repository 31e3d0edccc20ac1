"""The command line: listing, running a job into a new folder, and ingesting a tree."""

import os

import pytest

from fixtures import MEASUREMENT_LOGS, lines_table
from evotrace import cli
from evotrace.catalog import JOBS
from evotrace.plans import console_charts


def test_list_names_every_job(capsys):
    assert cli.main(["--list"]) == 0
    assert set(capsys.readouterr().out.split()) == set(JOBS)


def test_job_writes_a_new_folder_and_refuses_to_overwrite(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "chart")
    assert cli.main(["best_fitness_chart", tables, "--out", out]) == 0
    got = sorted(map(tuple, spark.read.parquet(out).collect()))
    want = sorted(map(tuple, JOBS["best_fitness_chart"](spark, tables).collect()))
    assert got == want
    with pytest.raises(Exception):
        cli.main(["best_fitness_chart", tables, "--out", out])


def test_ingest_then_run(spark, tmp_path, capsys):
    for path, text in MEASUREMENT_LOGS.items():
        target = tmp_path / "raw" / path.lstrip("/")
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text(text.strip("\n") + "\n")
    tables = tmp_path / "tables"
    assert cli.main(["ingest", str(tables), "--logs", str(tmp_path / "raw" / "logs")]) == 0
    assert (tables / "console_lines.parquet").exists()
    assert cli.main(["log_file_inventory", str(tables), "--show", "5"]) == 0
    assert "console.log" in capsys.readouterr().out
    got = sorted(map(tuple, JOBS["best_fitness_chart"](spark, str(tables)).collect()))
    want = sorted(map(tuple, console_charts.best_fitness_curve(lines_table(spark, MEASUREMENT_LOGS), root="/logs").collect()))
    assert got == want and got
