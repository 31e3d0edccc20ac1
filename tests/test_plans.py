"""Physical plans: no Python per row, filters pushed into the scan, columns pruned."""

import os

import pytest

from evotrace.catalog import JOBS
from evotrace.operators import curves
from evotrace.plans import metric_files, populations

BATCH_JOBS = sorted(n for n in JOBS if not n.startswith(("streaming_", "entries_stream")))
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


@pytest.fixture(autouse=True)
def tables_are_not_written(monkeypatch):
    """Jobs that write their table return the plan that makes it, not one that reads it back."""
    for module in (curves, metric_files, populations):
        monkeypatch.setattr(module, "written", lambda df, name: df)


def _plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_runs_per_row(spark, data_dir, capsys, name):
    plan = _plan(JOBS[name](spark, os.path.join(data_dir, "sf0.001")), capsys)
    assert not any(node in plan for node in PYTHON_NODES), name


@pytest.mark.parametrize("name,root", [("best_fitness_chart", "/data/evo/logs/"),
                                       ("best_fitness_pooled_chart", "/data/evo/logs/"),
                                       ("metric_load_check", "/data/evo/results/")])
def test_path_filters_reach_the_parquet_scan(spark, data_dir, capsys, name, root):
    plan = _plan(JOBS[name](spark, os.path.join(data_dir, "sf0.001")), capsys)
    assert f"StringStartsWith(path,{root})" in plan


def test_unused_columns_are_not_read(spark, data_dir, capsys):
    plan = _plan(JOBS["log_file_inventory"](spark, os.path.join(data_dir, "sf0.001")), capsys)
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("line:" not in s for s in schemas)
    assert any("struct<path:string,line_no:bigint>" in s for s in schemas)


def test_measurement_lines_are_parsed_in_generated_code(spark, data_dir, capsys):
    df = JOBS["best_fitness_pooled_chart"](spark, os.path.join(data_dir, "sf0.001"))
    df.collect()  # the final adaptive plan, with its code generation stages, is explained
    assert "codegen id" in _plan(df, capsys)


@pytest.mark.parametrize("name", ["energy_curve", "reproduction_throughput_chart", "metric_file_seconds"])
def test_copies_are_removed_by_hash_aggregates(spark, data_dir, capsys, name):
    assert "SortAggregate" not in _plan(JOBS[name](spark, os.path.join(data_dir, "sf0.001")), capsys)
