"""Chart jobs leave their table, in order, below the session's shared folder."""

import os
from urllib.parse import urlparse

import pytest

from evotrace.catalog import JOBS
from evotrace.session import shared_dir

CHARTS = ["agents_count_panel", "best_fitness_chart", "best_fitness_pooled_chart", "empty_populations_chart",
          "energy_pooled_chart", "min_fitness_chart", "reproduction_throughput_chart"]


@pytest.mark.parametrize("name", CHARTS)
def test_chart_is_written(spark, data_dir, name):
    chart = JOBS[name](spark, os.path.join(data_dir, "odd"))
    folders = {os.path.dirname(urlparse(f).path) for f in chart.inputFiles()}
    assert len(folders) == 1
    folder = folders.pop()
    assert folder.startswith(urlparse(shared_dir(spark)).path)
    rows = chart.collect()
    keys = [tuple(r)[:1 if name == "reproduction_throughput_chart" else 2] for r in rows]
    assert rows and keys == sorted(keys)
    assert sorted(spark.read.parquet(folder).collect()) == sorted(rows)
