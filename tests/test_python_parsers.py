"""The Spark parsers against line-by-line Python parsers on the dirty tables."""

import math
import os
import re

import pyarrow.parquet as pq

from evotrace.operators import entries as E
from evotrace.operators import points as PT
from evotrace.operators import readings as R
from evotrace.sources.tables import (CONSOLE_LINES, METRIC_LINES, POPULATION_LINES,
                                     read_lines, table_path)

ENTRY = re.compile(r"^(\S+)\s+(\S+)\s+\[[^\]\s]*\]\s+(\S+)\s+<MEASUREMENT-(\d+)>\s+"
                   r"<STEP-(\d+)>\s+\[(.+)\]", re.S)
PAIR = re.compile(r"\{(\w+),([-.0-9]+)\}")
MONITOR = re.compile(r"^\d{4}-\d{2}-\d{2}\s+(\d{2}):(\d{2}):(\d{2})\.\d{3}\s+\[\w+\]\s+"
                     r"<\d+\.(\d+)\.\d+>\s+\[(.*)\]", re.S)
COUNTER = re.compile(r"\{(\w+),([0-9]+)\}")


def _lines(tables, name):
    t = pq.read_table(table_path(tables, name)).to_pylist()
    return {(r["path"], r["line_no"]): r["line"] for r in t}


def _float(text):
    try:
        return float(text)
    except ValueError:
        return None


def test_measurement_entries_match_python(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    want = {}
    for (path, n), line in _lines(tables, CONSOLE_LINES).items():
        if not (path.startswith("/data/evo/logs/") and path.endswith("/console.log")):
            continue
        m = ENTRY.match(line)
        if not m:
            continue
        pairs = PAIR.findall(m.group(6))
        values = [_float(v) for _, v in pairs]
        if any(v is None for v in values):
            continue
        want[(path, n)] = (int(m.group(4)), int(m.group(5)),
                           dict(zip([k for k, _ in pairs], values)))
    got = {(r["path"], r["line_no"]): (r["tick"], r["step"], r["metrics"])
           for r in E.accepted(read_lines(spark, tables, CONSOLE_LINES)).collect()}
    assert got == want


def test_metric_readings_match_python(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    number = re.compile(r"[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|nan|inf|infinity)", re.I)
    want = {}
    for (path, n), line in _lines(tables, METRIC_LINES).items():
        fields = line.split(",")
        if len(fields) < 2:
            continue
        ts, value = fields[0].strip(), fields[1].strip()
        if not re.fullmatch(r"[+-]?\d+", ts) or not number.fullmatch(value):
            continue
        want[(path, n)] = (int(ts), float(value))
    got = {(r["path"], r["line_no"]): (r["timestamp"], r["value"])
           for r in R.readings(read_lines(spark, tables, METRIC_LINES)).collect()}
    assert got.keys() == want.keys()
    for k, (ts, v) in want.items():
        gts, gv = got[k]
        assert gts == ts and (gv == v or (math.isnan(gv) and math.isnan(v)))


def test_population_points_match_python(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    want = {}
    for (path, n), line in _lines(tables, POPULATION_LINES).items():
        m = MONITOR.match(line)
        if not m:
            continue
        epoch = int(m.group(1)) * 3600 + int(m.group(2)) * 60 + int(m.group(3))
        for name, value in dict(COUNTER.findall(m.group(5))).items():
            want[(path, n, name)] = (m.group(4), epoch, float(value))
    got = {(r["path"], r["line_no"], r["metric"]): (r["population"], r["epoch"], r["value"])
           for r in PT.points(read_lines(spark, tables, POPULATION_LINES)).collect()}
    assert got == want
