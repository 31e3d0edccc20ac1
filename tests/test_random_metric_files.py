"""Random metric files (made up for the test) against a pure-Python brute force."""

import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fixtures import lines_table
from evotrace.plans import metric_files as MF

value = st.one_of(st.integers(-12000, 60).map(str), st.just("-10000"), st.just("nan"),
                  st.just("-3e1"), st.just("7.5"))
line = st.tuples(st.integers(0, 12), value)
file_spec = st.tuples(st.sampled_from(["A", "B"]), st.sampled_from(["e1", "e2"]),
                      st.sampled_from(["p1", "p2", "p3"]), st.integers(100, 140),
                      st.lists(line, min_size=1, max_size=12))


def _files(specs, metric):
    files = {}
    for series, exp, pop, start, rows in specs:
        path = f"/res/{series}/{exp}/h/n/{pop}/{metric}"
        text = "\n".join(f"{start + off},{v}" for off, v in rows)
        files[path] = text
    return files


def _winners(files):
    """path -> {second: value} after the last line per timestamp wins and rebasing."""
    out = {}
    for path, text in files.items():
        latest = {}
        for ln in text.split("\n"):
            ts, v = ln.split(",")
            latest[int(ts)] = float(v)
        first = min(latest)
        out[path] = {ts - first: v for ts, v in latest.items()}
    return out


def _keys(path):
    parts = path.split("/")
    return parts[2], parts[3]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(file_spec, min_size=1, max_size=8, unique_by=lambda s: s[:3]))
def test_min_fitness_and_panel_match_brute_force(spark, specs):
    fitness = _files(specs, "fitness")
    won = _winners(fitness)
    per_exp = defaultdict(dict)
    for path, seconds in won.items():
        key = _keys(path)
        for s, v in seconds.items():
            if v > -10000 and not math.isnan(v):
                cur = per_exp[key].get(s)
                per_exp[key][s] = v if cur is None else min(cur, v)
    curve = defaultdict(list)
    for (series, _), seconds in per_exp.items():
        for s, v in seconds.items():
            curve[(series, s)].append(v)
    want = {k: sum(v) / len(v) for k, v in curve.items()}
    got = {(r["series"], r["tick"]): r["value"]
           for r in MF.fitness_floor_curve(lines_table(spark, fitness), root="/res").collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)

    agents = _files(specs, "agents_count")
    stats = defaultdict(lambda: defaultdict(list))
    for path, seconds in _winners(agents).items():
        for s, v in seconds.items():
            if math.isfinite(v):
                stats[_keys(path)][s].append(v)
    cols = defaultdict(lambda: defaultdict(list))
    for (series, _), seconds in stats.items():
        for s, vals in seconds.items():
            for name, x in (("min_agents", min(vals)), ("max_agents", max(vals)),
                            ("avg_agents", sum(vals) / len(vals)), ("total_agents", sum(vals))):
                cols[(series, s)][name].append(x)
    want_panel = {k: {n: int(round(sum(v) / len(v), 9)) for n, v in d.items()}
                  for k, d in cols.items()}
    got_panel = {(r["series"], r["tick"]): {n: r[n] for n in ("min_agents", "max_agents",
                                                               "avg_agents", "total_agents")}
                 for r in MF.agents_panel(lines_table(spark, agents), root="/res").collect()}
    assert got_panel == want_panel
