"""Random console logs (made up for the test) against a pure-Python brute force."""

import random
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fixtures import lines_table
from evotrace.plans import console_charts as CC
from evotrace.plans import throughput as TP

NAMES = ["best_fitness", "total_energy", "reproduction", "fight"]

entry = st.fixed_dictionaries({
    "series": st.sampled_from(["2", "10", "x"]),
    "experiment": st.sampled_from(["e1", "e2", "e3"]),
    "node": st.sampled_from(["n0", "n1"]),
    "tick": st.integers(min_value=1, max_value=260),
    "pairs": st.lists(st.tuples(st.sampled_from(NAMES),
                                st.one_of(st.integers(-5000, 5000).map(str),
                                          st.sampled_from(["1-2", "-3.5", "7.", "-2.1e-02"]))),
                      min_size=0, max_size=5),
    "rotated": st.booleans(),
})


def _render(entries):
    files = defaultdict(list)
    for i, e in enumerate(entries):
        name = "console.log.1" if e["rotated"] else "console.log"
        path = f"/logs/{e['series']}/{e['experiment']}/{e['node']}/{name}"
        payload = ",".join("{%s,%s}" % p for p in e["pairs"])
        files[path].append(f"2024-01-01 10:00:{i % 60:02d}.000 [info] <0.{100 + i % 3}.0> "
                           f"<MEASUREMENT-{e['tick']}> <STEP-{i}> [{payload}]")
        files[path].append("2024-01-01 10:00:00.000 [info] <0.7.0> noise line")
    return {p: "\n".join(ls) for p, ls in files.items()}


def _is_pair(number):
    """A {name,number} pair needs a number of digits, '-' and '.' only; others are ignored."""
    return all(c in "-.0123456789" for c in number)


def _valid(number):
    try:
        float(number)
        return True
    except ValueError:
        return False


def _accepted(entries):
    out = []
    for e in entries:
        if e["rotated"] or not e["pairs"]:
            continue
        pairs = [(k, v) for k, v in e["pairs"] if _is_pair(v)]
        if not all(_valid(v) for _, v in pairs):
            continue
        bag = {}
        for k, v in pairs:
            bag[k] = float(v)
        out.append((e, bag))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(entry, min_size=1, max_size=40), st.randoms())
def test_best_fitness_chart_and_throughput_match_brute_force(spark, entries, rnd):
    files = _render(entries)
    copies = []
    for path, text in files.items():
        for i in range(len(text.split("\n"))):
            if rnd.random() < 0.2:
                copies.append((path, i))
    lines = lines_table(spark, files, copies=copies)

    maxima = defaultdict(dict)
    rates = defaultdict(float)
    seen_rate = set()
    for e, bag in _accepted(entries):
        key = (e["series"], e["experiment"])
        if "best_fitness" in bag:
            t = e["tick"]
            maxima[key][t] = max(maxima[key].get(t, -1e300), bag["best_fitness"])
        if "reproduction" in bag and e["series"].isdigit() and 50 < e["tick"] < 250:
            rates[(int(e["series"]), e["experiment"])] += bag["reproduction"] / 200.0
            seen_rate.add((int(e["series"]), e["experiment"]))
    want = defaultdict(list)
    for (series, _), ticks in maxima.items():
        for t, v in ticks.items():
            want[(series, t)].append(v)
    want = {k: sum(v) / len(v) for k, v in want.items()}
    got = {(r["series"], r["tick"]): r["value"]
           for r in CC.best_fitness_curve(lines, root="/logs").collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)

    per_n = defaultdict(list)
    for (n, exp) in seen_rate:
        per_n[n].append(rates[(n, exp)])
    want_tp = {n: sum(v) / len(v) for n, v in per_n.items()}
    got_tp = {r["nodes_count"]: r["value"] for r in TP.throughput_curve(lines, root="/logs").collect()}
    assert got_tp.keys() == want_tp.keys()
    assert all(abs(got_tp[k] - want_tp[k]) < 1e-6 for k in want_tp)


def test_seeded_example_runs(spark):
    rnd = random.Random(1)
    entries = [{"series": "2", "experiment": "e1", "node": "n0", "tick": rnd.randint(1, 5),
                "pairs": [("best_fitness", str(rnd.randint(-9, 0)))], "rotated": False}
               for _ in range(10)]
    lines = lines_table(spark, _render(entries))
    assert CC.best_fitness_curve(lines, root="/logs").count() == len({e["tick"] for e in entries})
