"""The filter audit against a document-by-document run of every order. All texts are made up for the tests."""

import random
import re
from itertools import permutations

from evotrace.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(docs, labels):
    first = {}
    for doc_id, text, _ in docs:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    good = {d for d, quality, _ in labels if quality == 1}
    toxic = {d for d, _, toxic in labels if toxic == 1}
    fails = {}
    for doc_id, text, _ in docs:
        text = text or ""
        words = WORD.findall(text)
        fails[doc_id] = {f for f, bad in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < doc_id}.items() if bad}
    out = {}
    for part in {s or "" for _, _, s in docs}:
        ids = [d for d, _, s in docs if (s or "") == part]
        removed = {}
        for order in map("".join, permutations("ABCDE")):
            left = set(ids)
            for step, f in enumerate(order, 1):
                gone = {d for d in left if f in fails[d]}
                left -= gone
                removed[order, step] = gone
                out[part, order, step] = [len(left), len(gone), sum(f in fails[d] for d in ids) - len(gone),
                                          sum(fails[d] == {f} for d in ids), len(gone & good), len(gone & toxic)]
        for f in "ABCDE":
            total = sum(len(gone) for (order, step), gone in removed.items() if order[step - 1] == f)
            for order, step in removed:
                if order[step - 1] == f:
                    out[part, order, step].append(total)
    return out


def test_audit_matches_every_order(spark):
    rand = random.Random(2)
    texts = [None, "", " \n", "A", "É" * 99 + "A", "é" * 49 + "A", "a&b", "x " * 200, " ".join(map(str, range(200))), " ".join(map(str, range(199)))]
    texts += [" ".join(rand.choices(["one", "Two", "#", *map(str, range(400))], [300, 20, 1, *[1] * 400], k=rand.choice([50, 250])))
              for _ in range(30)]
    docs = [(i, rand.choice(texts), rand.choice([None, "", "a", "b"])) for i in range(300)]
    labels = [(i, rand.choice([0, 1, None]), rand.choice([0, 1, None])) for i in range(0, 400, 2)]
    frame = spark.createDataFrame([(*d, 0) for d in docs] + [(*docs[5], 0), (None, "lost", "a", 0)],
                                  "doc_id long, text string, source string, mask int").repartition(7)
    marks = spark.createDataFrame([(*x, "clash") for x in [*labels, labels[0]]],
                                  "doc_id long, quality int, toxic int, source string")
    found = {tuple(r)[:3]: list(r)[3:] for r in filter_audit.audit(frame, marks).collect()}
    assert found == expected(docs, labels)
    assert len(found) == 3 * 600


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(docs, labels).collect() == []
