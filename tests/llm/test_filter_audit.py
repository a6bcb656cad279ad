"""The filter audit against applying the filters one after the other."""

import re
from itertools import permutations

from wardlens.llm import filter_audit


def plain_audit(docs, labels):
    fails = {}
    for n, (doc_id, text, _, _) in enumerate(docs):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = any(i < doc_id and (t or "") == text for i, t, _, _ in docs)
        checks = len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), bool(re.search(r"[#$%&*|]", text)), copy
        fails[n] = {f for f, failed in zip("ABCDE", checks) if failed}
    out = {}
    for part in {d[2] or "" for d in docs}:
        own = [n for n, d in enumerate(docs) if (d[2] or "") == part]
        shares = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = list(own)
            for step, f in enumerate(order, 1):
                gone = [n for n in left if f in fails[n]]
                left = [n for n in left if f not in fails[n]]
                shares[f] += len(gone)
                marked = lambda at: sum(labels.get(docs[n][0], (0, 0))[at] == 1 for n in gone)
                failing = sum(f in fails[n] for n in own)
                out[part, order, step] = [len(left), len(gone), failing - len(gone), sum(fails[n] == {f} for n in own), marked(0), marked(1)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shares[order[step - 1]])
    return {(*key, *row) for key, row in out.items()}


def test_same_as_filtering_in_every_order(spark):
    varied = " ".join(f"word{i}" for i in range(250))
    texts = [varied, varied, varied + " #", "UP " * 300, "few words", "few words", None, "", varied.upper(), "é " * 210, varied + "\x0b|", "x" * 100_000]
    docs = [(i, text, lang, "clash") for i, (text, lang) in enumerate(zip(texts * 3, ["en", "de", None, "", "en"] * 8))]
    docs.append(docs[0])
    labels = {i: (i % 2, i % 3 == 0 and 1 or None) for i in range(0, 30)}
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, failed string").repartition(4)
    marks = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(table, marks).collect()
    assert len(found) == 3 * 600
    assert {tuple(r) for r in found} == plain_audit(docs, labels)
    assert filter_audit.audit_filters(table.limit(0), marks).collect() == []


def test_shares_of_two_equal_filters():
    # Both remove the same 10 documents.
    assert filter_audit.shapley_values(filter_audit.removals({3: 10, 0: 5}, 2)) == [5, 5]
