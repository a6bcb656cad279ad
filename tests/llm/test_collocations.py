"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from wardlens.llm import collocations

SCHEMA = "doc_id long, text string, lang string, words string"


def plain_collocations(rows, min_count, max_words, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            totals[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                counts[lang or "und"].update(words[i : i + size] for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        n, scored = totals[lang], []
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        within = lambda p, q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 100 * a and within(p, q) for q, b in candidates.items()):
                continue
            score, k = min((1000 * a * n // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def corpus():
    draw, words = random.Random(5), ["the", "The", "of", "é", "über", "x\x00y", "a b", "new york city", "in\tthe end", "z"]
    line = lambda: "".join(draw.choice(words) + draw.choice([" ", " ", "  ", ", ", "\n", ".\r"]) for _ in range(draw.randrange(40)))
    rows = [(i, line(), draw.choice(["en", "de", None]), "clash") for i in range(200)]
    return rows + [(900, None, "en", None), (901, "", None, None), (902, "to be or not to be " * 50, "fr", None), (902, "to be or not to be " * 50, "fr", None)]


@pytest.mark.parametrize("group", [collocations.GROUP_SUFFIXES, 60])
def test_same_as_plain_count(spark, monkeypatch, group):
    monkeypatch.setattr(collocations, "GROUP_SUFFIXES", group)
    rows = corpus()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = collocations.collocations(docs, min_count=6, top=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 6, 5, 40)


def test_long_text_is_read_in_parts(monkeypatch):
    text = b"One two. Three,four\nfive " * 50
    whole = [w for part in collocations.pieces_of(text) for w in part]
    monkeypatch.setattr(collocations, "BYTES_AT_ONCE", 7)
    assert [w for part in collocations.pieces_of(text) for w in part] == whole


def test_large_cells_get_several_groups():
    first, spans = collocations.divide(np.array([0, 5, 250, 99, 100]), 5, 100)
    assert spans.tolist() == [0, 1, 3, 1, 1] and first[1:].tolist() == [0, 0, 2, 3]


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
