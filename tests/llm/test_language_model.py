"""The language model: its guesses and mixing against plain loops, and what it must tell apart."""

import random

import numpy as np
from pyspark.sql import functions as F

from wardlens.llm import context_mixing as mixing
from wardlens.llm import language_model

SCHEMA = "doc_id long, text string, score string"


def small_texts(n=40):
    draw = random.Random(6)
    texts = [[draw.randrange(6) for _ in range(draw.randrange(1, 30))] for _ in range(n)]
    texts[7] = texts[3]
    words, text = np.concatenate(texts), np.repeat(np.arange(n), [len(t) for t in texts])
    at = np.concatenate([np.arange(len(t)) for t in texts])
    return words, text, at, (np.arange(n) % 4 > 0)[text]


def test_followers():
    words, text, at, taught = small_texts()
    for order, context in mixing.contexts(words, at).items():
        before = [tuple(words[i - order : i]) if at[i] >= order else ("start", *words[i - at[i] : i]) for i in range(len(words))]
        expected, sure = mixing.followers(context, words, text, taught)
        for i, own in enumerate(before):
            same = [j for j, b in enumerate(before) if b == own and (text[j] != text[i] and taught[j] or text[j] == text[i] and j < i)]
            earlier, later = [j for j in same if j < i], [j for j in same if j > i]
            guess = words[earlier[-1]] if earlier else words[later[0]] if later else -1
            assert expected[i] == guess and (sure[i] > 0) == bool(same)


def test_mixing_one_answer_at_a_time(monkeypatch):
    """A plain calculation that updates after every answer, as the mixer does with blocks of one."""
    monkeypatch.setattr(mixing, "BLOCK", 1)
    words, text, at, taught = small_texts()
    asked = mixing.questions(words, text, at, taught, mixing.earlier_uses(words, text))
    found = mixing.ContextMixer().read(asked, taught[asked.place])
    squash = lambda x: 1 / (1 + np.exp(-x))
    counts, weights, refined = {}, {}, {}
    for i, (place, answer, gate) in enumerate(zip(asked.place, asked.answer, asked.gate)):
        tables = [counts.setdefault((n, s), [0.4, 0.4]) for n, s in enumerate(asked.slots[:, i])]
        odds, own = [np.log(one / zero) for zero, one in tables], weights.setdefault(gate, [0.25] * 4)
        mixed = min(max(sum(w * x for w, x in zip(own, odds)), -11.99), 11.99)
        step = round((mixed + 12) / 24 * 32)
        start = squash(-12 + step * 0.75) * 20
        cell, first = refined.setdefault((gate, step), [20 - start, start]), squash(mixed)
        assert abs(found[i] - (first + cell[1] / sum(cell)) / 2) < 1e-9
        if taught[place]:
            for n, x in enumerate(odds):
                own[n] += (answer - first) * x / (first * (1 - first) * abs(x) * sum(map(abs, odds)) + 50)
            for table in [*tables, cell]:
                table[int(answer)] += 1


def test_chances_of_all_next_words_stay_below_one():
    words, text, at, taught = small_texts()
    words, text, at, taught = (np.append(x, x[-1]) for x in (words, text, at, taught))
    at[-1] += 1
    taught[text == text[-1]] = False
    total = 0.0
    for last in range(6):
        words[-1] = last
        log, left_open = mixing.mix(words, text, at, taught)
        total += np.exp(log[-1]) * (1 / 6 if left_open[-1] else 1)
    assert 0.5 < total <= 1 + 1e-9


def scores(spark, texts, parts=3):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).repartition(parts)
    rows = language_model.score_documents(docs, F.col("doc_id") % 7 == 2).collect()
    assert len(rows) == len(texts)
    return {r["doc_id"]: r["score"] for r in rows}


def test_word_order_copies_and_odd_words(spark):
    draw = random.Random(8)
    names = [f"w{n}" for n in range(300)]
    follow = {w: draw.sample(names, 3) for w in names}

    def chain(n):
        words = [draw.choice(names)]
        while len(words) < n:
            words.append(draw.choice(follow[words[-1]]))
        return words

    texts = [" ".join(chain(80)) for _ in range(420)]
    texts[9], texts[16] = texts[3], " ".join(draw.sample(texts[23].split(), 80))
    texts[30], texts[37] = "x" * 5000 + " " + "é" * 40_000, None
    found = scores(spark, texts)
    assert all(np.isfinite(s) and s < 0 for s in found.values())
    usual = np.median([found[i] for i in range(44, 420, 7)])
    # Held-out texts: a copy of a training text, and one with its words in another order.
    assert found[9] > usual / 2 and found[16] < 1.3 * usual
    again = scores(spark, texts, parts=8)
    assert max(abs(found[i] - again[i]) for i in found) < 1e-6


def test_long_texts_are_read_in_parts(monkeypatch):
    text = b"One two\tthree four " * 20
    monkeypatch.setattr(language_model, "GROUP_BYTES", 50)
    pieces = list(language_model._pieces(text))
    assert len(pieces) > 5 and [w for tokens, _ in pieces for w in tokens] == [*text.lower().split(), b""] and sum(n for _, n in pieces) == len(text)


def test_likeness():
    text = bytes(random.Random(1).choices(b"abcdefgh ", k=600_000))
    mark = language_model.likeness(text)
    assert language_model.likeness(b"new " + text) == mark != language_model.likeness(text[:300])
    assert language_model.likeness(b"") == language_model.likeness(b" ")


def test_spelling():
    words = [b"", b"a", b"banana", b"band", "übel".encode()]
    owner, triples = language_model._letters(words)
    plain = [(i, int.from_bytes((b"  " + w + b" ")[k : k + 3])) for i, w in enumerate(words) for k in range(len(w) + 1)]
    assert list(zip(owner.tolist(), triples.tolist())) == plain
    model = language_model.Spelling(*np.unique(triples, return_counts=True))
    assert np.all(model.log10([b"band", b"zzzz"]) < 0) and np.diff(model.log10([b"zzzz", b"band"]))[0] > 1
    chance = lambda c: (model._count(model.levels[int.from_bytes(b"an" + c)]) + 4 * model.pairs[int.from_bytes(b"n" + c)]) / (model.after[int.from_bytes(b"an")] + 4)
    assert abs(sum(chance(bytes([c])) for c in range(256)) - 1) < 1e-9
