"""Language identification: held-out accuracy, features, and odd texts."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from wardlens.llm import language_id, queries

SCHEMA = "doc_id long, text string, lang string, score string"


def test_held_out_texts(spark, sf001):
    found = queries.document_languages(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    checked = found.join(docs, "doc_id").where("held_out")
    right, rows = checked.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("*")).first()
    assert rows > 100 and right > 0.97
    low, high, n = found.agg(F.min("score"), F.max("score"), F.count("*")).first()
    assert 0 <= low <= high <= 1 and n == docs.count()


def test_features_count_every_run(monkeypatch):
    text = "Ça va, Äpfel!\n" * 7
    letters = "".join(c if c.isalpha() else " " for c in text.lower())
    found, counts = language_id.features(text)
    runs = Counter(letters[i : i + n] for n in (1, 2, 3) for i in range(len(letters) - n + 1))
    assert sorted(counts) == sorted(runs.values())
    monkeypatch.setattr(language_id, "CHARS_AT_ONCE", 5)
    again = language_id.features(text)
    assert np.array_equal(found, again[0]) and np.array_equal(counts, again[1])


def test_odd_texts(spark):
    rows = [(i, "the cat and the dog " * 3 if i % 2 else "der Hund und die Katze " * 3, "en" if i % 2 else "de", "x") for i in range(60)]
    rows += [(100, None, "en", "x"), (101, "", "de", "x"), (102, "12 34!", "en", "x"), (103, "the dog " * 100_000, None, "x"), (103, "die Katze", None, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = [tuple(r) for r in language_id.identify_languages(docs, F.col("doc_id") >= 50).collect()]
    assert len(found) == len(rows)
    assert [p for i, _, p, _ in sorted(found) if i >= 100] == ["und", "und", "und", "de", "en"]
    assert all(p == ("en" if i % 2 else "de") for i, _, p, _ in found if i < 60)
    untaught = language_id.identify_languages(docs, F.lit(True)).collect()
    assert {r["lang_pred"] for r in untaught} == {"und"}
    assert language_id.identify_languages(docs.limit(0), F.lit(False)).collect() == []
