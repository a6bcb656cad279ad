"""The stages from documents to sequences, end to end on texts made up for the test."""

import random

import numpy as np

import corpus_pipeline
from wardlens.llm import tokens


def test_stages(spark, tmp_path):
    draw, words = random.Random(4), [f"word{n}" for n in range(2000)]
    text = lambda n, k=12: "\n".join(" ".join(draw.choices(words, k=k)) for _ in range(n))
    shared = "This line is long and stands in every one of the seven near copies here."
    copied, single = text(5000, 4), [text(6) for _ in range(20)]
    # Made-up credentials.
    rows = [(n, t, "en", "web", len(t)) for n, t in enumerate(single)]
    rows += [(100 + n, f"{copied}\n{shared}\nend", "en", None, 1) for n in range(7)]
    rows += [(200, None, None, "x", None), (201, "few words", "en", "x", 9), (202, text(5) + " token=" + "ab1" * 33_000, "en", "x", 9)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "start").collect()
    ids: dict[int, bytes] = {}
    for p in pieces:
        ids[p["doc_id"]] = ids.get(p["doc_id"], b"") + bytes(p["ids"])
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokens.tokenizer_json())
    texts = {i: library.decode(np.frombuffer(x, "<u4")[:-1].tolist(), skip_special_tokens=False) for i, x in ids.items()}
    kept_copies = [i for i in texts if 100 <= i < 107]
    assert sum(shared in t for t in texts.values()) == 1 and len(kept_copies) == 1
    assert {i: texts[i] for i in range(20)} == dict(enumerate(single)) and not {200, 201} & set(texts)
    assert len(texts[202]) == len(rows[-1][1]) and "ab1ab1" not in texts[202]
