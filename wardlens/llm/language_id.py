"""Tell which language a text is written in, from its letters and the letters before them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.text import checked_broadcast

#: Runs of one to three characters are hashed into this many features.
FEATURE_BITS = 15
#: Characters of a long text whose features are counted at once.
CHARS_AT_ONCE = 1 << 20
#: Language of texts without a letter.
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, itself if it is a letter, and otherwise a space."""
    points = np.arange(0x110000, dtype=np.uint32)
    return np.where(np.fromiter((chr(c).isalpha() for c in points), bool, len(points)), points, np.uint32(32))


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(features, how often each occurs) of the text's runs of one, two and three characters.

    Case is ignored, and everything but letters counts as a space.
    """
    counts = np.zeros(1 << FEATURE_BITS, np.int64)
    for start in range(0, len(text), CHARS_AT_ONCE):
        # Two characters of the part before, so that no run is lost between parts.
        part = text[max(start - 2, 0) : start + CHARS_AT_ONCE].lower()
        letters = _letters()[np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)].astype(np.uint64)
        run = np.zeros(len(letters), np.uint64)
        for length in range(3):
            run = (run[: max(len(letters) - length, 0)] + letters[length:]) * np.uint64(0x9E3779B97F4A7C15)
            run ^= run >> np.uint64(32)
            new = run[max(min(start, 2) - length, 0) :]
            counts += np.bincount((new * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), minlength=len(counts))
    found = np.flatnonzero(counts)
    return found, counts[found]


@dataclass
class LanguageModel:
    """Multinomial logistic regression on TF-IDF features; most weights are zero."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """TF-IDF values of length 1."""
        values = np.log1p(counts) * self.idf[found]
        return values / np.sqrt(values @ values)

    def log_odds(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.vector(found, counts) @ self.weights[found]

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, its probability)."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        chances = softmax(self.log_odds(*features(text)) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(odds: np.ndarray) -> np.ndarray:
    raised = np.exp(odds - odds.max(-1, keepdims=True))
    return raised / raised.sum(-1, keepdims=True)


def fit(examples: list[tuple[int, np.ndarray, np.ndarray]], languages: list[str], idf: np.ndarray, rate: float = 1.0, l1: float = 0.02, l2: float = 0.01, turns: int = 4) -> LanguageModel:
    """Learn from (language, features, counts) by following the regularised leader, one example at a time.

    ``l1`` keeps a weight at zero until the evidence for it is larger, ``l2`` keeps weights small.
    Every fifth example is left out and sets the temperature, which brings the probabilities in
    line with how often predictions are right.
    """
    shape = len(idf), len(languages)
    model = LanguageModel(languages, idf, np.zeros(shape))
    pull, squares = np.zeros(shape), np.zeros(shape)
    training = [e for n, e in enumerate(examples) if n % 5 != 4]
    random = np.random.default_rng(0)
    for _ in range(turns):
        for n in random.permutation(len(training)):
            language, found, counts = training[n]
            values, z, seen = model.vector(found, counts), pull[found], squares[found]
            weights = np.where(np.abs(z) > l1, -(z - np.sign(z) * l1) / ((1 + np.sqrt(seen)) / rate + l2), 0)
            error = softmax(values @ weights)
            error[language] -= 1
            slope = np.outer(values, error)
            grown = seen + slope**2
            pull[found] = z + slope - (np.sqrt(grown) - np.sqrt(seen)) / rate * weights
            squares[found] = grown
    model.weights = np.where(np.abs(pull) > l1, -(pull - np.sign(pull) * l1) / ((1 + np.sqrt(squares)) / rate + l2), 0)

    left_out = examples[4::5]
    if left_out:
        odds, truth = np.array([model.log_odds(f, c) for _, f, c in left_out]), [e[0] for e in left_out]
        # The target stays below 1, as if one more example had been wrong, so that the temperature is never 0.
        target = 1 - 1 / (len(truth) + 2)

        def loss(temperature: float) -> float:
            right = np.clip(softmax(odds / temperature)[np.arange(len(truth)), truth], 1e-12, 1 - 1e-12)
            return float(-(target * np.log(right) + (1 - target) * np.log(1 - right)).sum())

        model.temperature = float(min(np.geomspace(0.05, 20, 200), key=loss))
    return model


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_examples: int = 3000) -> LanguageModel:
    """A model of the languages of ``docs``; rows without a text, a letter or a language teach nothing.

    How many texts have a feature is counted over all rows. The weights are fitted on at most
    ``max_examples`` texts, as evenly from all languages as these allow, drawn by a hash of the text.
    """
    rows = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, having = 0, np.zeros(1 << FEATURE_BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                having[features(text.as_py())[0]] += 1
                texts += 1
        seen = np.flatnonzero(having)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *seen]), pa.array([texts, *having[seen]])], ["feature", "n"])

    sums = rows.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    having = np.zeros((1 << FEATURE_BITS) + 1, np.int64)
    having[sums["feature"].to_numpy()] = sums["n"].to_numpy()
    idf = np.log((having[-1] + 1) / (having[:-1] + 1)) + 1

    # The hash alone is ranked, among the lowest hashes only; texts are read again for the chosen ones.
    marked = rows.withColumn("mark", F.xxhash64("text"))
    kinds = marked.groupBy("lang").agg(F.approx_count_distinct("mark", 0.02).alias("kinds"))
    height = F.shiftrightunsigned("mark", 11) / float(1 << 53)
    low = marked.select("lang", "mark").join(checked_broadcast(kinds), "lang").where(height * F.col("kinds") < 2 * max_examples)
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(height, "mark"))
    chosen = low.select("lang", "mark").distinct().withColumn("turn", turn).orderBy("turn", "lang").limit(max_examples)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py()) for t in batch["text"]]
            columns = [pa.array([f[at].astype(np.int32).tobytes() for f in found], pa.binary()) for at in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch["lang"], batch["turn"], *columns], ["lang", "turn", "features", "counts"])

    texts = marked.join(checked_broadcast(chosen), ["lang", "mark"]).dropDuplicates(["lang", "mark"]).select("lang", "turn", "text")
    examples = texts.mapInArrow(describe, "lang string, turn int, features binary, counts binary").toArrow().sort_by([("turn", "ascending"), ("lang", "ascending")])
    languages = sorted(set(examples["lang"].to_pylist()))
    numbers = lambda name: (np.frombuffer(v.as_buffer(), np.int32) for v in examples[name])
    known = list(zip(map(languages.index, examples["lang"].to_pylist()), numbers("features"), numbers("counts")))
    return fit(known, languages, idf)


def identify_languages(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``, its probability.

    The model learns from rows where ``held_out`` is false, and sees only the text when it predicts.
    A text that is null or has no letter is ``und`` with score 0, and so is every text if there is
    nothing to learn from. Equal texts get equal predictions.
    """
    kept_out = F.coalesce(held_out, F.lit(False))
    model = docs.sparkSession.sparkContext.broadcast(learn_languages(docs.where(~kept_out), text_col, lang_col))
    rows = docs.select(F.col(id_col).alias("doc_id"), kept_out.alias("held_out"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.value.predict(t.as_py()) for t in batch["text"]]
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], *columns], ["doc_id", "held_out", "lang_pred", "score"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, held_out boolean, lang_pred string, score double")
