"""Score texts for toxicity by the votes of their nearest labelled examples."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.text import saved
from wardlens.llm.tokens import small_batches

WORD = re.compile(r"\w+")
#: Labelled texts that become examples, chosen by a hash of their id; bounds the index.
MAX_EXAMPLES = 20_000
#: Distinct words of all examples together; each takes about 40 bytes on the driver while the index is built.
MAX_EXAMPLE_WORDS = 3_000_000
#: Examples whose votes set the curve from votes to probabilities.
MAX_CALIBRATION = 4_000
#: Examples that share the maxima of the frequent words.
BLOCK = 4
#: The most frequent words are kept as a full table of weights with block maxima, all others as lists of the examples that have them.
FULL_COLUMNS = 256
#: Texts whose neighbours are searched together.
TEXTS_AT_ONCE = 16
#: ``evidence`` at which a word weighs twice its usual weight; the extra weight grows with its cube,
#: so that a few telling words count in a long text.
DOUBLE_WEIGHT = 2.0
#: Share of the words of two texts that near copies have in common.
COPY_SHARE = 0.8


def term_counts(text: str | None) -> Counter[str]:
    """How often each word occurs in the text, in lower case."""
    return Counter(WORD.findall((text or "").lower()))


def term_keys(counts: Mapping[str, object]) -> np.ndarray:
    """The 64-bit hash that stands for each word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, counts), np.uint64, len(counts))


def places(terms: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key is in the sorted ``terms``, or their number if it is not there."""
    at = np.searchsorted(terms, keys)
    return np.where(np.append(terms, np.uint64(0))[at] == keys, at, len(terms)) if len(terms) else at


def evidence(a: np.ndarray, n: int, b: np.ndarray, m: int) -> np.ndarray:
    """How clearly ``a`` of ``n`` toxic texts are more than ``b`` of ``m`` others: the root of the
    likelihood-ratio statistic, and 0 where they are not more."""
    a, b, share = a + 0.01, b + 0.01, (a + b + 0.02) / (n + m + 0.04)
    n, m = n + 0.02, m + 0.02
    ratio = a * np.log(a / (n * share)) + (n - a) * np.log((n - a) / (n * (1 - share))) + b * np.log(b / (m * share)) + (m - b) * np.log((m - b) / (m * (1 - share)))
    return np.sqrt(2 * np.maximum(ratio, 0)) * (a / n > b / m)


def votes_for_evidence(keys: np.ndarray, owner: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which examples count when words are judged: all but near copies of an earlier one with the same label.

    Texts that share four min-hashes are compared, and are near copies if they have at least
    ``COPY_SHARE`` of their words in common. So a word does not become telling because one toxic
    text was copied many times.
    """
    sizes = np.bincount(owner, minlength=len(toxic))
    filled, starts, toxic = np.flatnonzero(sizes), np.cumsum(sizes) - sizes, np.asarray(toxic) > 0.5
    words = lambda i: keys[starts[i] : starts[i] + sizes[i]]
    voting = np.ones(len(toxic), bool)
    factors = np.random.default_rng(0).integers(1 << 62, 1 << 63, (4, 4), dtype=np.uint64) | np.uint64(1)
    for band in factors if len(filled) else ():
        mixed = ((keys ^ (keys >> np.uint64(31))) * factor for factor in band)
        marks = [np.minimum.reduceat((x ^ (x >> np.uint64(29))) * band[0], starts[filled]) for x in mixed]
        first: dict[tuple, int] = {}
        for i, mark in zip(filled, zip(toxic[filled], *marks)):
            earlier = first.setdefault(mark, i)
            if earlier != i and voting[i]:
                shared = len(np.intersect1d(words(i), words(earlier), assume_unique=True))
                voting[i] = shared < COPY_SHARE * (sizes[i] + sizes[earlier] - shared)
    return voting


def _by_heaviest(weights: np.ndarray) -> np.ndarray:
    """An order of the rows in which those with the same four heaviest columns are neighbours."""
    return np.lexsort(np.argsort(-weights, 1, kind="stable")[:, 3::-1].T) if len(weights) else np.zeros(0, np.int64)


class ExampleIndex:
    """Labelled examples as TF-IDF vectors over all their words, in inverted lists with block maxima.

    A word weighs more the clearer the examples show that it is likelier in toxic texts. No word
    weighs nothing. Similar examples lie next to each other, in blocks. For the most frequent words,
    which nearly every block has, the largest weight in each block bounds what they can add to a
    cosine; only examples whose bound reaches the nearest ones found so far are worked out. Other
    words have short lists, which are read in full. So the neighbours are exact.

    ``toxic`` is the share of toxic labels among the rows that have an example's text.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, owner: np.ndarray, toxic: np.ndarray, ids: list, terms: np.ndarray, n_docs: int, doc_counts: np.ndarray, neighbours: int = 16):
        self.terms, self.toxic, self.ids, self.neighbours = terms, toxic.astype(float), ids, neighbours
        at, n = places(terms, keys).astype(np.int32), len(toxic)
        voting = votes_for_evidence(keys, owner, toxic)
        seen = lambda chosen: np.bincount(at[chosen[owner]], minlength=len(terms))
        bad, good = voting & (self.toxic > 0.5), voting & (self.toxic < 0.5)
        z = evidence(seen(bad), bad.sum(), seen(good), good.sum())
        # A word that no example has counts as one that a single document has.
        idf = np.log((n_docs + 1) / (np.append(doc_counts, 1) + 1)) + 1
        self.weights = idf * (1 + np.append(z / DOUBLE_WEIGHT, 0) ** 3)

        values = np.log1p(counts, dtype=float)
        values *= self.weights[at]
        lengths = np.sqrt(np.bincount(owner, values**2, n))
        values = (values / lengths[owner]).astype(np.float32)
        frequent = np.argsort(-np.bincount(at, minlength=len(terms)), kind="stable")[:FULL_COLUMNS]
        self.column = np.full(len(terms) + 1, -1)
        self.column[frequent] = np.arange(len(frequent))
        full, empty = self.column[at] >= 0, np.bincount(owner, minlength=n) == 0
        table = np.zeros((n, FULL_COLUMNS), np.float32)
        table[owner[full], self.column[at[full]]] = values[full]
        #: The example in each row of the table: those with the same heaviest frequent words are neighbours.
        self.order = _by_heaviest(table)
        self.row = np.empty(n, np.int64)
        self.row[self.order] = np.arange(n)
        self.table = table[self.order]
        self.maxima = np.maximum.reduceat(self.table, np.arange(0, n, BLOCK)) if n else table
        at, owner, values = at[~full], self.row[owner[~full]].astype(np.int32), values[~full]
        order = np.argsort(at, kind="stable")
        self.owners, self.values = owner[order], values[order]
        self.starts = np.append(0, np.cumsum(np.bincount(at, minlength=len(terms) + 1)))

        #: Share of toxic examples among those with words, and among those without.
        self.usual = float((self.toxic[~empty].sum() + 0.5) / ((~empty).sum() + 1))
        self.without_words = float((self.toxic[empty].sum() + 0.5) / (empty.sum() + 1)) if empty.any() else 0.0
        #: Slope and offset that turn the votes' log odds into those of the labels, see ``calibrate``.
        self.curve = (1.0, 0.0)
        #: For how many examples the frequent words were read, of how many.
        self.read = [0, 0]

    def _vectors(self, texts: list[Counter[str]]) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
        """((places, weights) of each text's words with lists, weights of its frequent words)."""
        keys, own = np.unique(np.concatenate([term_keys(c) for c in texts]), return_inverse=True)
        listed, frequent = [], np.zeros((len(texts), FULL_COLUMNS))
        for n, (counts, at) in enumerate(zip(texts, np.split(places(self.terms, keys)[own], np.cumsum([len(c) for c in texts])[:-1]))):
            vector = np.log1p(np.fromiter(counts.values(), float, len(counts))) * self.weights[at]
            vector /= np.sqrt(vector @ vector)
            column = self.column[at]
            frequent[n, column[column >= 0]] = vector[column >= 0]
            listed.append((at[column < 0], vector[column < 0]))
        return listed, frequent

    def _from_lists(self, at: np.ndarray, vector: np.ndarray) -> np.ndarray:
        """What the words with lists add to the cosine with every row."""
        starts = self.starts[at]
        lengths = self.starts[np.minimum(at + 1, len(self.terms))] - starts
        ends = np.cumsum(lengths)
        taken = np.repeat((starts - ends + lengths).astype(np.int32), lengths)
        taken += np.arange(len(taken), dtype=np.int32)
        values = self.values.take(taken)
        values *= np.repeat(vector.astype(np.float32), lengths)
        return np.bincount(self.owners.take(taken), values, len(self.toxic)).astype(np.float32)

    def nearest(self, texts: list[Counter[str]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text with words, (examples, cosines) of the nearest examples, nearest first; ties go to the first example.

        Similar texts are searched together, as they need the same blocks.
        """
        if not texts:
            return []
        listed, frequent = self._vectors(texts)
        out: list = [None] * len(texts)
        order = _by_heaviest(frequent)
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            some = order[start : start + TEXTS_AT_ONCE]
            ours, sums = frequent[some], np.stack([self._from_lists(*listed[i]) for i in some])
            exact = lambda n, rows: np.round(sums[n][rows] + self.table[rows] @ ours[n], 6)
            # Rounding in single precision must not hide a neighbour.
            most = np.repeat(ours.astype(np.float32) @ self.maxima.T + np.float32(1e-5), BLOCK, 1)[:, : sums.shape[1]]
            most += sums
            k, n_rows = self.neighbours, sums.shape[1]
            rows = np.arange(n_rows)
            if n_rows > 2 * k:
                likely = np.argpartition(most, -2 * k, 1)[:, -2 * k :]
                reached = [np.sort(exact(n, found))[-k] for n, found in enumerate(likely)]
                rows = np.flatnonzero((most >= np.array(reached)[:, None]).any(0))
            self.read[0] += len(rows)
            self.read[1] += n_rows
            rough = ours.astype(np.float32) @ self.table[rows].T + sums[:, rows]
            for n, i in enumerate(some):
                found = rows
                if len(rows) > k:
                    found = rows[rough[n] >= np.partition(rough[n], -k)[-k] - 1e-5]
                # Rounded, so that equal examples tie.
                near, found = exact(n, found), self.order[found]
                best = np.lexsort((found, -near))[:k]
                best = best[near[best] > 0]
                out[i] = found[best], near[best]
        return out

    def calibrated(self, votes: float) -> float:
        """The probability that texts with these ``votes`` are labelled toxic."""
        slope, offset = self.curve
        return float(1 / (1 + np.exp(-(slope * _log_odds(votes) + offset))))

    def scores(self, texts: list[str | None], own: list | None = None) -> Iterator[tuple[float, list]]:
        """(score, examples) of each text: the votes, weighted by nearness, with one vote for the usual share.

        With the ids of ``own`` examples, each text is judged by all others, and the votes stay uncalibrated.
        """
        counts = [term_counts(t) for t in texts]
        nearest = iter(self.nearest([c for c in counts if c] if len(self.toxic) else []))
        for n, words in enumerate(counts):
            if not words or not len(self.toxic):
                yield self.without_words, []
                continue
            found, cosines = next(nearest)
            if own is not None:
                others = np.array([self.ids[i] != own[n] for i in found], bool)
                found, cosines = found[others], cosines[others]
            weights = 1 / (1.1 - np.minimum(cosines, 1))
            votes = (weights @ self.toxic[found] + self.usual) / (weights.sum() + 1)
            evidence = [{"doc_id": self.ids[i], "toxic": int(self.toxic[i] > 0.5), "cosine": float(c)} for i, c in zip(found[:3], cosines)]
            yield float(votes) if own is not None else self.calibrated(votes), evidence


def _log_odds(share: np.ndarray | float) -> np.ndarray | float:
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return np.log(share / (1 - share))


def fit_curve(votes: np.ndarray, toxic: np.ndarray, turns: int = 30) -> tuple[float, float]:
    """(slope, offset) of the logistic curve from the votes' log odds to the labels, by Newton's method.

    A weak pull towards the votes as they are keeps the curve rising and finite where few labels tell.
    """
    inputs, curve, usual = np.stack([_log_odds(votes), np.ones(len(votes))], 1), np.array([1.0, 0.0]), np.array([1.0, 0.0])
    for _ in range(turns):
        chance = 1 / (1 + np.exp(-inputs @ curve))
        slope = inputs.T @ (toxic - chance) - (curve - usual)
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + np.eye(2)
        curve = curve + np.linalg.solve(bend, slope)
    return max(float(curve[0]), 0.05), float(curve[1])


def document_counts(texts: DataFrame, terms: np.ndarray) -> tuple[int, np.ndarray]:
    """(number of texts, how many texts have each term)."""
    shared = texts.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One place more for words that are no terms, and one for the number of texts.
        counts = np.zeros(len(shared.value) + 2, np.int64)
        for batch in small_batches(batches):
            keys = [term_keys(dict.fromkeys(WORD.findall((text.as_py() or "").lower()))) for text in batch["text"]]
            found, n = np.unique(np.concatenate(keys), return_counts=True)
            np.add.at(counts, places(shared.value, found), n)
            counts[-1] += len(batch)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["term", "n"])

    sums = texts.mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(terms) + 2, np.int64)
    counts[sums["term"].to_numpy()] = sums["n"].to_numpy()
    return int(counts[-1]), counts[:-2]


def build_index(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, max_examples: int = MAX_EXAMPLES, max_words: int = MAX_EXAMPLE_WORDS) -> ExampleIndex:
    """Index labelled texts by all their words.

    They are drawn by a hash of their id: at most ``max_examples``, with at most ``max_words``
    distinct words in all, which bounds the index in bytes. Rows with equal texts are one example.
    """
    chosen = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_examples)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    examples = texts.join(F.broadcast(chosen), "doc_id").groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.avg("toxic").alias("toxic"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            counts = [term_counts(t.as_py()) for t in batch["text"]]
            keys = pa.array([term_keys(c).tobytes() for c in counts], pa.binary())
            numbers = pa.array([np.fromiter(c.values(), np.int32, len(c)).tobytes() for c in counts], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], keys, numbers], ["doc_id", "toxic", "keys", "counts"])

    schema = examples.select("doc_id", "toxic", F.lit(b"").alias("keys"), F.lit(b"").alias("counts")).schema
    counted = saved(examples.mapInArrow(run, schema), "examples").withColumn("mark", F.xxhash64("doc_id"))
    sizes = counted.select("mark", (F.octet_length("keys") / 8).alias("words")).toArrow().sort_by("mark")
    fitting = int(np.searchsorted(np.cumsum(sizes["words"].to_numpy()), max_words, side="right"))
    if fitting < len(sizes):
        counted = counted.where(F.col("mark") < sizes["mark"][fitting].as_py())
    rows = counted.drop("mark").orderBy("doc_id").toArrow()
    joined = lambda name, kind: np.frombuffer(b"".join(v.as_buffer() or b"" for v in rows[name]), kind)
    keys, counts = joined("keys", np.uint64), joined("counts", np.int32)
    owner = np.repeat(np.arange(len(rows), dtype=np.int32), [len(k.as_buffer()) // 8 for k in rows["keys"]])
    toxic, ids = rows["toxic"].to_numpy(), rows["doc_id"].to_pylist()
    del rows
    terms = np.unique(keys)
    n_docs, doc_counts = document_counts(texts.select("text"), terms) if len(terms) else (0, np.zeros(0, np.int64))
    return ExampleIndex(keys, counts, owner, toxic, ids, terms, n_docs, doc_counts)


def calibrate(shared: Broadcast[ExampleIndex], texts: DataFrame) -> tuple[float, float]:
    """The curve from the votes of all other examples to the label, over up to ``MAX_CALIBRATION`` examples.

    ``texts`` has the examples among its (doc_id, text).
    """
    index, spark = shared.value, texts.sparkSession
    if not len(index.terms):
        return index.curve
    toxic = {index.ids[i]: index.toxic[i] for i in range(0, len(index.ids), -(-len(index.ids) // MAX_CALIBRATION))}
    wanted = F.broadcast(spark.createDataFrame([(i,) for i in toxic], texts.select("doc_id").schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids = batch["doc_id"].to_pylist()
            votes = [v for v, _ in shared.value.scores(batch["text"].to_pylist(), own=ids)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(votes, pa.float64())], ["doc_id", "votes"])

    schema = texts.select("doc_id", F.lit(0.0).alias("votes")).schema
    found = texts.join(wanted, "doc_id").mapInArrow(run, schema).orderBy("doc_id", "votes").toArrow()
    return fit_curve(found["votes"].to_numpy(), np.array([toxic[i] for i in found["doc_id"].to_pylist()], float))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 from 0.5) and
    ``evidence``, the nearest three examples with their labels and cosines.

    ``labels`` holds the ids to learn from. Only the text of a document enters its score, with
    all its words. A text without a word, empty and null ones too, scores the share of toxic
    examples among such texts. Without labels every score is 0. Repeated rows are scored each for
    itself. Where equal texts have different labels, all of them vote. Scores are calibrated: of
    texts that score 0.7, about 70% are labelled toxic.
    """
    index = docs.sparkSession.sparkContext.broadcast(build_index(docs, labels, id_col, text_col, label_col))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    curve = calibrate(index, rows)
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, score double, predicted int, evidence array<struct<doc_id:{kind},toxic:int,cosine:double>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = index.value
        examples.curve = curve
        for batch in small_batches(batches, 1000):
            scores, nearest = zip(*examples.scores(batch["text"].to_pylist())) if len(batch) else ((), ())
            near = pa.list_(pa.struct([("doc_id", batch["doc_id"].type), ("toxic", pa.int32()), ("cosine", pa.float64())]))
            predicted = pa.array([int(s >= 0.5) for s in scores], pa.int32())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64()), predicted, pa.array(nearest, near)], ["doc_id", "score", "predicted", "evidence"])

    return rows.mapInArrow(run, schema)
