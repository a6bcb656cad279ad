"""Score texts by a word model learned from the corpus, beside a smoothed word-count baseline."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.context_mixing import mix
from wardlens.llm.text import checked_broadcast, saved

#: Words that are looked up in the task itself; all others are joined. A joined word is then at
#: most one in this many of all tokens, so no join key is large.
FREQUENT_WORDS = 100_000
#: Distinct words whose counts a task holds before it sends them on.
WORDS_AT_ONCE = 200_000
#: Texts are read in groups of about this size; what follows a context is learned within the group.
GROUP_BYTES = 6 << 20
#: Words of a group that are mixed at once; bounds the memory of a task.
WORDS_READ_AT_ONCE = 1_500_000
#: Characters that two texts must share somewhere to land in the same group.
WINDOW = 24
_SPACE = re.compile(rb"[ \t-\r]")
_MIXERS = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def _tokens(text: bytes) -> list[bytes]:
    """Words with A-Z in lower case, then the end, which is the empty word."""
    return [*text.lower().split(), b""]


def _word_counts(rows: DataFrame) -> DataFrame:
    """(word, n) of all words; ``n`` counts the training documents' tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained, others = Counter(), set()
        out = lambda: pa.RecordBatch.from_arrays([pa.array([*trained, *(rest := others - trained.keys())], pa.binary()), pa.array([*trained.values(), *[0] * len(rest)], pa.int64())], ["word", "n"])
        for batch in batches:
            for text, held_out in zip(batch["text"], batch["held_out"].to_pylist()):
                (others if held_out else trained).update(_tokens(text.as_py()))
                if len(trained) + len(others) > WORDS_AT_ONCE:
                    yield out()
                    trained, others = Counter(), set()
        yield out()

    return rows.select("text", "held_out").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(word of each letter, the letter with the two before it as one number); words end in a space and begin after two."""
    data = np.frombuffer(b"  ".join([b"", *words, b""]), np.uint8).astype(np.int64)
    triples = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    lengths = np.fromiter((len(w) + 2 for w in words), np.int64, len(words))
    # The second space between words belongs to neither.
    inside = np.ones(len(triples), bool)
    inside[np.cumsum(lengths) - 1] = False
    return np.repeat(np.arange(len(words)), lengths - 1), triples[inside[: len(triples)]]


class Spelling:
    """The chance of a new word, letter by letter after the two letters before, from all distinct training words.

    Counts are kept as 8-bit logarithms, so the table takes 16 MB for a corpus of any size.
    """

    def __init__(self, triples: np.ndarray, counts: np.ndarray):
        self.levels = np.zeros(1 << 24, np.uint8)
        self.levels[triples] = np.minimum(np.rint(8 * np.log2(counts + 1)), 255)
        pairs, self.after = np.zeros((256, 256)), np.zeros(1 << 16)
        for first in range(256):
            block = self._count(self.levels[first << 16 : (first + 1) << 16]).reshape(256, 256)
            pairs += block
            self.after[first << 8 : (first + 1) << 8] = block.sum(1)
        letters = (pairs.sum(0) + 0.1) / (pairs.sum() + 25.6)
        self.pairs = ((pairs + 4 * letters) / (pairs.sum(1, keepdims=True) + 4)).ravel()

    @staticmethod
    def _count(levels: np.ndarray) -> np.ndarray:
        return np.exp2(levels / 8) - 1

    def log10(self, words: list[bytes]) -> np.ndarray:
        word, triples = _letters(words)
        chance = (self._count(self.levels[triples]) + 4 * self.pairs[triples & 0xFFFF]) / (self.after[triples >> 8] + 4)
        return np.bincount(word, np.log10(chance), len(words))


def _learn_spelling(words: DataFrame) -> Spelling:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            triples, n = np.unique(_letters(batch["word"].to_pylist())[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(triples), pa.array(n)], ["triple", "n"])

    sums = words.where("n > 0").select("word").mapInArrow(run, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n")).toArrow()
    return Spelling(sums["triple"].to_numpy(), sums["n"].to_numpy())


def likeness(text: bytes) -> int:
    """The smallest hash of ``WINDOW`` characters in a row: texts that share most of them mostly share it."""
    least = np.uint64((1 << 64) - 1)
    for start in range(0, max(len(text) - WINDOW, 0) + 1, 1 << 18):
        part = np.frombuffer(text[start : start + (1 << 18) + WINDOW].ljust(WINDOW), np.uint8)
        eight = np.lib.stride_tricks.sliding_window_view(part, 8).copy().view(np.uint64).ravel()
        n = len(part) - WINDOW + 1
        mixed = eight[:n] * _MIXERS[0] ^ eight[8 : 8 + n] * _MIXERS[1] ^ eight[16 : 16 + n] * _MIXERS[2]
        least = min(least, ((mixed ^ mixed >> np.uint64(32)) * _MIXERS[0]).min())
    return int(least.view(np.int64))


def _alike(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``rows`` with ``alike``, the ``likeness`` of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = pa.array([likeness(t.as_py()) for t in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), marks], [*columns, "alike"])

    return rows.mapInArrow(run, rows.select(*columns, F.lit(0).cast("long").alias("alike")).schema)


def grouped_texts(rows: DataFrame) -> DataFrame:
    """``rows`` with ``group``: similar texts share one, and each holds about ``GROUP_BYTES``.

    Texts that are alike beyond that size are dealt over several groups, by a hash of their ids.
    """
    size = F.octet_length("text") + 1
    sizes = saved(_alike(rows.select("text", size.alias("size")), ["size"]).groupBy("alike").agg(F.sum("size").alias("size")), "alike-texts")
    groups = max(1, -(-(sizes.agg(F.sum("size")).first()[0] or 0) // GROUP_BYTES))
    large = sizes.where(F.col("size") > GROUP_BYTES).select("alike", F.ceil(F.col("size") / GROUP_BYTES).alias("parts"))
    marked = _alike(rows, rows.columns).join(checked_broadcast(large), "alike", "left")
    part = F.when(F.col("parts").isNotNull(), F.pmod(F.xxhash64("doc_id"), "parts"))
    return marked.withColumn("group", F.pmod(F.xxhash64("alike", part), F.lit(groups))).drop("parts")


def _pieces(text: bytes) -> Iterator[tuple[list[bytes], int]]:
    """(tokens, bytes) of the text, about ``GROUP_BYTES`` at a time."""
    start = 0
    while len(text) - start > GROUP_BYTES:
        space = _SPACE.search(text, start + GROUP_BYTES)
        if not space:
            break
        yield text[start : space.start()].lower().split(), space.start() - start
        start = space.start()
    yield _tokens(text[start:]), len(text) - start


class _Numbers(dict):
    """Numbers words: frequent ones by their place in the lookup, others by the order of their first use."""

    def __init__(self, places: dict[bytes, int]):
        self.places, self.rare = places, []

    def __missing__(self, word: bytes) -> int:
        number = self.places.get(word)
        if number is None:
            number = len(self.places) + len(self.rare)
            self.rare.append(word)
        self[word] = number
        return number


def _read_group(table: pa.Table, places: dict[bytes, int], values: np.ndarray) -> pa.Table:
    """What each text of a group adds up to, and its rare words.

    ``places`` numbers the frequent words; ``values`` has (known, base, own probability) of each.
    """
    heads = table.select(["row", "doc_id", "held_out"])
    taken, numbers, parts, words_read, results = [], _Numbers(places), [], 0, []

    def finish() -> None:
        n, lengths, words = len(parts), np.array([len(p) for p in parts]), np.concatenate(parts)
        text = np.repeat(np.arange(n), lengths)
        at = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        mine = heads.take([i for i, _ in taken])
        log, left_open = mix(words, text, at, ~mine["held_out"].to_numpy()[text])
        known = words < len(places)
        own = values[np.where(known, words, 0)] * known[:, None]
        total = lambda x: np.bincount(text, x, n)
        rare, of_pair, times = np.unique(text[~known] * np.int64(len(words) + 1) + words[~known] - len(places), return_inverse=True, return_counts=True)
        owner, word = np.divmod(rare, len(words) + 1)
        still_open = np.bincount(of_pair, left_open[~known], len(rare)).astype(np.int64)
        names = pa.array(numbers.rare, pa.binary()).take(pa.array(word))
        others = pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32), pa.StructArray.from_arrays([names, times, still_open], ["word", "times", "open"]))
        model = total(log / np.log(10) + own[:, 2] * left_open)
        columns = [[size for _, size in taken], lengths, total(own[:, 0]).astype(np.int64), total(own[:, 1]), model, others]
        results.append(pa.table([mine["row"], mine["doc_id"], mine["held_out"], *columns], ["row", "doc_id", "held_out", "n_bytes", "n_tokens", "n_known", "base", "model", "others"]))

    # In an order that doesn't depend on where the rows came from, and copies together.
    for i in np.lexsort([table[c].to_numpy() for c in ("row", "mark", "alike")]).tolist():
        for tokens, size in _pieces(table["text"][i].as_py()):
            parts.append(np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens)))
            taken.append((i, size))
            words_read += len(tokens)
            if words_read > WORDS_READ_AT_ONCE:
                finish()
                taken, numbers, parts, words_read = [], _Numbers(places), [], 0
    if parts:
        finish()
    return pa.concat_tables(results)


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score``, ``score`` and ``bits_per_byte``.

    The model learns from rows where ``held_out`` is false. ``score`` is the log10 probability of
    the text's words and its end. Each word is predicted from the words before it (see
    ``context_mixing``) by what followed them earlier in the text and in similar texts; weights are
    learned while reading. What that leaves open is the word's own probability: its share of all
    training tokens or, in the share that words seen once suggest for new words, its spelling.
    A training document is scored by the other texts, not by itself.

    ``base_score`` sums log10((c + 1) / (N + V + 1)) for tokens seen c times among N tokens of V
    kinds. A null text counts as empty and has one token, its end. Repeated rows are scored each for
    itself. Very long texts are read in parts. The result depends on the rows alone, not on how they
    are partitioned.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    words = saved(_word_counts(rows), "word-counts")
    n_all, n_kinds, n_once = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1)).first()
    new_share = min(max(n_once / max(n_all, 1), 1e-6), 0.5) if n_all else 1.0
    spelling = spark.sparkContext.broadcast(_learn_spelling(words))

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, spelled = batch["n"].to_numpy(), spelling.value.log10(batch["word"].to_pylist()) + np.log10(new_share)
            with np.errstate(divide="ignore"):
                known = np.log10(counts * ((1 - new_share) / max(n_all, 1)))
            own = np.logaddexp(spelled * np.log(10), known * np.log(10)) / np.log(10)
            base = np.log10((counts + 1) / (n_all + n_kinds + 1))
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array(base), pa.array(own)], ["word", "n", "base", "own"])

    scored = saved(words.mapInArrow(score_words, "word binary, n long, base double, own double"), "scored-words")
    frequent = scored.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    values = np.stack([frequent["n"].to_numpy() > 0, frequent["base"].to_numpy(), frequent["own"].to_numpy()], 1)
    lookup = spark.sparkContext.broadcast(({w: i for i, w in enumerate(frequent["word"].to_pylist())}, values))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {kind}, held_out boolean, n_bytes long, n_tokens long, n_known long, base double, model double, others array<struct<word:binary,times:long,open:long>>"

    groups = grouped_texts(rows.withColumn("row", F.monotonically_increasing_id())).withColumn("mark", F.xxhash64("doc_id", "text"))
    partial = saved(groups.groupBy("group").applyInArrow(lambda table: _read_group(table, *lookup.value), schema), "partial-scores")
    rare = partial.select("row", F.inline("others")).join(scored, "word").select(
        "row", F.when(F.col("n") > 0, F.col("times")).otherwise(0).alias("n_known"), (F.col("base") * F.col("times")).alias("base"), (F.col("own") * F.col("open")).alias("model")
    )
    sums = {c: F.sum(c) for c in ("n_bytes", "n_tokens", "n_known", "base", "model")}
    whole = partial.drop("others").unionByName(rare, allowMissingColumns=True).groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), *[v.alias(c) for c, v in sums.items()])
    return whole.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(n_all).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), F.col("model").alias("score"),
        (-F.col("model") * float(np.log2(10)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )
