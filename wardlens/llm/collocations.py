"""Find word sequences that occur together far more often than their parts would by chance.

Phrases are counted as the nodes of a suffix tree over words, cut off at the longest phrase. The
tree is never built as a whole: the suffixes are divided by their first two words into groups that
fit a memory budget, and each group's subtree is built by a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.text import LOWER, UPPER, checked_broadcast, saved

#: Characters that end a piece; no phrase crosses them. All are read as a full stop.
ENDS = ".,;:!?\n\x0b\x0c\r"
_READ = bytes.maketrans((UPPER + ENDS + "\t").encode(), (LOWER + "." * len(ENDS) + " ").encode())
#: Word pairs are counted in this many cells; the counts and groups of all cells are what tasks share.
CELL_BITS = 22
#: Suffixes whose subtree one task builds at a time.
GROUP_SUFFIXES = 1 << 18
#: Words that a task reads before it sends on what it found.
WORDS_AT_ONCE = 1 << 19
#: Bytes of a long text that are split into words at once, up to the next end of a piece.
BYTES_AT_ONCE = 1 << 22
#: Counts of parts are broadcast up to this number (about 100 bytes each); beyond it they are joined by shuffle.
BROADCAST_PARTS = 500_000
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def pieces_of(text: bytes) -> Iterator[list[bytes]]:
    """The text's words in lower case (A-Z), with a full stop between pieces, some at a time."""
    text, start = text.translate(_READ), 0
    while start < len(text):
        end = text.find(b".", start + BYTES_AT_ONCE) + 1 or len(text)
        yield text[start:end].replace(b".", b" . ").split()
        start = end


class _Places(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = place = len(self)
        return place


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray, np.ndarray]]:
    """(lang, words, their 64-bit hashes, places in ``words`` of the running text); place 0 separates
    pieces and has hash 0. Hashes depend on the language too, so that a hash belongs to one language."""
    found: dict[str, tuple[_Places, list[np.ndarray]]] = {}
    n = 0

    def flush() -> Iterator[tuple[str, list[bytes], np.ndarray, np.ndarray]]:
        for lang, (places, parts) in found.items():
            seed = xxhash.xxh64_intdigest(lang)
            hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) | 1 for w in places), np.uint64, len(places))
            hashes[0] = 0
            yield lang, list(places), hashes, np.concatenate(parts)
        found.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            for words in pieces_of(text.as_py() or b""):
                places, parts = found.setdefault(lang, (_Places({b".": 0}), []))
                parts += [np.fromiter(map(places.__getitem__, words), np.int32, len(words)), np.zeros(1, np.int32)]
                n += len(words)
                if n >= WORDS_AT_ONCE:
                    yield from flush()
                    n = 0
    yield from flush()


def _cells(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The cell in which a word pair is counted."""
    return (((first * _A) ^ (second >> np.uint64(7)) ^ second) * _B >> np.uint64(64 - CELL_BITS)).astype(np.int32)


def _count_words_and_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with ``word`` count a word; rows with ``cells`` hold this task's counts of one block of pair cells."""
    pairs, names = np.zeros(1 << CELL_BITS, np.int32), ["lang", "word", "hash", "n", "block", "cells"]
    kinds = [pa.string(), pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
    for lang, words, hashes, places in _chunks(batches):
        counts = np.bincount(places, minlength=len(words))[1:]
        columns = [[lang] * len(counts), words[1:], hashes[1:].view(np.int64), counts, [None] * len(counts), [None] * len(counts)]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
        text = hashes[places]
        both = (text[:-1] > 0) & (text[1:] > 0)
        found, n = np.unique(_cells(text[:-1][both], text[1:][both]), return_counts=True)
        pairs[found] += n.astype(np.int32)
    for block, cells in enumerate(pairs.reshape(64, -1) if pairs.any() else []):
        yield pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip([None] * 4 + [block, cells.tobytes()], kinds)], names)


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, cells in zip(batch["block"].to_pylist(), batch["cells"]):
            sums[block] = sums.get(block, 0) + np.frombuffer(cells.as_buffer(), np.int32).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["block", "cells"])


def divide(pairs: np.ndarray, min_count: int, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """(first group, number of groups) of each cell; a cell that can hold no frequent pair has no group.

    Cells in a row share a group up to the budget. A cell beyond it gets several groups.
    """
    kept = np.where(pairs >= min_count, pairs, 0)
    first = (np.cumsum(kept) - kept) // budget
    return first.astype(np.int32), (-(-kept // budget)).astype(np.int32)


def _suffixes(text: np.ndarray, spans: np.ndarray, max_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(cells, suffixes) of a text: the ``max_words`` words from each place on, with zeros from the
    first word pair on that is rare or crosses pieces."""
    text = np.append(text, np.zeros(max_words, np.uint64))
    cells = _cells(text[:-1], text[1:])
    going = (text[:-1] > 0) & (text[1:] > 0) & (spans[cells] > 0)
    starts = np.flatnonzero(going)
    columns, on = [text[starts], text[starts + 1]], np.ones(len(starts), bool)
    for depth in range(2, max_words):
        on = on & going[np.minimum(starts + depth - 1, len(going) - 1)]
        columns.append(np.where(on, text[np.minimum(starts + depth, len(text) - 1)], np.uint64(0)))
    return cells[starts], np.stack(columns)


def _runs(columns: np.ndarray) -> np.ndarray:
    """Where a new value begins in sorted columns."""
    return np.flatnonzero(np.append(True, (columns[:, 1:] != columns[:, :-1]).any(0))) if columns.shape[1] else np.zeros(0, np.int64)


def subtree(suffixes: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(phrases, counts) of each length from two words on: a phrase occurs as often as the leaves below it."""
    order = np.lexsort(suffixes[::-1])
    suffixes, counts = suffixes[:, order], counts[order]
    for words in range(2, len(suffixes) + 1):
        long_enough = suffixes[words - 1] > 0
        found, leaves = suffixes[:words, long_enough], counts[long_enough]
        starts = _runs(found)
        if len(starts):
            yield found[:, starts], np.add.reduceat(leaves, starts)


def frequent_phrases(texts: DataFrame, min_count: int, max_words: int) -> tuple[DataFrame, DataFrame]:
    """(words, phrases) of ``texts`` (lang, text as binary).

    Words have ``lang``, ``word``, ``hash`` and ``n``. Phrases have ``lang``, ``words`` (hashes of
    two to ``max_words`` words) and ``a``, their count from ``min_count`` on.
    """
    spark = texts.sparkSession
    counted = saved(texts.mapInArrow(_count_words_and_pairs, "lang string, word binary, hash long, n long, block int, cells binary"), "words-and-pairs")
    words = saved(counted.where("word is not null").groupBy("lang", "word", "hash").agg(F.sum("n").alias("n")), "word-counts")

    pairs = np.zeros((64, (1 << CELL_BITS) // 64), np.int64)
    blocks = counted.where("cells is not null").select("block", "cells").repartition(16, "block")
    for row in blocks.mapInArrow(_sum_blocks, "block int, cells binary").toLocalIterator():
        pairs[row["block"]] = np.frombuffer(row["cells"], np.int64)
    groups = spark.sparkContext.broadcast(divide(pairs.ravel(), min_count, GROUP_SUFFIXES))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, spans = groups.value
        for lang, _, hashes, places in _chunks(batches):
            cells, suffixes = _suffixes(hashes[places], spans, max_words)
            mixed = (suffixes * (np.arange(max_words, dtype=np.uint64)[:, None] * _B + _A)).sum(0, dtype=np.uint64) >> np.uint64(33)
            group = first[cells] + (mixed % np.maximum(spans[cells], 1).astype(np.uint64)).astype(np.int32)
            # A cell with several groups has a part of each phrase's occurrences in each.
            group = group.astype(np.int64) * 2 + (spans[cells] == 1)
            order = np.lexsort((*suffixes[::-1], group))
            group, suffixes = group[order], suffixes[:, order]
            starts = _runs(np.vstack((group.astype(np.uint64), suffixes)))
            group, suffixes, counts = group[starts], suffixes[:, starts], np.diff(np.append(starts, len(group)))
            rows = np.vstack((suffixes.view(np.int64), counts))
            cuts = np.append(_runs(group[None]), len(group))
            blobs = [rows[:, a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
            owners = group[cuts[:-1]]
            columns = [pa.array(owners // 2), pa.array(owners % 2 == 1), pa.array([lang] * len(owners), pa.string()), pa.array(blobs, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["group", "whole", "lang", "suffixes"])

    def build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(s.as_buffer(), np.int64).reshape(max_words + 1, -1) for s in table["suffixes"]]
        rows = np.concatenate(parts, 1)
        least = min_count if key[1].as_py() else 1
        nodes = [(found[:, n >= least], n[n >= least]) for found, n in subtree(rows[:-1].view(np.uint64), rows[-1])]
        sizes = [len(found) for found, n in nodes for _ in range(len(n))]
        words = np.concatenate([np.zeros(0, np.int64), *[found.T.ravel().view(np.int64) for found, _ in nodes]])
        a = np.concatenate([np.zeros(0, np.int64), *[n for _, n in nodes]])
        phrases = pa.ListArray.from_arrays(np.cumsum([0, *sizes], dtype=np.int32), words)
        return pa.table([pa.array([key[2].as_py()] * len(a), pa.string()), phrases, a], ["lang", "words", "a"])

    sent = texts.mapInArrow(send, "group long, whole boolean, lang string, suffixes binary")
    nodes = sent.groupBy("group", "whole", "lang").applyInArrow(build, "lang string, words array<long>, a long")
    return words, saved(nodes.groupBy("lang", "words").agg(F.sum("a").alias("a")).where(F.col("a") >= min_count), "phrases")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = 100, max_words: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase has two to ``max_words`` words of one piece (see ``ENDS``), in lower case (A-Z), and
    occurs ``a`` times, at least ``min_count``. Among ``n`` words, a phrase cut into parts that occur
    ``l`` and ``r`` times scores 1000 * a * n / (l * r), rounded down; its lowest-scoring cut
    counts, then the earliest. A phrase that occurs only inside one longer phrase is left out.
    Equal scores are ordered by ``a``, then by the phrase.

    A null text counts as empty and a null language as ``und``. Repeated rows count each. A table
    without texts has no collocations. Other columns of ``docs`` play no part.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    words, phrases = frequent_phrases(texts, min_count, max_words)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = words.where(F.col("n") >= min_count)

    shorter = F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))).alias("words")
    inside = phrases.where(F.size("words") > 2).select(shorter, "a").distinct()
    candidates = saved(phrases.join(inside, ["words", "a"], "left_anti"), "collocation-candidates")

    parts = saved(phrases.select("words", "a").unionByName(frequent.select(F.array("hash").alias("words"), F.col("n").alias("a"))), "phrase-parts")
    parts = checked_broadcast(parts, BROADCAST_PARTS)
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.expr("slice(words, 1, k)"), "right": F.expr("slice(words, k + 1, size(words))")})
    cuts = cuts.join(parts.toDF("left", "l"), "left").join(parts.toDF("right", "r"), "right").join(checked_broadcast(totals), "lang")
    score = F.expr("(cast(1000 as decimal(4,0)) * cast(a as decimal(16,0)) * cast(n as decimal(16,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    scored = cuts.withColumn("score", score).groupBy("lang", "words", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    scored = scored.select("lang", "words", "a", "n", "cut.score", "cut.l", "cut.r")

    # Phrases that tie with the last place stay until their words are known.
    best = [F.desc("score"), F.desc("a")]
    leading = scored.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("place") <= top)
    spelled = leading.select("*", F.posexplode("words").alias("at", "hash")).join(frequent.select("hash", F.col("word").cast("string").alias("word")), "hash")
    columns = ["lang", "words", "a", "l", "r", "n", "score"]
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"])
    named = spelled.groupBy(columns).agg(F.array_join(in_order, " ").alias("phrase"))
    ranked = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best, "phrase")).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
