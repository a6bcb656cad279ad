"""Pack tokenized documents into fixed-length sequences whose windows hold a set mixture of sources."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.text import saved
from wardlens.llm.tokens import fast_encoder, small_batches, texts_of, tokenizer_json
from wardlens.operators.joins import attach_group_stats

END = np.uint32(0).tobytes()


@dataclass(frozen=True)
class Phase:
    """A stretch of windows in which the same sources have tokens left.

    ``taken`` holds, for each source, its tokens before the phase and in the phase.
    """

    start: int
    windows: int
    taken: dict[str, tuple[int, int]]


def plan_mixture(totals: Mapping[str, int], shares: Mapping[str, float] | None, window_tokens: int) -> list[Phase]:
    """Deficit round robin over the source queues, as phases.

    In every window a source may send its share of the window. What is under a whole token stays
    as its deficit for the next window, so after any number of windows a source is within one
    token of its share. When a queue runs empty, a new phase shares its part among the others.
    ``shares`` are relative; without them every source has its share of all tokens, and all queues
    end together. Sources that ``shares`` leaves out come after the others, in their own shares.
    """
    left = {source: n for source, n in sorted(totals.items()) if n}
    before, phases, start = dict.fromkeys(left, 0), [], 0
    while left:
        named = {s: shares[s] for s in left if shares and shares.get(s, 0) > 0} or left
        rounds = min(left[s] / share for s, share in named.items())
        now = {s: left[s] if left[s] / share <= rounds else min(left[s], int(share * rounds)) for s, share in named.items()}
        size = sum(now.values())
        phases.append(Phase(start, -(-size // window_tokens), {s: (before[s], n) for s, n in now.items()}))
        start += size
        for source, n in now.items():
            before[source] += n
            left[source] -= n
        left = {s: n for s, n in left.items() if n}
    return phases


class Packer:
    """Finds the place of any stretch of a source's tokens in the packed sequences."""

    def __init__(self, phases: list[Phase], sequence_tokens: int):
        self.phases, self.length = phases, sequence_tokens
        self.window = lru_cache(maxsize=256)(self._window)

    def _window(self, number: int, window: int) -> dict[str, tuple[int, int, int]]:
        """For each source: where its tokens of one window begin and end in its queue, and their place in the output."""
        phase = self.phases[number]
        spans = [(s, n * window // phase.windows, n * (window + 1) // phase.windows) for s, (_, n) in phase.taken.items()]
        places = accumulate((b - a for _, a, b in spans), initial=phase.start + sum(a for _, a, _ in spans))
        return {s: (phase.taken[s][0] + a, phase.taken[s][0] + b, place) for (s, a, b), place in zip(spans, places)}

    def pieces(self, source: str, start: int, end: int) -> Iterator[tuple[int, int, int]]:
        """(length, sequence, offset) of the pieces that hold tokens ``start`` to ``end`` of a source, in order."""
        for number, phase in enumerate(self.phases):
            before, n = phase.taken.get(source, (0, 0))
            while n and before <= start < min(end, before + n):
                # the window whose part of the queue holds the token: part k ends before n * (k + 1) / windows
                window = ((start - before + 1) * phase.windows - 1) // n
                first, last, place = self.window(number, window)[source]
                at = place + start - first
                length = min(end, last) - start
                while length:
                    cut = min(length, self.length - at % self.length)
                    yield cut, at // self.length, at % self.length
                    at, start, length = at + cut, start + cut, length - cut


def _tokenized(docs: DataFrame, id_col: str, text_col: str, source_col: str, tokenizer: str | None) -> DataFrame:
    """Every row's ids with the end id, and where they begin among the source's tokens of its partition."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"), F.spark_partition_id().alias("part"),
    )
    schema = rows.select("doc_id", "source", "part", F.lit(b"").alias("ids"), F.lit(0).cast("long").alias("doc_tokens"), F.lit(0).cast("long").alias("begin")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sent = fast_encoder(shared.value), {}
        for batch in small_batches(batches):
            ids = [encode(text) + END for text in texts_of(batch["text"])]
            begins = []
            for source, x in zip(batch["source"].to_pylist(), ids):
                begins.append(sent.get(source, 0))
                sent[source] = begins[-1] + len(x) // 4
            columns = [batch["doc_id"], batch["source"], batch["part"], pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(begins, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(run, schema)


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", shares: Mapping[str, float] | None = None, sequence_tokens: int = 1024, window_tokens: int = 64 * 1024, tokenizer: str | None = None) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``start`` in the document's tokens, ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` there.

    A document's tokens are its ids and then id 0, so a null or empty text has one token. Sources
    are queues in the order in which their documents are read; a null source is one too. Each
    window of ``window_tokens`` holds every source at its share, to within one token (see
    ``plan_mixture``). Inside a window the sources lie one after another, which keeps documents
    whole, so a single sequence often holds one source only. Windows follow each other without a gap, so all sequences but the last are
    full. Documents are cut only where a window or a sequence ends. Repeated rows are packed each
    for itself. The number of sources must be small, as in a table of mixture shares.
    """
    tokens = saved(_tokenized(docs, id_col, text_col, source_col, tokenizer), "document-tokens")
    sums = saved(tokens.groupBy("source", "part").agg(F.sum("doc_tokens").alias("part_tokens")), "source-tokens")
    totals = {r["source"]: r["n"] for r in sums.groupBy("source").agg(F.sum("part_tokens").alias("n")).collect()}
    packer_plan = docs.sparkSession.sparkContext.broadcast(plan_mixture(totals, shares, window_tokens))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("source", "part", F.coalesce(F.sum("part_tokens").over(earlier), F.lit(0)).alias("part_begin"))
    placed = attach_group_stats(tokens, offsets, ["source", "part"]).select("doc_id", "source", "ids", "doc_tokens", (F.col("begin") + F.col("part_begin")).alias("begin"))
    number = lambda name: F.lit(0).cast("long").alias(name)
    schema = placed.select("doc_id", number("start"), number("length"), "ids", "doc_tokens", number("sequence_id"), number("offset")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(packer_plan.value, sequence_tokens)
        for batch in batches:
            rows, numbers, parts = [], [], []
            for row, (source, begin, n, ids) in enumerate(zip(batch["source"].to_pylist(), batch["begin"].to_pylist(), batch["doc_tokens"].to_pylist(), batch["ids"])):
                data, start = ids.as_buffer(), 0
                for length, sequence, offset in packer.pieces(source, begin, begin + n):
                    rows.append(row)
                    numbers.append((start, length, sequence, offset))
                    parts.append(data[4 * start : 4 * (start + length)].to_pybytes())
                    start += length
            starts, lengths, sequences, offsets_ = np.array(numbers, np.int64).reshape(-1, 4).T
            take = pa.array(rows, pa.int64())
            columns = [batch["doc_id"].take(take), pa.array(starts), pa.array(lengths), pa.array(parts, pa.binary()), batch["doc_tokens"].take(take), pa.array(sequences), pa.array(offsets_)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return placed.mapInArrow(run, schema)
