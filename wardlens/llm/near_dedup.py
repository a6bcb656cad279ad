"""Group documents whose 64-bit SimHash fingerprints differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.components import components
from wardlens.llm.text import saved

#: Shingles whose bits are counted at once; bounds the memory that a very long text takes.
SHINGLES_AT_ONCE = 1 << 16


def simhash(text: bytes, words: int = 3) -> int:
    """The fingerprint of a text: a bit is 1 if over half of its shingles' hashes have it.

    Shingles are runs of ``words`` words, A-Z in lower case, with repeats. A shorter text is one
    shingle; a text without words has fingerprint 0.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(parts) - words + 1)
    last = ends[-1:] if len(parts) < words else ends[words - 1 :]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        pairs = zip(starts[at : min(n, at + SHINGLES_AT_ONCE)].tolist(), last[at : at + SHINGLES_AT_ONCE].tolist())
        hashes = np.array([digest(joined[a:b], 42) for a, b in pairs], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """(doc_id, fingerprint) of every row; a null text counts as empty."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    schema = rows.select("doc_id", F.lit(0).cast("long").alias("fingerprint")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter((simhash(t.as_py() or b"", words) for t in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(marks.view(np.int64))], ["doc_id", "fingerprint"])

    return rows.mapInArrow(run, schema)


def _syndrome(fingerprint: Column) -> Column:
    """Which single bit (1 to 63, 0 for none) separates the low 63 bits from their codeword."""
    out = F.lit(0)
    for j in range(6):
        mask = sum(1 << (i - 1) for i in range(1, 64) if i >> j & 1)
        out = out + F.bit_count(fingerprint.bitwiseAND(F.lit(mask))) % 2 * (1 << j)
    return out


def _steps(radius: int) -> list[tuple[int, int]]:
    """(syndrome, flipped bits) of every way to reach a codeword by flipping at most ``radius`` bits."""
    found = []
    for size in range(radius + 1):
        for places in combinations(range(1, 64), size):
            syndrome = 0
            for i in places:
                syndrome ^= i
            found.append((syndrome, sum(1 << (i - 1) for i in places)))
    return found


def _links(sets: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """For each anchor, link every fingerprint of a linked set to the set's first one."""
    for batch in sets:
        left, right = [], []
        for marks in batch["marks"]:
            rest = np.sort(marks.values.to_numpy(zero_copy_only=False)).view(np.uint64)
            while len(rest) > 1:
                first, reached, rest = int(rest[0].view(np.int64)), [rest[0]], rest[1:]
                while reached and len(rest):
                    near = np.bitwise_count(rest ^ reached.pop()) <= max_bits
                    reached.extend(found := rest[near])
                    left += [first] * len(found)
                    right += found.view(np.int64).tolist()
                    rest = rest[~near]
        yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents linked by fingerprints that differ in at most
    ``max_bits`` bits share the smallest doc_id that links lead to.

    Candidates come from a covering code: the codewords of the Hamming code over the low 63 bits.
    Every 63-bit word lies within 1 bit of a codeword. A fingerprint is sent to each codeword
    within 1 + max_bits / 2 bits (rounded up): the point halfway between two linked fingerprints
    has a codeword within 1 bit, and that codeword is then within reach of both. Fingerprints are
    compared only with those at the same codeword, of which there is a fixed number at most, and
    equal ones are compared once, however many documents share them.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be 0 to 4: each further two bits multiply the copies sent to codewords by about 20")
    spark = docs.sparkSession
    marked = saved(fingerprints(docs, id_col, text_col, words), "fingerprints")
    marks = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    steps = spark.createDataFrame(_steps(1 + (max_bits + 1) // 2), "syndrome int, flips long")
    placed = marks.select("fingerprint", _syndrome(F.col("fingerprint")).alias("syndrome")).join(F.broadcast(steps), "syndrome")
    low_bits = F.lit((1 << 63) - 1)
    anchors = placed.select(F.col("fingerprint").bitwiseAND(low_bits).bitwiseXOR(F.col("flips")).alias("anchor"), "fingerprint")
    shared = anchors.groupBy("anchor").agg(F.collect_list("fingerprint").alias("marks")).where(F.size("marks") > 1).select("marks")
    links = saved(shared.mapInArrow(lambda sets: _links(sets, max_bits), "a long, b long").distinct(), "fingerprint-links")
    roots = components(links)
    rooted = marks.join(roots, marks["fingerprint"] == roots["node"], "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    rooted = saved(rooted, "rooted-fingerprints")
    firsts = saved(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "component-ids")
    named = saved(rooted.join(firsts, "root").select("fingerprint", "component_id"), "named-fingerprints")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
