"""Show how quality filters overlap: what each removes in every order, and its fair share of all removals."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from hashlib import sha256
from itertools import permutations
from math import comb, factorial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.text import saved

#: A: few words. B: repetitive. C: much in capitals. D: holds a symbol of code or markup. E: copy of an earlier document.
FILTERS = "ABCDE"
_NOT_CAPITALS = bytes(c for c in range(256) if not 65 <= c <= 90)
_SYMBOLS = b"#$%&*|"


def failed_filters(text: bytes) -> int:
    """The filters A to D that a text fails, as bits 0 to 3."""
    words = text.split()
    chars = len(text.decode())
    few, repetitive = len(words) < 200, 100 * len(set(words)) < 50 * len(words)
    capitals = 100 * len(text.translate(None, _NOT_CAPITALS)) > 3 * chars
    return few | repetitive << 1 | capitals << 2 | any(s in text for s in _SYMBOLS) << 3


def removals(counts: dict[int, int], n_filters: int = len(FILTERS)) -> list[int]:
    """For each set of filters (as bits), how many documents fail at least one of them; ``counts`` has the documents by failed filters."""
    return [sum(n for failed, n in counts.items() if failed & chosen) for chosen in range(1 << n_filters)]


def solve(matrix: list[list[Fraction]], right: list[Fraction]) -> list[Fraction]:
    """The solution of a regular system of linear equations, by exact elimination."""
    rows = [[*row, value] for row, value in zip(matrix, right)]
    for i in range(len(rows)):
        pivot = next(r for r in range(i, len(rows)) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(len(rows)):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[-1] for row in rows]


def shapley_values(removed: list[int]) -> list[Fraction]:
    """Each filter's Shapley value, given what every set of filters removes.

    They are the additive shares that come closest to the removals of all proper subsets, weighted
    by the Shapley kernel, and add up exactly to what all filters remove together. The last
    unknown of the normal equations is the multiplier of that condition.
    """
    n = len(removed).bit_length() - 1
    matrix, right = [[Fraction(0)] * (n + 1) for _ in range(n + 1)], [Fraction(0)] * (n + 1)
    for chosen in range(1, len(removed) - 1):
        members = [i for i in range(n) if chosen >> i & 1]
        weight = Fraction(n - 1, comb(n, len(members)) * len(members) * (n - len(members)))
        for i in members:
            right[i] += weight * removed[chosen]
            for j in members:
                matrix[i][j] += weight
    for i in range(n):
        matrix[i][n] = matrix[n][i] = Fraction(1)
    right[n] = Fraction(removed[-1])
    return solve(matrix, right)[:n]


def audit(part: str, rows: list[tuple[int, int, int, int]]) -> Iterator[tuple]:
    """The report rows of one part from (failed filters, documents, good ones, toxic ones)."""
    total = sum(r[1] for r in rows)
    removed, good, toxic = (removals({r[0]: r[at] for r in rows}) for at in (1, 2, 3))
    everyone = len(removed) - 1
    shares = [int(v * factorial(len(FILTERS))) for v in shapley_values(removed)]
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, at in enumerate(order, 1):
            after = before | 1 << at
            here = removed[after] - removed[before]
            yield (
                part, "".join(FILTERS[i] for i in order), step, total - removed[after], here, removed[1 << at] - here,
                removed[everyone] - removed[everyone ^ 1 << at], good[after] - good[before], toxic[after] - toxic[before], shares[at],
            )
            before = after


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """One row per part (value of ``part_col``), order of the five filters and step.

    A text fails A with under 200 words, B if under half of its words are distinct, C if over 3% of
    its characters are A-Z, D if it holds one of ``#$%&*|``, and E if a document with a smaller id
    has the same text, in whatever part. Every step counts ``kept``, ``removed``, ``redundant``
    (fail this filter, but are gone), ``unique_fails`` (fail no other filter), ``good_lost`` and
    ``toxic_lost`` (removed here, by ``labels``) and ``shapley``: the filter's removals summed over
    all 120 orders.

    A null text counts as empty and a null part as an empty string. Rows that repeat an id and its
    text count each, and are no copies of each other. Of labels that repeat an id, any 1 counts. An
    empty table has no parts.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            failed, digests = [], []
            for value in batch["text"]:
                text = value.as_py() or b""
                failed.append(failed_filters(text))
                digests.append(sha256(text).digest())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], pa.array(failed, pa.int32()), pa.array(digests, pa.binary())], ["doc_id", "part", "failed", "digest"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(part_col, F.lit("")).alias("part"), F.col(text_col).cast("binary").alias("text"))
    judged = saved(rows.mapInArrow(judge, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, part string, failed int, digest binary"), "judged-texts")

    # Joined by id as well as text, so that a text with very many copies is spread over the tasks.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy(F.col(id_col).alias("doc_id")).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    known = judged.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
    failed = F.col("failed") + F.when(F.col("first").isNull(), 1 << FILTERS.index("E")).otherwise(0)
    counts = known.groupBy("part", failed.alias("failed")).agg(F.count("*").alias("n"), *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic")])

    def report(key: tuple[str], table: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(audit(key[0], list(table[["failed", "n", "good", "toxic"]].itertuples(index=False, name=None))))

    counted = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    return counts.groupBy("part").applyInPandas(report, f"part string, filter_order string, step int, {counted}")
