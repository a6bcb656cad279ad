"""Exact order statistics on integral values without sorting the table.

``values_at_ranks`` finds the value at given 0-based ranks (per group) by narrowing a value range:
each pass counts rows per bucket of the current range (a grouped count, combined on the map side),
the driver picks the bucket holding the rank, and the next pass splits only that bucket. A pass
returns at most ``buckets`` counts per target, so the driver only ever sees bounded histograms.
Once the candidate range holds few rows or few values, one last pass counts exact values.

This gives exact quantiles, exact seeded quotas and exact thresholds over any number of rows,
where ``percentile`` keeps every distinct value of a group in one task's memory and a global sort
or a window over a whole group sends everything through one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX63 = (1 << 63) - 1


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A non-negative 63-bit pseudo-random key from a seed and row values.

    It depends only on the values, so it is the same under any partitioning or retry.
    """
    parts = [F.lit(int(seed))] + [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.xxhash64(*parts).bitwiseAND(F.lit(MAX63))


@dataclass
class _Target:
    group: object
    rank: int
    lo: int
    hi: int
    below: int
    rows: int
    value: int | None = None


def _bucket_counts(data: DataFrame, ranges: list[tuple[object, int, int, int]]) -> DataFrame:
    """Rows per bucket ``b`` of each range ``t``, given as (group, lowest value, highest value, bucket width)."""
    inside = [(F.col("_g") == F.lit(g)) & F.col("_v").between(lo, hi) for g, lo, hi, _ in ranges]
    bucket = [F.expr(f"(_v - ({lo})) div {width}") for _, lo, _, width in ranges]
    if len(ranges) == 1:
        rows = data.where(inside[0]).select(F.lit(0).alias("t"), bucket[0].alias("b"))
    else:
        hits = [F.when(i, F.struct(F.lit(t).alias("t"), b.alias("b"))) for t, (i, b) in enumerate(zip(inside, bucket))]
        rows = data.select(F.explode(F.array_compact(F.array(*hits))).alias("_x")).select("_x.t", "_x.b")
    return rows.groupBy("t", "b").count()


def values_at_ranks(
    df: DataFrame,
    value: Column,
    targets: dict[object, list[int]],
    group: Column | None = None,
    buckets: int = 1 << 14,
    exact_limit: int = 50_000,
) -> dict[tuple[object, int], tuple[int, int, int]]:
    """Value at each requested 0-based rank of the ascending non-null ``value`` (a long), per group.

    ``targets`` maps a group value (``None`` when ``group`` is not given) to the ranks wanted in
    it. Ranks must be below the group's count of non-null values. Each result is
    ``(value, below, equal)``: the value, the number of values strictly below it, and the number
    equal to it.
    """
    data = df.select(
        (group if group is not None else F.lit(0)).alias("_g"), value.cast("long").alias("_v")
    ).where(F.col("_v").isNotNull())
    keys = list(targets)
    if group is None:
        key_of = {None: 0}
    else:
        key_of = {k: k for k in keys}
    wanted = data.where(F.col("_g").isin([key_of[k] for k in keys])) if group is not None else data
    stats = {
        r["_g"]: r
        for r in wanted.groupBy("_g")
        .agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"), F.count(F.lit(1)).alias("n"))
        .collect()
    }
    states: list[_Target] = []
    for k in keys:
        st = stats.get(key_of[k])
        for rank in targets[k]:
            if st is None or not 0 <= rank < st["n"]:
                raise ValueError(f"rank {rank} out of range for group {k!r}")
            states.append(_Target(k, rank, int(st["lo"]), int(st["hi"]), 0, int(st["n"])))
    while True:
        active = [i for i, t in enumerate(states) if t.value is None]
        if not active:
            break
        # Neighbouring ranks mostly lie in one range, whose rows are then counted once for all of them.
        ranges: dict[tuple[object, int, int, int], list[int]] = {}
        widths = {}
        for i in active:
            t = states[i]
            span = t.hi - t.lo + 1
            if span <= buckets or t.rows <= exact_limit:
                width = 1
            else:
                width = -(-span // buckets)
            widths[i] = width
            ranges.setdefault((t.group, t.lo, t.hi, width), []).append(i)
        per_target: dict[int, list[tuple[int, int]]] = {i: [] for i in active}
        shared = list(ranges.values())
        for row in _bucket_counts(data, [(key_of[g], lo, hi, width) for g, lo, hi, width in ranges]).collect():
            for i in shared[row["t"]]:
                per_target[i].append((int(row["b"]), int(row["count"])))
        for i in active:
            t = states[i]
            width = widths[i]
            seen = t.below
            for b, cnt in sorted(per_target[i]):
                if seen + cnt > t.rank:
                    new_lo = t.lo + b * width
                    t.hi = min(t.hi, new_lo + width - 1)
                    t.lo = new_lo
                    t.below = seen
                    t.rows = cnt
                    if width == 1:
                        t.value = new_lo
                    break
                seen += cnt
            else:
                raise RuntimeError("rank not found; input changed between passes")
    return {(t.group, t.rank): (t.value, t.below, t.rows) for t in states}


def _unscaled_long(col: Column, dtype: T.DataType) -> tuple[Column, int]:
    if isinstance(dtype, T.DecimalType):
        if dtype.precision > 18:
            raise TypeError("decimal values wider than 18 digits are not supported")
        return (col * F.lit(10**dtype.scale)).cast("long"), dtype.scale
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return col.cast("long"), 0
    raise TypeError(f"exact quantiles need integral or decimal values, not {dtype.simpleString()}")


def exact_quantile(df: DataFrame, column: str, q: float) -> Decimal | None:
    """The q quantile of the non-null values of ``column``, interpolated linearly between the
    neighbouring order statistics (as ``percentile``), computed without sorting the table.

    Returns an exact ``Decimal``, or ``None`` when the column has no values.
    """
    if not 0.0 <= q <= 1.0:
        raise ValueError("q must be in [0, 1]")
    dtype = df.schema[column].dataType
    as_long, scale = _unscaled_long(F.col(column), dtype)
    m = df.where(F.col(column).isNotNull()).count()
    if m == 0:
        return None
    h = Fraction(str(q)) * (m - 1)
    lo_rank = h.numerator // h.denominator
    hi_rank = min(lo_rank + (1 if h.denominator != 1 else 0), m - 1)
    ranks = sorted({lo_rank, hi_rank})
    found = values_at_ranks(df, as_long, {None: ranks})
    x_lo = Fraction(found[(None, lo_rank)][0])
    x_hi = Fraction(found[(None, hi_rank)][0])
    exact = (x_lo + (h - lo_rank) * (x_hi - x_lo)) / (10**scale)
    return Decimal(exact.numerator) / Decimal(exact.denominator)
