"""Segment reports over the encounter table.

Every report is a grouped aggregate: a partial aggregate on each input partition, one shuffle of
the small partial results, and a final aggregate. Windows (ranks, rolling means) run only over
the aggregated rows, whose number is bounded by the number of groups, never by the table size.
Text keys are grouped exactly as stored; a null key is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.bands import age_band, month_label
from wardlens.operators.joins import attach_group_stats
from wardlens.session import checkpoint_root
from wardlens.functions.rounding import rate_pct, round_mean, round_mean_of_ratios, unscaled
from wardlens.schema import LABEL

_WIDE = "decimal(38,0)"
_DIGITS = 10**18


def ratio_order_keys(num: Column, den: Column) -> list[Column]:
    """Sort keys that order groups by the exact ratio num/den (0 <= num <= den).

    The ratio's first 36 decimal digits, as two integers, separate any two distinct ratios of
    counts below 10^18, and equal ratios (1/2 and 2/4) give equal keys. Dividing doubles could
    merge close but different ratios.
    """
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    scaled = (n * F.lit(_DIGITS)).cast(_WIDE)
    rem1 = F.pmod(scaled, d)
    q1 = ((scaled - rem1) / d).cast(_WIDE)
    scaled2 = (rem1 * F.lit(_DIGITS)).cast(_WIDE)
    q2 = ((scaled2 - F.pmod(scaled2, d)) / d).cast(_WIDE)
    return [q1, q2]


def _count_and_positives(label: str) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_encounters"),
        F.sum(F.col(label)).cast("bigint").alias("readmissions"),
    ]


def _ranked(agg: DataFrame, partition: list[str] | None) -> DataFrame:
    q1, q2 = ratio_order_keys(F.col("readmissions"), F.col("total_encounters"))
    w = Window.orderBy(q1.desc_nulls_last(), q2.desc_nulls_last())
    if partition:
        w = Window.partitionBy(*partition).orderBy(q1.desc_nulls_last(), q2.desc_nulls_last())
    return agg.withColumns(
        {
            "readmit_rate_pct": rate_pct(F.col("readmissions"), F.col("total_encounters")),
            "risk_rank": F.rank().over(w).cast("bigint"),
        }
    )


def ranked_rates(df: DataFrame, by: str = "department", label: str = LABEL) -> DataFrame:
    """Rows, positives, exact rounded rate and rank per group, highest rate first.

    Ranks compare unrounded ratios exactly; equal ratios share a rank and leave a gap, and
    groups whose labels are all null rank last.
    """
    return ranked_rates_from_counts(df.groupBy(by).agg(*_count_and_positives(label)), by)


def ranked_rates_from_counts(agg: DataFrame, by: str = "department") -> DataFrame:
    """``ranked_rates`` from per-group ``total_encounters`` and ``readmissions`` counts."""
    out = _ranked(agg, None)
    return out.select(by, "total_encounters", "readmissions", "readmit_rate_pct", "risk_rank").orderBy(
        F.col("readmit_rate_pct").desc_nulls_last(), F.col("risk_rank"), F.col(by).asc_nulls_first()
    )


def ranked_rates_within(
    df: DataFrame, within: str = "branch", by: str = "department", label: str = LABEL
) -> DataFrame:
    """``ranked_rates`` of ``by`` inside each value of ``within``, ordered by ``within`` and rank."""
    agg = df.groupBy(within, by).agg(*_count_and_positives(label))
    out = _ranked(agg, [within])
    return out.select(
        within, by, "total_encounters", "readmissions", "readmit_rate_pct", "risk_rank"
    ).orderBy(F.col(within).asc_nulls_first(), "risk_rank", F.col(by).asc_nulls_first())


def stay_and_cost(
    df: DataFrame,
    by: tuple[str, str] = ("branch", "admission_type"),
    stay: str = "length_of_stay_days",
    bill: str = "billing_amount",
) -> DataFrame:
    """Mean stay (1 place) and mean bill (0 places) per group, rounded exactly.

    Ordered by the first key (nulls first), then the rounded mean bill descending.
    """
    agg = df.groupBy(*by).agg(
        F.sum(stay).alias("_stay_sum"),
        F.count(stay).alias("_stay_n"),
        F.sum(bill).alias("_bill_sum"),
        F.count(bill).alias("_bill_n"),
    )
    out = agg.select(
        *by,
        round_mean(F.col("_stay_sum"), F.col("_stay_n"), 0, 1).alias("avg_los"),
        round_mean(unscaled(F.col("_bill_sum"), 2), F.col("_bill_n"), 2, 0).alias("avg_billing"),
    )
    return out.orderBy(
        F.col(by[0]).asc_nulls_first(),
        F.col("avg_billing").desc_nulls_last(),
        F.col(by[1]).asc_nulls_first(),
    )


def _trend(agg: DataFrame, partition: list[str], n: int) -> DataFrame:
    order = F.col("admit_month").asc_nulls_first()
    w = Window.partitionBy(*partition).orderBy(order) if partition else Window.orderBy(order)
    terms = [(F.col("readmissions"), F.col("encounters"))]
    for back in range(1, n):
        terms.append(
            (F.lag("readmissions", back).over(w), F.lag("encounters", back).over(w))
        )
    return agg.withColumns(
        {
            "readmit_rate_pct": rate_pct(F.col("readmissions"), F.col("encounters")),
            "rolling_3mo_avg_rate": round_mean_of_ratios(terms, 2, mult=100),
        }
    )


def monthly_counts(df: DataFrame, date: str = "admit_date", label: str = LABEL) -> DataFrame:
    """Rows and positives per ``yyyy-MM`` month of ``date``."""
    return (
        df.select(month_label(date).alias("admit_month"), F.col(label))
        .groupBy("admit_month")
        .agg(
            F.count(F.lit(1)).alias("encounters"),
            F.sum(F.col(label)).cast("bigint").alias("readmissions"),
        )
    )


def trend_from_counts(agg: DataFrame, n: int = 3) -> DataFrame:
    """``monthly_trend`` from per-month ``encounters`` and ``readmissions`` counts."""
    out = _trend(agg, [], n)
    return out.select(
        "admit_month", "encounters", "readmissions", "readmit_rate_pct", "rolling_3mo_avg_rate"
    ).orderBy(F.col("admit_month").asc_nulls_first())


def monthly_trend(
    df: DataFrame, date: str = "admit_date", n: int = 3, label: str = LABEL
) -> DataFrame:
    """Monthly rows, positives and rate, with the mean rate of each month and the n-1 before it.

    The trailing mean is over rows of the result (months without encounters are not filled),
    skips months with a null rate, and is rounded once, exactly. A null date is its own month,
    sorted first.
    """
    return trend_from_counts(monthly_counts(df, date, label), n)


def department_monthly_trend(
    df: DataFrame, by: str = "department", date: str = "admit_date", n: int = 3, label: str = LABEL
) -> DataFrame:
    """``monthly_trend`` computed separately for each value of ``by``."""
    agg = (
        df.select(F.col(by), month_label(date).alias("admit_month"), F.col(label))
        .groupBy(by, "admit_month")
        .agg(
            F.count(F.lit(1)).alias("encounters"),
            F.sum(F.col(label)).cast("bigint").alias("readmissions"),
        )
    )
    out = _trend(agg, [by], n)
    return out.select(
        by, "admit_month", "encounters", "readmissions", "readmit_rate_pct", "rolling_3mo_avg_rate"
    ).orderBy(F.col(by).asc_nulls_first(), F.col("admit_month").asc_nulls_first())


def top_segments(
    df: DataFrame,
    min_rows: int = 20,
    k: int = 10,
    age: str = "age",
    count_col: str = "comorbidity_count",
    label: str = LABEL,
) -> DataFrame:
    """The k (age band, comorbidity count) segments of at least ``min_rows`` rows with the
    highest rounded rate; ties broken by the segment keys, nulls first."""
    agg = (
        df.select(age_band(age).alias("age_bucket"), F.col(count_col), F.col(label))
        .groupBy("age_bucket", count_col)
        .agg(
            F.count(F.lit(1)).alias("patients"),
            F.sum(F.col(label)).cast("bigint").alias("_pos"),
        )
        .where(F.col("patients") >= min_rows)
    )
    out = agg.select(
        "age_bucket", count_col, "patients", rate_pct(F.col("_pos"), F.col("patients")).alias("readmit_rate_pct")
    )
    return out.orderBy(
        F.col("readmit_rate_pct").desc_nulls_last(),
        F.col("age_bucket").asc_nulls_first(),
        F.col(count_col).asc_nulls_first(),
    ).limit(k)


def costliest(
    df: DataFrame,
    by: str = "department",
    n: int = 5,
    amount: str = "billing_amount",
    tie: str = "patient_id",
) -> DataFrame:
    """The n largest amounts of each group, numbered 1..n, ties broken by ``tie``.

    The filter on the row number becomes a per-group limit that runs before the shuffle, so
    each input partition sends at most n rows per group.
    """
    w = Window.partitionBy(by).orderBy(F.col(amount).desc_nulls_last(), F.col(tie).asc_nulls_last())
    ranked = df.select(by, tie, amount).withColumn("dept_rank", F.row_number().over(w).cast("bigint"))
    return (
        ranked.where(F.col("dept_rank") <= n)
        .select(by, tie, amount, "dept_rank")
        .orderBy(F.col(by).asc_nulls_first(), "dept_rank")
    )


def payer_summary(
    df: DataFrame,
    by: str = "insurance_type",
    satisfaction: str = "satisfaction_score",
    bill: str = "billing_amount",
    label: str = LABEL,
) -> DataFrame:
    """Rows, mean satisfaction (2 places), rate (2 places) and mean bill (0 places) per group,
    highest rate first. Means skip missing values and round exactly."""
    agg = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("patients"),
        F.sum(satisfaction).alias("_sat_sum"),
        F.count(satisfaction).alias("_sat_n"),
        F.sum(F.col(label)).cast("bigint").alias("_pos"),
        F.sum(bill).alias("_bill_sum"),
        F.count(bill).alias("_bill_n"),
    )
    out = agg.select(
        by,
        "patients",
        round_mean(unscaled(F.col("_sat_sum"), 1), F.col("_sat_n"), 1, 2).alias("avg_satisfaction"),
        rate_pct(F.col("_pos"), F.col("patients")).alias("readmit_rate_pct"),
        round_mean(unscaled(F.col("_bill_sum"), 2), F.col("_bill_n"), 2, 0).alias("avg_billing"),
    )
    return out.orderBy(F.col("readmit_rate_pct").desc_nulls_last(), F.col(by).asc_nulls_first())


def number_within_groups(
    df: DataFrame,
    by: str,
    score: str,
    tie: str,
    out: str = "priority",
) -> DataFrame:
    """Number the rows of each group 1, 2, ... by ``score`` descending, then ``tie`` ascending.

    A window over a whole group would put a large group into one task, and any split by score
    still leaves rows with equal scores together. Instead the rows are range-partitioned and
    sorted on (group, score, tie), so even one hot (group, score) pair is cut across tasks, and
    each row takes its position in that order. The positioned rows are checkpointed, so the
    positions are computed once and survive a lost executor. A small aggregate then counts each
    group's rows per partition; a running sum over those counts gives the group's offset in every
    partition. That table has at most (partitions + groups) rows and is broadcast after a size
    check.
    """
    checkpoint_root(df.sparkSession)
    order = [F.col(by).asc_nulls_first(), F.col(score).desc_nulls_last(), F.col(tie).asc_nulls_first()]
    # Within a partition, position ids increase in sort order and a group's rows are adjacent.
    positioned = (
        df.orderBy(*order)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_pos"))
        .checkpoint()
    )
    counts = positioned.groupBy(by, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    offsets = counts.select(
        F.col(by).alias("_o_by"),
        F.col("_part").alias("_o_part"),
        "_first",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    cond = F.col(by).eqNullSafe(F.col("_o_by")) & (F.col("_part") == F.col("_o_part"))
    joined = attach_group_stats(positioned, offsets, cond)
    number = F.col("_offset") + (F.col("_pos") - F.col("_first")) + F.lit(1)
    return joined.withColumn(out, number.cast("bigint")).drop(
        "_o_by", "_o_part", "_first", "_offset", "_part", "_pos"
    )


def tier_summary(
    scored: DataFrame,
    levels: list[str],
    tier: str = "risk_tier",
    score: str = "readmit_score",
    label: str = LABEL,
) -> DataFrame:
    """Size, share, positives, exact rounded rate and mean score of each tier, all tiers present.

    Rows without a tier are left out; an empty tier has 0 rows and null rate and mean.
    """
    # One pass of conditional aggregates (three per tier), turned into one row per tier: no
    # grouping key or join to push a filter through, and an empty tier still has its row.
    t = F.col(tier)
    aggs = []
    for i, v in enumerate(levels):
        hit = t == F.lit(v)
        aggs += [
            F.count_if(hit).alias(f"_n{i}"),
            F.sum(F.when(hit, F.col(label))).cast("bigint").alias(f"_pos{i}"),
            F.avg(F.when(hit, F.col(score))).alias(f"_avg{i}"),
        ]
    sums = scored.agg(*aggs)
    total = sum((F.col(f"_n{i}") for i in range(1, len(levels))), F.col("_n0"))
    rows = []
    for i, v in enumerate(levels):
        n, pos = F.col(f"_n{i}"), F.col(f"_pos{i}")
        rows.append(
            F.struct(
                F.lit(v).alias(tier),
                n.cast("bigint").alias("encounters"),
                F.try_divide(n.cast("double") * F.lit(100.0), total.cast("double")).alias("share_pct"),
                pos.alias("readmissions"),
                F.when(n > 0, rate_pct(pos, n)).alias("readmit_rate_pct"),
                F.col(f"_avg{i}").alias("avg_score"),
            )
        )
    return sums.select(F.inline(F.array(*rows)))


def tier_mix(
    scored: DataFrame, levels: list[str], by: str = "department", tier: str = "risk_tier"
) -> DataFrame:
    """Rows and share of each tier within each group, every tier shown (0 when empty).

    The share is 100 × tier rows ÷ the group's rows that have a tier, rounded to 2 places as if
    exact; null when no row of the group has a tier. One grouped pass of conditional counts,
    combined on the map side, so a group holding most rows costs no more than a small one.
    Ordered by group (null first), then by tier as listed.
    """
    t = F.col(tier)
    sums = scored.groupBy(by).agg(
        *[F.count_if(t == F.lit(v)).alias(f"_n{i}") for i, v in enumerate(levels)],
        F.count_if(t.isin(*levels)).alias("_m"),
    )
    rows = [
        F.struct(
            F.lit(v).alias(tier),
            F.lit(i).alias("_order"),
            F.col(f"_n{i}").cast("bigint").alias("encounters"),
            F.when(F.col("_m") > 0, rate_pct(F.col(f"_n{i}"), F.col("_m"))).alias("share_pct"),
        )
        for i, v in enumerate(levels)
    ]
    out = sums.select(by, F.inline(F.array(*rows)))
    return out.orderBy(F.col(by).asc_nulls_first(), "_order").drop("_order")


def grouped_tier_shares(scored: DataFrame, by: list[str], levels: list[str], tier: str = "risk_tier") -> DataFrame:
    """Rows of each tier per group, all rows of the group, and 100 × their unrounded quotient.

    Every tier is shown, with 0 when empty. Rows without a tier count only in the group's rows.
    """
    counts = [F.count_if(F.col(tier) == F.lit(v)).alias(f"_n{i}") for i, v in enumerate(levels)]
    sums = scored.groupBy(*by).agg(*counts, F.count(F.lit(1)).alias("group_encounters"))
    tiers = [F.struct(F.lit(v).alias(tier), F.col(f"_n{i}").alias("encounters")) for i, v in enumerate(levels)]
    rows = sums.select(*by, "group_encounters", F.inline(F.array(*tiers)))
    share = (F.col("encounters") * 100.0 / F.col("group_encounters")).alias("share_pct")
    return rows.select(*by, tier, "encounters", "group_encounters", share)


def adjusted_rates(df: DataFrame, by: str = "department", segment: tuple[str, ...] = ("age_bucket", "comorbidity_count"), label: str = LABEL) -> DataFrame:
    """Readmissions of each group against those to be expected from the kinds of patients it has.

    ``df`` has one row per encounter. An encounter's expected readmission is the rate of its
    ``segment`` over all groups. ``ratio`` is above 1 where more patients return than their segments
    explain, and ``adjusted_rate_pct`` is that ratio times the overall rate. Nothing is rounded.
    Nulls are groups and segments of their own. The windows run over counts per group and segment.
    """
    counts = df.where(F.col(label).isNotNull()).groupBy(by, *segment).agg(F.count("*").alias("n"), F.sum(label).alias("returned"))
    alike, everyone = Window.partitionBy(*segment), Window.partitionBy()
    chance = F.sum("returned").over(alike) / F.sum("n").over(alike)
    groups = counts.withColumn("expected", F.col("n") * chance).groupBy(by).agg(
        F.sum("n").alias("encounters"), F.sum("returned").alias("readmissions"), F.sum("expected").alias("expected_readmissions")
    )
    overall = F.sum("readmissions").over(everyone) / F.sum("encounters").over(everyone)
    ratio = F.try_divide(F.col("readmissions").cast("double"), F.col("expected_readmissions"))
    return groups.withColumn("ratio", ratio).withColumn("adjusted_rate_pct", F.col("ratio") * 100 * overall)
