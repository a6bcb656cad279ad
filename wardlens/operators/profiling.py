"""Table profiles: shape, missing values, outcome rates, quantiles, medians and correlations.

All of these are single-pass aggregates (or, for exact global quantiles, a few passes of bounded
histograms; see ``selection``). None sorts the table or collects rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators.selection import exact_quantile
from wardlens.schema import KEY, LABEL


def table_shape(df: DataFrame) -> DataFrame:
    """One row: the row count and the column count."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
        "n_columns", F.lit(len(df.columns)).cast("int")
    )


def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Missing values per column, in column order, from one pass over the table."""
    cols = cols or df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_n{i}").cast("bigint").alias("null_count"),
                F.lit(i).alias("_pos"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return counts.select(F.inline(rows)).orderBy("_pos").drop("_pos")


def null_audit(df: DataFrame, cols: dict[str, str] | None = None) -> DataFrame:
    """One row of missing-value counts for the named columns (output name -> column)."""
    cols = cols or {"missing_bmi": "bmi", "missing_satisfaction": "satisfaction_score"}
    return df.agg(
        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(name) for name, c in cols.items()]
    )


def outcome_rate(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Labelled rows, positives, and the positive share as a fraction and a percentage.

    Rows with a missing label are left out of both parts of the rate.
    """
    agg = df.agg(
        F.count(label).alias("labelled_rows"),
        F.sum(F.col(label)).cast("bigint").alias("readmissions"),
    )
    rate = F.try_divide(F.col("readmissions").cast("double"), F.col("labelled_rows").cast("double"))
    return agg.select(
        "labelled_rows",
        "readmissions",
        rate.alias("readmit_rate"),
        (rate * F.lit(100.0)).alias("readmit_rate_pct"),
    )


def outcome_rate_by(df: DataFrame, by: str = "department", label: str = LABEL) -> DataFrame:
    """Unrounded positive percentage per non-null group over labelled rows, highest first."""
    agg = df.where(F.col(by).isNotNull()).groupBy(by).agg(
        F.sum(F.col(label)).alias("_pos"), F.count(label).alias("_n")
    )
    pct = F.try_divide(F.col("_pos").cast("double") * F.lit(100.0), F.col("_n").cast("double"))
    return agg.select(by, pct.alias("readmit_rate_pct")).orderBy(
        F.col("readmit_rate_pct").desc_nulls_last(), F.col(by)
    )


def preview(df: DataFrame, key: str = KEY, n: int = 5) -> DataFrame:
    """The first n rows by ``key`` (a top-k, not a sort of the table)."""
    return df.orderBy(F.col(key).asc_nulls_last()).limit(n)


def group_medians(
    df: DataFrame, cols: dict[str, str] | None = None, by: str = "department"
) -> DataFrame:
    """Exact median of each column per non-null group; the midpoint for an even count.

    ``percentile`` keeps a count per distinct value, so its memory is bounded by the column's
    distinct values (under 20,000 for ``decimal(4,1)``), whatever the group size.
    """
    cols = cols or {"bmi_median": "bmi", "satisfaction_median": "satisfaction_score"}
    return (
        df.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(*[F.median(F.col(c)).cast("double").alias(name) for name, c in cols.items()])
    )


def approx_group_medians(
    df: DataFrame, cols: dict[str, str] | None = None, by: str = "department", accuracy: int = 1000
) -> DataFrame:
    """Median per non-null group with a rank error of at most 1/accuracy of the group's values.

    Each partial aggregate is a fixed-size quantile summary, so any number of values fits.
    """
    cols = cols or {"bmi_median": "bmi", "satisfaction_median": "satisfaction_score"}
    return (
        df.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(
            *[
                F.percentile_approx(F.col(c), 0.5, accuracy).cast("double").alias(name)
                for name, c in cols.items()
            ]
        )
    )


def quantile_table(df: DataFrame, column: str = "billing_amount", q: float = 0.75) -> DataFrame:
    """One row (q, value): the exact interpolated q quantile of the non-null values."""
    value = exact_quantile(df, column, q)
    spark = SparkSession.getActiveSession()
    out = spark.createDataFrame(
        [(float(q), None if value is None else float(value))], "q double, value double"
    )
    return out


def approx_quantile_table(
    df: DataFrame, column: str = "billing_amount", q: float = 0.75, accuracy: int = 10_000
) -> DataFrame:
    """One row (q, value): a q quantile whose rank is within m/accuracy of the exact one."""
    return df.agg(
        F.lit(float(q)).alias("q"),
        F.percentile_approx(F.col(column), q, accuracy).cast("double").alias("value"),
    )


def target_correlations(
    df: DataFrame,
    cols: list[str] | None = None,
    label: str = LABEL,
) -> DataFrame:
    """Pearson correlation of each column with the label over rows where both are present.

    Written with ``regr_sxx``, ``regr_syy`` and ``regr_sxy``, which skip incomplete pairs, so a
    constant column gives null instead of a division error. Highest first, nulls last.
    """
    cols = cols or ["age", "comorbidity_count", "length_of_stay_days", "billing_amount", label]
    y = F.col(label).cast("double")
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.regr_sxy(y, x).alias(f"_sxy{i}"),
            F.regr_sxx(y, x).alias(f"_sxx{i}"),
            F.regr_syy(y, x).alias(f"_syy{i}"),
            F.regr_count(y, x).alias(f"_n{i}"),
        ]
    sums = df.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        denom = F.sqrt(F.col(f"_sxx{i}") * F.col(f"_syy{i}"))
        r = F.when(
            (F.col(f"_n{i}") >= 2) & (F.col(f"_sxx{i}") > 0) & (F.col(f"_syy{i}") > 0),
            F.least(F.greatest(F.try_divide(F.col(f"_sxy{i}"), denom), F.lit(-1.0)), F.lit(1.0)),
        )
        rows.append(F.struct(F.lit(c).alias("feature"), r.alias("correlation")))
    return sums.select(F.inline(F.array(*rows))).orderBy(
        F.col("correlation").desc_nulls_last(), F.col("feature")
    )


def value_counts(df: DataFrame, column: str, levels: list[str], name: str = "rows") -> DataFrame:
    """Rows per level, every level present (0 when empty), nulls and other values left out.

    Highest count first.
    """
    # One conditional count per level in a single pass, turned into one row per level: an empty
    # level keeps its row, and there is no grouping key or join to push a filter through.
    c = F.col(column)
    sums = df.agg(*[F.count_if(c == F.lit(v)).alias(f"_n{i}") for i, v in enumerate(levels)])
    rows = [
        F.struct(F.lit(v).alias(column), F.col(f"_n{i}").cast("bigint").alias(name), F.lit(i).alias("_pos"))
        for i, v in enumerate(levels)
    ]
    out = sums.select(F.inline(F.array(*rows)))
    return out.orderBy(F.col(name).desc(), "_pos").drop("_pos")
