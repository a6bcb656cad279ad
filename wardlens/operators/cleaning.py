"""Row rules and imputation of missing measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.rounding import round_mean, unscaled
from wardlens.operators.joins import attach_group_stats
from wardlens.sources.files import read_partition


def encounter_rules() -> list[tuple[str, Column]]:
    """The table's row constraints: age 0 to 120 inclusive, and a positive stay."""
    return [
        ("chk_age", F.col("age").between(0, 120)),
        ("chk_los", F.col("length_of_stay_days") > 0),
    ]


def failed_rules(rules: list[tuple[str, Column]]) -> Column:
    """Names of the rules a row breaks, in rule order. A rule that evaluates to null passes."""
    return F.array_compact(F.array(*[F.when(~cond, F.lit(name)) for name, cond in rules]))


def validate(df: DataFrame, rules: list[tuple[str, Column]] | None = None) -> DataFrame:
    """The input with a ``failed_rules`` array; an empty array marks a valid row."""
    rules = rules or encounter_rules()
    return df.withColumn("failed_rules", failed_rules(rules))


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows without the rule column, rejected rows with it) of a ``validate`` result."""
    is_valid = F.size("failed_rules") == 0
    return checked.where(is_valid).drop("failed_rules"), checked.where(~is_valid)


def write_validated(checked: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write a ``validate`` result once, split into ``row_status=valid`` and ``=rejected``.

    One scan and one write serve both outputs. Returns the written (valid, rejected) rows, read
    back from ``path``; a side with no rows reads as empty.
    """
    status = F.when(F.size("failed_rules") == 0, "valid").otherwise("rejected")
    checked.withColumn("row_status", status).write.mode("overwrite").partitionBy(
        "row_status"
    ).parquet(path)
    spark = checked.sparkSession
    valid = read_partition(spark, path, checked.schema, "row_status", "valid").drop("failed_rules")
    rejected = read_partition(spark, path, checked.schema, "row_status", "rejected")
    return valid, rejected


def violation_counts(df: DataFrame, rules: list[tuple[str, Column]] | None = None) -> DataFrame:
    """Rows failing each rule, every rule present, from one pass over the table."""
    rules = rules or encounter_rules()
    agg = df.agg(*[F.count_if(~cond).alias(f"_r{i}") for i, (_, cond) in enumerate(rules)])
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("rule"), F.col(f"_r{i}").cast("bigint").alias("failed_rows"))
            for i, (name, _) in enumerate(rules)
        ]
    )
    return agg.select(F.inline(rows))


def impute_group_mean(
    df: DataFrame, column: str = "bmi", by: str = "department"
) -> DataFrame:
    """Fill nulls of a decimal column with its group mean, rounded exactly to the column's scale.

    Groups are exact key values; a null key or a group without values keeps its nulls. Present
    values, the column type and every other column are unchanged.
    """
    dtype = df.schema[column].dataType
    scale = dtype.scale
    stats = (
        df.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(F.sum(column).alias("_sum"), F.count(column).alias("_n"))
        .select(
            by,
            round_mean(unscaled(F.col("_sum"), scale), F.col("_n"), scale, scale)
            .cast(dtype)
            .alias("_fill"),
        )
    )
    joined = attach_group_stats(df, stats, [by])
    return joined.select(
        *[
            F.coalesce(F.col(c), F.col("_fill")).alias(c) if c == column else F.col(c)
            for c in df.columns
        ]
    )


def impute_group_median(
    df: DataFrame, columns: tuple[str, ...] = ("bmi", "satisfaction_score"), by: str = "department"
) -> DataFrame:
    """Fill nulls of each column with its exact group median; the columns become double.

    The medians are computed once over all rows and broadcast back after a size check. A null
    key or a group without values keeps its nulls; present values keep their value.
    """
    stats = (
        df.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(*[F.median(F.col(c)).cast("double").alias(f"_med_{c}") for c in columns])
    )
    joined = attach_group_stats(df, stats, [by])
    return joined.select(
        *[
            F.coalesce(F.col(c).cast("double"), F.col(f"_med_{c}")).alias(c)
            if c in columns
            else F.col(c)
            for c in df.columns
        ]
    )
