"""Compare the values of two tables input by input, to see whether new rows still look like known ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.session import checkpoint_root

#: Distinct numbers of an input are added up in this many ranges first, so no window holds them all.
RANGES = 1 << 16


def _levels(known: DataFrame, new: DataFrame, texts: Sequence[str], numbers: Sequence[str]) -> DataFrame:
    """(input, text, number, known, new): how many rows of each table have each value; nulls too."""
    value = lambda name, text, number: F.struct(F.lit(name).alias("input"), text.cast("string").alias("text"), number.cast("decimal(18,4)").alias("number"))
    values = F.array(*[value(c, F.col(c), F.lit(None)) for c in texts], *[value(c, F.lit(None), F.col(c)) for c in numbers])
    sides = [df.select(F.inline(values)).withColumns({"known": F.lit(n), "new": F.lit(1 - n)}) for n, df in ((1, known), (0, new))]
    return sides[0].unionByName(sides[1]).groupBy("input", "text", "number").agg(F.sum("known").alias("known"), F.sum("new").alias("new"))


def input_drift(known: DataFrame, new: DataFrame, texts: Sequence[str], numbers: Sequence[str]) -> DataFrame:
    """One row per input: the shares of nulls in both tables, ``new_values`` and ``drift``.

    ``new_values`` counts the new rows with a text that ``known`` never has or a number outside its
    range. ``drift`` runs from 0 (same distribution) to 1 (nothing shared): for texts half the sum of
    the differences between each value's shares, for numbers the largest difference between the
    shares of values up to any point. It is null if a table has no value of the input. Rows are
    counted per distinct value before anything is compared.
    """
    checkpoint_root(known.sparkSession)
    levels = _levels(known, new, texts, numbers).checkpoint()
    present = F.col("text").isNotNull() | F.col("number").isNotNull()
    rows_of = lambda side, where: F.coalesce(F.sum(F.when(where, F.col(side))), F.lit(0))
    seen = F.when(F.col("known") > 0, F.col("number"))
    inputs = levels.groupBy("input").agg(
        *[rows_of(side, where).alias(f"{side}_{name}") for side in ("known", "new") for name, where in (("present", present), ("null", ~present))],
        F.min(seen).alias("low"), F.max(seen).alias("high"), F.min("number").alias("least"), F.max("number").alias("most"),
    )
    inputs = inputs.checkpoint()

    shares = levels.where(present).join(F.broadcast(inputs), "input")
    share = lambda side, count: F.try_divide(count.cast("double"), F.col(f"{side}_present").cast("double"))
    place = F.coalesce(F.try_divide((F.col("number") - F.col("least")).cast("double"), (F.col("most") - F.col("least")).cast("double")), F.lit(0.0))
    shares = shares.withColumn("range", F.floor(place * (RANGES - 1)))
    ranges = shares.where("number IS NOT NULL").groupBy("input", "range").agg(F.sum("known").alias("k"), F.sum("new").alias("n"))
    before = Window.partitionBy("input").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    below = ranges.select("input", "range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_below") for c in ("k", "n")])
    inside = Window.partitionBy("input", "range").orderBy("number")
    up_to: dict[str, Column] = {side: F.sum(side).over(inside) + F.col(f"{side[0]}_below") for side in ("known", "new")}
    number_gap = F.abs(share("known", up_to["known"]) - share("new", up_to["new"]))
    numeric = shares.where("number IS NOT NULL").join(below, ["input", "range"]).withColumn("gap", number_gap)
    is_new = F.coalesce(~F.col("number").between(F.col("low"), F.col("high")), F.lit(True))
    compared = numeric.groupBy("input").agg(F.sum(F.when(is_new, F.col("new")).otherwise(0)).alias("new_values"), F.max("gap").alias("drift"))
    text_gap = F.abs(share("known", F.col("known")) - share("new", F.col("new")))
    textual = shares.where("text IS NOT NULL").groupBy("input").agg(F.sum(F.when(F.col("known") == 0, F.col("new")).otherwise(0)).alias("new_values"), (F.sum(text_gap) / 2).alias("drift"))

    every = known.sparkSession.createDataFrame([(c,) for c in [*texts, *numbers]], "input string")
    joined = every.join(inputs, "input", "left").join(compared.unionByName(textual), "input", "left")
    nulls = lambda side: F.try_divide(F.col(f"{side}_null").cast("double"), (F.col(f"{side}_null") + F.col(f"{side}_present")).cast("double"))
    return joined.select(
        "input", nulls("known").alias("known_null_share"), nulls("new").alias("pending_null_share"), F.coalesce("new_values", F.lit(0)).alias("new_values"), "drift"
    )
