"""Follow patients over time: who came back after a visit, and which visits form one episode of care."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.operators.joins import attach_group_stats
from wardlens.schema import KEY, LABEL, UNIDENTIFIED_PATIENT

#: A patient who is admitted again within this many days of discharge has come back.
RETURN_DAYS = 30


def all_visits(encounters: DataFrame, pending: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of every visit of both tables, one row per encounter number.

    A number in both tables counts as in ``encounters``.

    Choosing among copies sorts rows in each task, before the shuffle and after it. So the rows are
    first dealt out, which keeps a task's share small however many rows a file's part holds.
    """
    sources = [t.select(KEY, F.struct(F.lit(n).alias("source"), *columns).alias("visit")) for n, t in enumerate([encounters, pending])]
    rows = sources[0].unionByName(sources[1]).withColumn("row", F.monotonically_increasing_id()).repartition("row")
    visits = rows.groupBy(KEY).agg(F.min("visit").alias("visit"))
    return visits.select(KEY, *[F.col("visit")[c].alias(c) for c in columns])


def identified() -> Column:
    """Whether the patient is known: neither null nor the placeholder id."""
    return F.coalesce(F.col("patient_id") != UNIDENTIFIED_PATIENT, F.lit(False))


def find_returns(visits: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``visits`` with ``return_date`` and ``return_visit``: the same patient's next other visit.

    That is the visit with the earliest ``admit_date`` on or after the ``discharge_date``, the lowest
    encounter number first. ``return_visit`` is a struct of its number and its ``carry`` columns.
    Both are null without a return, for unidentified patients and for a missing discharge date.

    Visits are first reduced to two per patient and admit day (the first one could be the visit
    itself), which happens before the shuffle. So the window over a patient holds days, not
    visits, however many visits one patient id has.
    """
    known = visits.where(identified())
    same_day = Window.partitionBy("patient_id", "admit_date").orderBy(KEY)
    early = known.where(F.col("admit_date").isNotNull()).withColumn("place", F.row_number().over(same_day)).where("place <= 2")
    at = lambda place: F.min(F.when(F.col("place") == place, F.struct(KEY, *carry)))
    days = early.groupBy("patient_id", F.col("admit_date").alias("day")).agg(at(1).alias("first"), at(2).alias("second"))
    sought = known.where(F.col("discharge_date").isNotNull()).select("patient_id", F.col("discharge_date").alias("day")).distinct()

    # From the last day back: an admit day comes before a discharge on the same day.
    back = Window.partitionBy("patient_id").orderBy(F.desc("day"), F.col("first").isNull())
    events = days.unionByName(sought, allowMissingColumns=True)
    admitted = F.when(F.col("first").isNotNull(), F.struct("day", "first"))
    later = F.last(admitted, ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, -1))
    events = events.withColumn("later", later)
    admitted = F.when(F.col("first").isNotNull(), F.struct("day", "first", "second", "later"))
    events = events.withColumn("next", F.last(admitted, ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, 0)))
    following = events.where("first IS NULL AND next IS NOT NULL").select("patient_id", F.col("day").alias("discharge_date"), "next", F.lit(0).alias("spread"))

    # Unidentified visits match nothing; their number spreads them over the tasks.
    spread = F.when(identified(), 0).otherwise(F.xxhash64(KEY))
    joined = visits.withColumn("spread", spread).join(following, ["patient_id", "discharge_date", "spread"], "left")
    itself = F.col("next.first")[KEY] == F.col(KEY)
    on_next_day = F.when(~itself, F.struct("next.day", F.col("next.first").alias("visit"))).when(
        F.col("next.second").isNotNull(), F.struct("next.day", F.col("next.second").alias("visit"))
    )
    found = F.coalesce(on_next_day, F.struct(F.col("next.later.day").alias("day"), F.col("next.later.first").alias("visit")))
    return joined.withColumn("found", found).select(*visits.columns, F.col("found.day").alias("return_date"), F.col("found.visit").alias("return_visit"))


def observed_readmissions(visits: DataFrame, carry: Sequence[str] = (), days: int = RETURN_DAYS) -> DataFrame:
    """``find_returns`` with ``return_encounter_id``, ``days_to_return`` and ``returned_30d``.

    ``returned_30d`` is 1 if the patient came back within ``days`` days. It is 0 if they did not and
    the visits reach at least that far past the discharge, and null while that is not known yet,
    without a discharge date and for unidentified patients.
    """
    latest = visits.agg(F.max("admit_date")).first()[0]
    wait = F.datediff("return_date", "discharge_date")
    settled = F.date_add("discharge_date", days) <= F.lit(latest).cast("date")
    outcome = F.when(wait <= days, 1).when(identified() & settled, 0)
    return find_returns(visits, carry).withColumns(
        {"return_encounter_id": F.col("return_visit")[KEY], "days_to_return": wait, "returned_30d": outcome}
    )


def readmission_episodes(visits: DataFrame, days: int = RETURN_DAYS) -> DataFrame:
    """One row per episode of care: a chain of visits, each at most ``days`` days after the last one ended.

    A visit ends on its discharge date, or on its admit date if that is missing or earlier.
    Overlapping visits share an episode. Visits without an admit date or a known patient are left
    out. Visits are first added up per patient and day, so a patient's window holds days, not visits.
    """
    end = F.greatest("admit_date", "discharge_date")
    per_day = visits.where(identified() & F.col("admit_date").isNotNull()).groupBy("patient_id", "admit_date").agg(
        F.min(KEY).alias("first_encounter_id"), F.max(end).alias("end_date"), F.count("*").alias("visits"), F.sum("billing_amount").alias("billing")
    )
    by_day = Window.partitionBy("patient_id").orderBy("admit_date")
    ended = F.max("end_date").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("admit_date") <= F.date_add("ended", days), 0).otherwise(1)
    chained = per_day.withColumn("ended", ended).withColumn("episode", F.sum(starts).over(by_day))
    episodes = chained.groupBy("patient_id", "episode").agg(
        F.min_by("first_encounter_id", "admit_date").alias("first_encounter_id"),
        F.min("admit_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        F.sum("visits").alias("visits"),
        F.sum("billing").cast("decimal(20,2)").alias("total_billing"),
    )
    return episodes.select("first_encounter_id", "patient_id", "start_date", "end_date", "visits", "total_billing")


def followup_savings(flagged: DataFrame, observed: DataFrame) -> DataFrame:
    """What follow-up calls could save per department: its ``flagged`` encounters times the mean bill of a return.

    ``observed`` is the result of ``observed_readmissions`` with ``billing_amount`` carried along.
    A return counts for the department that the patient had left. Every department with flagged
    encounters has a row; null is a department of its own. The savings are an upper estimate: every
    flagged patient would have come back, and every call prevents it.
    """
    bill = F.col("return_visit.billing_amount")
    mean = F.try_divide(F.sum(bill).cast("double"), F.count(bill))
    returns = observed.where("returned_30d = 1").groupBy(F.col("department").alias("left")).agg(F.count("*").alias("returns"), mean.alias("avg_return_bill"))
    counts = flagged.groupBy("department").agg(F.count("*").alias("flagged"))
    joined = attach_group_stats(counts, returns, F.col("department").eqNullSafe(F.col("left")))
    return joined.select(
        "department", "flagged", F.coalesce("returns", F.lit(0)).alias("returns"), "avg_return_bill",
        (F.col("flagged") * F.col("avg_return_bill")).alias("estimated_savings"),
    )


def followup_trial(flagged: DataFrame, prevented: float = 0.2, seed: int = 42, label: str = LABEL) -> tuple[DataFrame, DataFrame]:
    """(report, arms) of a simulated trial of follow-up calls among ``flagged`` encounters with a known outcome.

    A hash of the seed and the patient puts each patient into the arm ``call`` or ``control``, so all
    encounters of a patient share it; every unidentified encounter counts as a patient of its own. A
    readmission in ``call`` is prevented with probability ``prevented``. ``arms`` has one row per
    encounter. The report has one row per arm, also for an empty one.
    """
    chance = lambda name, *columns: F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(name), *columns), 11) / float(1 << 53)
    person = F.when(identified(), F.concat(F.lit("patient "), "patient_id")).otherwise(F.concat(F.lit("encounter "), F.col(KEY).cast("string")))
    arms = flagged.select(KEY, person.alias("person"), label).withColumn("arm", F.when(chance("arm", F.col("person")) < 0.5, "call").otherwise("control"))
    stays = (F.col(label) == 1) & ((F.col("arm") == "control") | (chance("effect", F.col(KEY)) >= prevented))
    arms = arms.withColumn("still_readmitted", stays.cast("int"))
    per_person = arms.groupBy("arm", "person").agg(F.count("*").alias("n"), F.sum(label).alias("returned"), F.sum("still_readmitted").alias("left"))
    sums = per_person.groupBy("arm").agg(F.count("*").alias("patients"), *[F.sum(c).alias(c) for c in ("n", "returned", "left")])
    both = flagged.sparkSession.createDataFrame([("call",), ("control",)], "arm string").join(sums, "arm", "left")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    report = both.select(
        "arm", count("patients").alias("patients"), count("n").alias("encounters"), count("returned").alias("readmissions"),
        count("left").alias("simulated_readmissions"), (F.col("left") * 100.0 / F.col("n")).alias("simulated_rate_pct"),
    )
    return report, arms
