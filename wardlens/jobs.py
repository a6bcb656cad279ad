"""Named jobs over a data folder holding ``encounters``, ``pending_encounters`` and
``encounter_csv`` as Parquet tables.

Each job takes a session and the folder and returns a DataFrame. Jobs that write (round trips,
exports, scored tables) write under the session's checkpoint folder. The readmission forest is
trained once per session and data folder and then reused by every job that needs it.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlens.functions.bands import age_band as _age_band
from wardlens.functions.bands import age_bins as _age_bins
from wardlens.functions.bands import flag_above, flag_at_least
from wardlens.functions.bands import month_label as _month_label
from wardlens.functions.scoring import logistic_score as _logistic_score
from wardlens.functions.scoring import risk_tier
from wardlens.operators import cleaning, drift, metrics, profiling, reports, sampling, visits
from wardlens.operators.layout import partitions_for_all_cores, spread
from wardlens.operators.selection import exact_quantile
from wardlens.operators.standardise import match_texts as _match_texts
from wardlens.operators.standardise import standardise
from wardlens.plans import explain, runs
from wardlens.plans import model as mdl
from wardlens.schema import (
    CATEGORICAL_INPUTS,
    DECLARED_SCHEMA,
    ENCOUNTER_COLUMNS,
    ENCOUNTER_SCHEMA,
    KEY,
    LABEL,
    NUMERIC_INPUTS,
    RISK_TIERS,
    distinct_encounters,
    read_csv_lines,
    read_encounters,
    read_pending,
)
from wardlens.session import scratch_path
from wardlens.sources import csv_lines, files

TIER_LEVELS = [t for t, _ in RISK_TIERS]

_lock = threading.Lock()
_trained: dict[tuple[str, ...], runs.TrainedRun] = {}


def _table_version(spark: SparkSession, path: str) -> str:
    """Size, time and files of a stored table, some of which change when it is replaced."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    status = place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place)
    return f"{status.getLen()}:{status.getModificationTime()}:{hash(frozenset(spark.read.parquet(path).inputFiles()))}"


def trained_run(spark: SparkSession, data_dir: str) -> runs.TrainedRun:
    """The forest fitted on the folder's encounters (300 trees, depth 8, seed 42), fitted once
    per session and folder and saved under the checkpoint folder for later scoring. When the
    folder's encounters are replaced, the next job fits a new forest."""
    key = (spark.sparkContext.applicationId, data_dir, _table_version(spark, f"{data_dir}/encounters.parquet"))
    with _lock:
        if key not in _trained:
            table = read_encounters(spark, data_dir)
            _trained[key] = runs.train_risk_model(
                table, model_path=scratch_path(spark, "readmission_model"), partitions=partitions_for_all_cores(table)
            )
        return _trained[key]


# Column labels and flags -----------------------------------------------------------------------


def age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report age band of every encounter."""
    df = read_encounters(spark, data_dir)
    return df.select(KEY, "age", _age_band("age").alias("age_bucket"))


def age_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right-closed model age bin of every encounter."""
    df = read_encounters(spark, data_dir)
    return df.select(KEY, "age", _age_bins("age").alias("age_bucket"))


def month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admit year and month of every encounter."""
    df = read_encounters(spark, data_dir)
    return df.select(KEY, "admit_date", _month_label("admit_date").alias("admit_month"))


def comorbidity_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three or more comorbidities."""
    df = read_encounters(spark, data_dir)
    return df.select(
        KEY, "comorbidity_count", flag_at_least("comorbidity_count", 3).alias("high_comorbidity")
    )


def high_cost_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills strictly above the exact table-wide 75th percentile."""
    df = read_encounters(spark, data_dir)
    cut = exact_quantile(df, "billing_amount", 0.75)
    return df.select(KEY, "billing_amount", flag_above("billing_amount", cut).alias("is_high_cost"))


def engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis table before modelling."""
    return runs.engineered_features(read_encounters(spark, data_dir))


# Profiles --------------------------------------------------------------------------------------


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five encounters by encounter number, for a quick look at a delivery."""
    return profiling.preview(read_encounters(spark, data_dir))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the encounters table."""
    return profiling.table_shape(read_encounters(spark, data_dir))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing BMI and missing satisfaction counts, the audit run before filling BMI."""
    return profiling.null_audit(read_encounters(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in every column of encounters, one row per column."""
    return profiling.null_counts(read_encounters(spark, data_dir))


def overall_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30-day readmission rate over labelled rows, as a fraction and a percentage."""
    return profiling.outcome_rate(read_encounters(spark, data_dir))


def rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded readmission percentage per department over labelled rows, highest first."""
    return profiling.outcome_rate_by(read_encounters(spark, data_dir), "department")


def group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median BMI and satisfaction per department, the values the imputer fills in."""
    return profiling.group_medians(read_encounters(spark, data_dir))


def approx_department_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department medians with a bounded rank error, for tables too large for exact ones."""
    return profiling.approx_group_medians(read_encounters(spark, data_dir))


def cost_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated 75th percentile of bills, the high-cost cut."""
    return profiling.quantile_table(read_encounters(spark, data_dir), "billing_amount", 0.75)


def approx_cost_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 75th percentile of bills with a bounded rank error, from one sketch pass."""
    return profiling.approx_quantile_table(read_encounters(spark, data_dir), "billing_amount", 0.75)


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of age, comorbidities, stay and bill with the readmission label."""
    return profiling.target_correlations(read_encounters(spark, data_dir))


# Reports ---------------------------------------------------------------------------------------


def department_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters, readmissions, rounded rate and rank per department, highest rate first."""
    return reports.ranked_rates(read_encounters(spark, data_dir), "department")


def branch_department_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department readmission counts, rates and ranks within each branch."""
    return reports.ranked_rates_within(read_encounters(spark, data_dir), "branch", "department")


def stay_and_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stay and mean bill per branch and admission type."""
    return reports.stay_and_cost(read_encounters(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters, readmissions and rate per admit month, with a trailing three-month mean."""
    return reports.monthly_trend(read_encounters(spark, data_dir))


def department_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly readmission trend of each department, with its trailing mean."""
    return reports.department_monthly_trend(read_encounters(spark, data_dir))


def top_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten age-band and comorbidity segments (20 rows or more) with the highest rates."""
    return reports.top_segments(read_encounters(spark, data_dir))


def costliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest bills of each department, with their position."""
    return reports.costliest(read_encounters(spark, data_dir))


def payer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean satisfaction, readmission rate and mean bill per insurance type."""
    return reports.payer_summary(read_encounters(spark, data_dir))


def adjusted_department_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department readmissions against those to be expected from their patients' ages and comorbidities."""
    df = distinct_encounters(read_encounters(spark, data_dir).select(KEY, "department", "age", "comorbidity_count", LABEL))
    return reports.adjusted_rates(df.withColumn("age_bucket", _age_band("age")))


# Patients over time ----------------------------------------------------------------------------


def _visits(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return visits.all_visits(read_encounters(spark, data_dir), read_pending(spark, data_dir), columns)


def observed_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who came back within 30 days of discharge, seen from later visits instead of the recorded label."""
    observed = visits.observed_readmissions(_visits(spark, data_dir, "patient_id", "admit_date", "discharge_date"))
    return observed.select(KEY, "patient_id", "discharge_date", "return_encounter_id", "days_to_return", "returned_30d")


def readmission_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits chained into episodes of care, with the length and the whole cost of each chain."""
    return visits.readmission_episodes(_visits(spark, data_dir, "patient_id", "admit_date", "discharge_date", "billing_amount"))


def followup_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What calls to the flagged pending encounters could save, per department."""
    seen = _visits(spark, data_dir, "patient_id", "admit_date", "discharge_date", "department", "billing_amount")
    return visits.followup_savings(_flagged_pending(spark, data_dir), visits.observed_readmissions(seen, ["billing_amount"]))


def followup_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """A simulated trial of follow-up calls to high-risk patients; every encounter's arm is written."""
    df = read_encounters(spark, data_dir).where(F.col(LABEL).isNotNull() & (_logistic_score() > F.lit(0.66)))
    report, arms = visits.followup_trial(distinct_encounters(df.select(KEY, "patient_id", LABEL)))
    arms.write.parquet(scratch_path(spark, "followup_trial_arms"))
    return report


# Fixed logistic score --------------------------------------------------------------------------


def logistic_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-coefficient readmission probability of every encounter."""
    df = read_encounters(spark, data_dir)
    return df.select(KEY, _logistic_score().alias("readmit_score"))


def risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low, Medium or High tier of every encounter's fixed logistic score."""
    scored = logistic_score(spark, data_dir)
    return scored.withColumn("risk_tier", risk_tier("readmit_score"))


def tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters per fixed-score risk tier, empty tiers shown as zero."""
    return profiling.value_counts(risk_tiers(spark, data_dir), "risk_tier", TIER_LEVELS)


def logistic_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, share, observed readmission rate and mean score of each fixed-score tier."""
    df = read_encounters(spark, data_dir)
    scored = df.select(_logistic_score().alias("readmit_score"), LABEL)
    return reports.tier_summary(scored.withColumn("risk_tier", risk_tier("readmit_score")), TIER_LEVELS)


def department_tier_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of each fixed-score risk tier per department, the dashboard's breakdown."""
    df = read_encounters(spark, data_dir)
    tiers = df.select("department", risk_tier(_logistic_score()).alias("risk_tier"))
    return reports.tier_mix(tiers, TIER_LEVELS)


def pending_logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed logistic score and tier of every pending encounter."""
    df = read_pending(spark, data_dir)
    score = _logistic_score()
    return df.select(KEY, "patient_id", score.alias("readmit_score")).withColumn(
        "risk_tier", risk_tier("readmit_score")
    )


def _flagged_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_pending(spark, data_dir)
    scored = df.select("department", KEY, "patient_id", _logistic_score().alias("readmit_score"))
    return distinct_encounters(scored.where(F.col("readmit_score") > F.lit(0.66)))


def followup_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-risk pending encounters, numbered by score within each department for follow-up calls."""
    high = _flagged_pending(spark, data_dir)
    ranked = reports.number_within_groups(high, "department", "readmit_score", KEY, "priority")
    return ranked.select("department", KEY, "patient_id", "readmit_score", "priority").orderBy(
        F.col("department").asc_nulls_first(), "priority"
    )


def _logistic_eval_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_encounters(spark, data_dir)
    raw = _logistic_score()
    return (
        distinct_encounters(df.select(KEY, LABEL, raw.alias("_raw")))
        .where(F.col(LABEL).isNotNull() & F.col("_raw").isNotNull())
        .withColumn("score", F.round("_raw", 6))
        .withColumn("predicted", (F.col("_raw") > F.lit(0.5)).cast("int"))
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve of the fixed logistic score against the label."""
    return metrics.roc_auc(_logistic_eval_rows(spark, data_dir), "score")


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the fixed score's predictions."""
    return metrics.class_report(_logistic_eval_rows(spark, data_dir), "predicted")


# Cleaning and sampling -------------------------------------------------------------------------


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters with missing BMI filled by the exactly rounded department mean."""
    return cleaning.impute_group_mean(read_encounters(spark, data_dir), "bmi", "department")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters with missing BMI and satisfaction filled by the department medians."""
    return cleaning.impute_group_median(read_encounters(spark, data_dir))


def standardised_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters without delivered copies, with spelling variants brought to the known values.

    The cleaned table is written, and beside it (``<path>_unmatched``) the texts that match no known
    value, with their column and number of rows.
    """
    df, path = distinct_encounters(read_encounters(spark, data_dir)), scratch_path(spark, "standardised")
    found = _match_texts(df).persist()
    found.where("standard IS NULL").select("column", "text", "rows").orderBy("column", F.desc("rows"), "text").coalesce(1).write.parquet(f"{path}_unmatched")
    standardise(df, found).write.parquet(path)
    found.unpersist()
    return spark.read.parquet(path)


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking a row rule; valid and rejected rows are written once, split by status."""
    checked = cleaning.validate(read_encounters(spark, data_dir))
    _, rejected = cleaning.write_validated(checked, scratch_path(spark, "validated"))
    return rejected.select(KEY, "age", "length_of_stay_days", "failed_rules")


def constraint_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of encounters breaking each row rule, every rule shown."""
    return cleaning.violation_counts(read_encounters(spark, data_dir))


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters with a seeded, exact number of BMI and satisfaction values blanked."""
    return sampling.inject_nulls(read_encounters(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 train and test split of labelled encounters that keeps class shares."""
    split = sampling.stratified_split(read_encounters(spark, data_dir).select(KEY, LABEL))
    return split.select(KEY, LABEL, "is_test")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights over the training side of the split."""
    return sampling.class_weights(sampling.stratified_split(read_encounters(spark, data_dir).select(KEY, LABEL)))


# Sources and sinks -----------------------------------------------------------------------------


def _delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered CSV lines; few of them are spread over the cores, since each is checked field by field."""
    lines = read_csv_lines(spark, data_dir)
    return spread(lines, partitions_for_all_cores(lines))


def csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the delivered CSV lines; the other lines go to a quarantine folder."""
    status = csv_lines.typed_lines(_delivered_lines(spark, data_dir))
    out = scratch_path(spark, "csv_typed")
    flagged = status.select(
        "file_name",
        "line_no",
        "line",
        "reason",
        *DECLARED_SCHEMA.names,
        F.when(F.col("loaded"), "loaded").otherwise("quarantined").alias("line_status"),
    )
    flagged.write.mode("overwrite").partitionBy("line_status").parquet(out)
    stored = T.StructType([f for f in flagged.schema.fields if f.name != "line_status"])
    loaded = files.read_partition(spark, out, stored, "line_status", "loaded")
    return loaded.select("file_name", "line_no", *DECLARED_SCHEMA.names)


def schema_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the delivered CSV lines that breaks its declared type, length or size."""
    return csv_lines.conformance_report(_delivered_lines(spark, data_dir))


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters written as CSV with a header and read back with the declared types."""
    path = files.write_csv(read_encounters(spark, data_dir), scratch_path(spark, "csv_roundtrip"))
    return files.read_csv(spark, path, ENCOUNTER_SCHEMA)


def csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters written as CSV and loaded the way the analysis loads a file: column types
    inferred from the values (whole numbers as int, decimals as double), the two dates parsed.

    Inference reads the folder once more before the load; ``csv_typed`` with the declared schema
    avoids that pass and is the load to use for large deliveries.
    """
    path = files.write_csv(read_encounters(spark, data_dir), scratch_path(spark, "csv_inferred"))
    return files.read_csv_inferred(spark, path, ["admit_date", "discharge_date"])


def table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters saved as a catalog table in a database created if absent, read back by name."""
    df = read_encounters(spark, data_dir)
    location = scratch_path(spark, "warehouse")
    table = files.save_table(spark, df, "wardlens_encounters", "encounters", location)
    return table.select(*ENCOUNTER_COLUMNS)


def sql_cleaning_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SQL-style cleaning run: load, audit, fill BMI in the stored table, run the reports."""
    result = runs.sql_cleaning_run(
        spark, _delivered_lines(spark, data_dir), "wardlens_cleaning", scratch_path(spark, "warehouse")
    )
    return result.table.select("file_name", "line_no", *DECLARED_SCHEMA.names)


# Model -----------------------------------------------------------------------------------------


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending encounters encoded with levels learned from discharged encounters."""
    return mdl.encode_features(read_encounters(spark, data_dir), read_pending(spark, data_dir))


def feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name of each slot of the model's input vector."""
    levels = mdl.category_levels(read_encounters(spark, data_dir))
    names = mdl.slot_names(levels)
    return spark.createDataFrame(list(enumerate(names)), "slot bigint, feature string")


def model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out metrics of the readmission forest."""
    return runs.evaluation(runs.test_scores(trained_run(spark, data_dir)))


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest probability and predicted class of each test encounter."""
    return runs.test_scores(trained_run(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest and boosted trees on the same held-out encounters; the boosted model is saved."""
    run = trained_run(spark, data_dir)
    boosted = mdl.fit_boosted_model(run.split, run.model)
    boosted.save(scratch_path(spark, "boosted_model"))
    tested = [runs.test_scores(run, model).withColumn("model", F.lit(name)) for name, model in (("forest", run.model), ("boosted", boosted))]
    return metrics.compare_scores(tested)


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named impurity importances of every model input, highest first."""
    return trained_run(spark, data_dir).model.importances(spark)


def importance_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen most important inputs, written as feature,importance CSV and read back."""
    top = trained_run(spark, data_dir).model.importances(spark).limit(15)
    path = files.write_csv(top.coalesce(1), scratch_path(spark, "feature_importance"))
    return spark.read.options(**files.CSV_OPTIONS).schema("feature string, importance double").csv(
        path
    ).orderBy(F.col("importance").desc())


def pending_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest risk and tier of pending encounters; the scored table is written and read back."""
    run, pending = trained_run(spark, data_dir), read_pending(spark, data_dir)
    scored = runs.score_pending(run.model, run.medians, pending, partitions_for_all_cores(pending))
    out = scratch_path(spark, "pending_scored")
    scored.select(KEY, "patient_id", "predicted_readmit_risk", "risk_tier").write.mode(
        "overwrite"
    ).parquet(out)
    return spark.read.parquet(out)


def readmission_risk_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis run: train, evaluate, score and tier every encounter, export; the scored table."""
    run = trained_run(spark, data_dir)
    result = runs.readmission_risk_run(
        spark, run.source, scratch_path(spark, "risk_run"), run=run
    )
    return result.scored


def scored_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's scored table, exported as CSV and read back with its declared types."""
    return readmission_risk_run(spark, data_dir)


def forest_tier_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of each forest risk tier per department and branch, for the dashboard."""
    return reports.grouped_tier_shares(readmission_risk_run(spark, data_dir), ["department", "branch"], TIER_LEVELS)


def saved_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending encounters scored from the saved forest and medians alone, as a later run does."""
    run = trained_run(spark, data_dir)
    model, medians, pending = mdl.ReadmissionModel.load(run.model_path), runs.saved_medians(spark, run.model_path), read_pending(spark, data_dir)
    scored = runs.score_pending(model, medians, pending, partitions_for_all_cores(pending))
    out = scratch_path(spark, "pending_scored")
    scored.select(KEY, "patient_id", "predicted_readmit_risk", "risk_tier").write.parquet(out)
    return spark.read.parquet(out)


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether pending encounters still look like those the forest learned from, input by input."""
    known, pending = (distinct_encounters(t.select(KEY, *CATEGORICAL_INPUTS, *NUMERIC_INPUTS)) for t in (read_encounters(spark, data_dir), read_pending(spark, data_dir)))
    return drift.input_drift(known, pending, CATEGORICAL_INPUTS, NUMERIC_INPUTS)


def risk_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every input raised or lowered each pending encounter's forest score."""
    run, pending = trained_run(spark, data_dir), read_pending(spark, data_dir)
    filled = runs.fill_from_medians(distinct_encounters(pending), run.medians)
    return explain.explain_scores(run.model, filled, "predicted_readmit_risk", partitions=partitions_for_all_cores(pending))
