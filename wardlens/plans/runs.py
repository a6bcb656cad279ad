"""The two end-to-end runs: SQL-style cleaning of delivered files, and the risk analysis.

Each run is a short sequence of Spark jobs whose intermediate results are either written (tables,
CSV folders) or checkpointed to the shared checkpoint folder, so a lost executor costs a stage
retry, never the run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlens.functions.bands import age_bins, flag_above, flag_at_least, month_label
from wardlens.operators import profiling, reports
from wardlens.operators.cleaning import impute_group_mean, impute_group_median
from wardlens.operators.joins import attach_group_stats
from wardlens.operators.layout import spread
from wardlens.operators.metrics import binary_summary, class_report, roc_auc
from wardlens.operators.sampling import stratified_split
from wardlens.operators.selection import exact_quantile
from wardlens.plans.model import (
    ReadmissionModel,
    add_predictions,
    add_risk_tier,
    fit_readmission_model,
)
from wardlens.schema import CATEGORICAL_INPUTS, KEY, LABEL, NUMERIC_INPUTS, RISK_TIERS
from wardlens.session import scratch_path
from wardlens.sources.csv_lines import line_results, loaded_rows, quarantined_lines, typed_lines
from wardlens.sources.files import read_csv, save_table, write_csv

ENGINEERED_COLUMNS = ["age_bucket", "admit_month", "is_high_cost", "high_comorbidity"]


def engineered_features(
    df: DataFrame,
    impute_cols: tuple[str, ...] = ("bmi", "satisfaction_score"),
    by: str = "department",
    cost_col: str = "billing_amount",
    cost_q: float = 0.75,
    comorbidity_min: int = 3,
    medians: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """The analysis table: group-median imputation plus four derived columns.

    ``is_high_cost`` compares each bill with the exact interpolated ``cost_q`` quantile of the
    bills as delivered (before any change); ``high_comorbidity`` flags counts of at least
    ``comorbidity_min``; ``age_bucket`` is the right-closed model age bin; ``admit_month`` is
    ``yyyy-MM``. ``medians`` is the result of ``group_medians`` if that is known already.
    ``partitions`` deals a small table over the cores.
    """
    cut, dealt = exact_quantile(df, cost_col, cost_q), spread(df, partitions)
    imputed = impute_group_median(dealt, impute_cols, by) if medians is None else fill_from_medians(dealt, medians, by).select(*df.columns)
    return imputed.withColumns(
        {
            "age_bucket": age_bins("age"),
            "admit_month": month_label("admit_date"),
            "is_high_cost": flag_above(cost_col, cut),
            "high_comorbidity": flag_at_least("comorbidity_count", comorbidity_min),
        }
    )


@dataclass
class TrainedRun:
    """A fitted forest with the table it was trained from and its split."""

    model: ReadmissionModel
    source: DataFrame
    features: DataFrame
    split: DataFrame
    medians: DataFrame
    model_path: str | None = None
    partitions: int | None = None


def train_risk_model(
    df: DataFrame, seed: int = 42, params: dict | None = None, model_path: str | None = None, partitions: int | None = None
) -> TrainedRun:
    """Engineer features, split 80/20 by class, and fit the forest on the training side.

    The feature table and the department medians are written once; the split and all scoring read
    them. ``partitions`` deals a small table over the cores.

    With ``model_path`` the fitted model is also written there, and the medians beside it, so later
    scoring jobs (or another application) can load it with ``ReadmissionModel.load`` and
    ``saved_medians`` instead of training again.
    """
    spark = df.sparkSession
    stored, medians_path = scratch_path(spark, "features"), _medians_path(model_path or scratch_path(spark, "model"))
    profiling.group_medians(df).write.parquet(medians_path)
    medians = spark.read.parquet(medians_path)
    features = engineered_features(df, medians=medians, partitions=partitions)
    features.write.parquet(stored)
    features = spark.read.schema(features.schema).parquet(stored)
    split = stratified_split(features.select(KEY, LABEL, *CATEGORICAL_INPUTS, *NUMERIC_INPUTS), seed=seed)
    model = fit_readmission_model(split, params=params)
    if model_path is not None:
        model.save(model_path)
    return TrainedRun(model, df, features, split, medians, model_path, partitions)


def test_scores(run: TrainedRun, model: ReadmissionModel | None = None) -> DataFrame:
    """Score and predicted class of each test encounter of the split, by the run's forest or another ``model``."""
    test = run.split.where(F.col("is_test"))
    scored = (model or run.model).score(test, "score", partitions=run.partitions)
    return add_predictions(scored).select(KEY, LABEL, "score", "predicted")


def evaluation(scored_test: DataFrame) -> DataFrame:
    """One row of hold-out metrics from ``test_scores``.

    The three one-row aggregates are computed separately and combined on the driver.
    """
    scored_test = scored_test.persist()
    auc = roc_auc(scored_test, "score").first()
    summary = binary_summary(scored_test).first()
    counts = scored_test.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col(LABEL) == 1).alias("test_positives"),
    ).first()
    scored_test.unpersist()
    row = (
        int(counts["test_rows"]),
        int(counts["test_positives"]),
        auc["roc_auc"],
        summary["accuracy"],
        summary["precision_1"],
        summary["recall_1"],
        summary["f1_1"],
    )
    return scored_test.sparkSession.createDataFrame(
        [row],
        "test_rows bigint, test_positives bigint, roc_auc double, accuracy double, "
        "precision_1 double, recall_1 double, f1_1 double",
    )


@dataclass
class RiskRunResult:
    scored: DataFrame
    metrics: DataFrame
    class_report: DataFrame
    importances: DataFrame
    tier_counts: DataFrame
    scored_path: str
    importances_path: str


def scored_schema(features: DataFrame) -> T.StructType:
    fields = list(features.schema.fields) + [
        T.StructField("predicted_readmit_risk", T.DoubleType(), True),
        T.StructField("risk_tier", T.StringType(), True),
    ]
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in fields])


def readmission_risk_run(
    spark: SparkSession, encounters: DataFrame, out_dir: str, run: TrainedRun | None = None, top_k: int = 15
) -> RiskRunResult:
    """Impute, add features, train and evaluate the forest, score and tier every row, export.

    Writes the scored table as CSV with a header (``<out_dir>/scored``) and the ``top_k``
    importances as ``feature,importance`` CSV (``<out_dir>/feature_importance``). The hold-out
    metrics, the per-class report and the rows per risk tier are written beside them as one-file
    CSV reports (``metrics``, ``class_report``, ``tier_counts``). The returned tables are read
    back from the written folders.
    """
    run = run or train_risk_model(encounters)
    tested = test_scores(run).checkpoint()
    metrics = evaluation(tested)
    report = class_report(tested)
    scored = run.model.score(run.features, "predicted_readmit_risk")
    scored = add_risk_tier(scored, "predicted_readmit_risk")
    scored_path = f"{out_dir.rstrip('/')}/scored"
    write_csv(scored, scored_path)
    importances = run.model.importances(spark)
    top = importances.limit(top_k)
    imp_path = f"{out_dir.rstrip('/')}/feature_importance"
    write_csv(top.coalesce(1), imp_path)
    back = read_csv(spark, scored_path, scored_schema(run.features))
    tiers = profiling.value_counts(back, "risk_tier", [t for t, _ in RISK_TIERS])
    small = {"metrics": metrics, "class_report": report, "tier_counts": tiers}
    written = {}
    for name, table in small.items():
        # Each report has a handful of rows, so one file per report is what a reader wants.
        path = write_csv(table.coalesce(1), f"{out_dir.rstrip('/')}/{name}")
        written[name] = read_csv(spark, path, table.schema)
    return RiskRunResult(
        back, written["metrics"], written["class_report"], top, written["tier_counts"], scored_path, imp_path
    )


def _medians_path(model_path: str) -> str:
    return f"{model_path}_medians"


def saved_medians(spark: SparkSession, model_path: str) -> DataFrame:
    """The medians that scoring fills gaps with, as written beside a saved model."""
    return spark.read.parquet(_medians_path(model_path))


def fill_from_medians(pending: DataFrame, medians: DataFrame, by: str = "department") -> DataFrame:
    """Null ``bmi`` and ``satisfaction_score`` take the same department's value of ``medians``; other rows keep their nulls."""
    filled = attach_group_stats(pending, medians, [by])
    return filled.withColumns(
        {
            "bmi": F.coalesce(F.col("bmi").cast("double"), F.col("bmi_median")),
            "satisfaction_score": F.coalesce(F.col("satisfaction_score").cast("double"), F.col("satisfaction_median")),
        }
    ).drop("bmi_median", "satisfaction_median")


def score_pending(model: ReadmissionModel, medians: DataFrame, pending: DataFrame, partitions: int | None = None) -> DataFrame:
    """Forest risk and tier of recent encounters, imputed with the training table's medians.

    Unseen levels encode as zeros. Copies of a row get equal scores.
    """
    scored = model.score(fill_from_medians(pending, medians), "predicted_readmit_risk", partitions=partitions)
    return add_risk_tier(scored, "predicted_readmit_risk")


@dataclass
class CleaningRunResult:
    table: DataFrame
    quarantine: DataFrame
    audit: DataFrame
    reports: dict[str, DataFrame]


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sql_cleaning_run(
    spark: SparkSession,
    lines: DataFrame,
    database: str,
    location: str | None = None,
    table: str = "encounters",
) -> CleaningRunResult:
    """Load delivered CSV lines into a replaced table, audit nulls, fill BMI in the stored table.

    1. Lines are parsed and converted; loaded rows replace ``<database>.<table>`` and the rest
       (headers, empty and unconvertible lines, with a reason) replace
       ``<database>.<table>_quarantine``.
    2. The null audit counts missing ``bmi`` and ``satisfaction_score`` of the stored rows and is
       saved as ``<database>.<table>_null_audit``, so it keeps the counts from before the fill.
    3. Missing ``bmi`` becomes the exactly rounded department mean; the filled rows are written
       aside and then replace the stored table.
    4. The six reports run on the stored table and are saved beside it as
       ``<database>.<table>_<report>`` tables.
    """
    # Written, not cached: cached blocks are as large as the partitions they come from, and read whole.
    status = _stored(spark, line_results(typed_lines(lines)), "typed_lines")
    stored = save_table(spark, loaded_rows(status), database, table, location)
    quarantine = save_table(spark, quarantined_lines(status), database, f"{table}_quarantine")
    audit = save_table(spark, profiling.null_audit(stored), database, f"{table}_null_audit")
    filled = _stored(spark, impute_group_mean(stored, "bmi", "department"), "filled")
    stored = save_table(spark, filled, database, table)
    report_set = {
        "department_rates": reports.ranked_rates(stored),
        "stay_and_cost": reports.stay_and_cost(stored),
        "monthly_trend": reports.monthly_trend(stored),
        "top_segments": reports.top_segments(stored),
        "costliest": reports.costliest(stored),
        "payer_summary": reports.payer_summary(stored),
    }
    saved = {
        name: save_table(spark, report, database, f"{table}_{name}")
        for name, report in report_set.items()
    }
    return CleaningRunResult(stored, quarantine, audit, saved)
