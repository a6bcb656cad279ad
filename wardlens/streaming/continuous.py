"""Structured Streaming versions of ingest, reports and scoring.

Each function takes a streaming DataFrame (rows in arrival order, such as a file source over a
landing folder) and starts one streaming query with its progress in ``checkpoint``. Stopping and
restarting with the same checkpoint resumes after the last committed batch: sources replay from
their offset log, aggregate state is restored from the state store, and every sink write is
either the exactly-once file sink or an overwrite keyed by batch id, so no input is counted twice
or missed.

Reports keep their running counts in streaming aggregation state (one row per group, so the state
stays as small as the report) and republish the finished report after every batch. Late rows
simply update their group's counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlens.functions.scoring import logistic_score, risk_tier
from wardlens.operators import reports
from wardlens.schema import KEY, LABEL
from wardlens.sources.csv_lines import line_results, loaded_rows, quarantined_lines, typed_lines


def arrival_stream(
    spark: SparkSession, folder: str, schema, files_per_batch: int = 1
) -> DataFrame:
    """A stream of the Parquet files landing under ``folder``, oldest file first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(folder)
    )


def _start(writer, checkpoint: str, until_caught_up: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def keep_department_rates(
    stream: DataFrame,
    checkpoint: str,
    result_path: str,
    by: str = "department",
    label: str = LABEL,
    until_caught_up: bool = True,
) -> StreamingQuery:
    """Maintain ``ranked_rates`` of the stream at ``result_path`` (Parquet, replaced per batch)."""
    counts = stream.groupBy(by).agg(
        F.count(F.lit(1)).alias("total_encounters"),
        F.sum(F.col(label)).cast("bigint").alias("readmissions"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        reports.ranked_rates_from_counts(batch, by).write.mode("overwrite").parquet(result_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(writer, checkpoint, until_caught_up)


def keep_monthly_trend(
    stream: DataFrame,
    checkpoint: str,
    result_path: str,
    date: str = "admit_date",
    label: str = LABEL,
    until_caught_up: bool = True,
) -> StreamingQuery:
    """Maintain ``monthly_trend`` of the stream at ``result_path``; late rows update their month.

    The state holds one row per month, so rows of any lateness still count toward their month
    without the state growing with the stream.
    """
    counts = reports.monthly_counts(stream, date, label)

    def publish(batch: DataFrame, batch_id: int) -> None:
        reports.trend_from_counts(batch).write.mode("overwrite").parquet(result_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(writer, checkpoint, until_caught_up)


def append_logistic_scores(
    stream: DataFrame, checkpoint: str, table_path: str, until_caught_up: bool = True
) -> StreamingQuery:
    """Append each arriving encounter with its fixed logistic score and tier to a Parquet table."""
    scored = stream.select(KEY, "patient_id", logistic_score().alias("readmit_score")).withColumn(
        "risk_tier", risk_tier("readmit_score")
    )
    writer = scored.writeStream.outputMode("append").format("parquet").option("path", table_path)
    return _start(writer, checkpoint, until_caught_up)


def ingest_csv_lines(
    stream: DataFrame,
    checkpoint: str,
    typed_path: str,
    quarantine_path: str,
    until_caught_up: bool = True,
) -> StreamingQuery:
    """Load arriving CSV lines into a typed table and quarantine the lines that don't load.

    Each batch replaces its own ``batch_id=<n>`` folder in both tables, so a replayed batch
    rewrites the same rows instead of adding them again.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        status = line_results(typed_lines(batch)).persist()
        loaded_rows(status).write.mode("overwrite").parquet(f"{typed_path}/batch_id={batch_id}")
        quarantined_lines(status).write.mode("overwrite").parquet(
            f"{quarantine_path}/batch_id={batch_id}"
        )
        status.unpersist()

    writer = stream.writeStream.foreachBatch(load)
    return _start(writer, checkpoint, until_caught_up)


def read_batched_table(spark: SparkSession, path: str) -> DataFrame:
    """A table written per batch by ``ingest_csv_lines``, without its batch column."""
    return spark.read.parquet(path).drop("batch_id")
