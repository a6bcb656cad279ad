"""Streaming jobs: results equal the batch reports over everything that arrived, and a restart
from the checkpoint neither repeats nor skips input."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from wardlens.functions.scoring import logistic_score
from wardlens.operators import reports
from wardlens.schema import ENCOUNTER_SCHEMA
from wardlens.session import scratch_path
from wardlens.streaming import continuous


def encounter_rows(spark, rows, first_id):
    """Encounter rows from partial dicts (made up for the test); columns not given are null."""
    full = []
    for i, r in enumerate(rows):
        base = {f.name: None for f in ENCOUNTER_SCHEMA.fields}
        base["encounter_id"] = first_id + i
        base["received_at"] = datetime(2025, 1, 1)
        base.update(r)
        full.append(tuple(base[f.name] for f in ENCOUNTER_SCHEMA.fields))
    return spark.createDataFrame(full, ENCOUNTER_SCHEMA)


def first_batch(spark):
    return encounter_rows(
        spark,
        [
            {"department": "Cardiology", "readmitted_30d": 1, "admit_date": date(2024, 3, 2), "age": 70},
            {"department": "Cardiology", "readmitted_30d": 0, "admit_date": date(2024, 3, 9), "age": 50},
            {"department": "Oncology", "readmitted_30d": 1, "admit_date": date(2024, 4, 1), "age": 60},
            {"department": None, "readmitted_30d": 0, "admit_date": None, "age": None},
        ],
        1,
    )


def second_batch(spark):
    # A late row for March and a copy of encounter 3 arrive after the restart.
    late = encounter_rows(
        spark,
        [
            {"department": "Oncology", "readmitted_30d": 0, "admit_date": date(2024, 3, 30), "age": 40,
             "comorbidity_count": 2, "length_of_stay_days": 4},
            {"department": "Neurology", "readmitted_30d": None, "admit_date": date(2024, 5, 5), "age": 33},
        ],
        10,
    )
    return late.unionByName(first_batch(spark).where(F.col("encounter_id") == 3))


def run_in_two_rounds(spark, start_query):
    landing = scratch_path(spark, "landing")
    first_batch(spark).write.parquet(f"{landing}/00000")
    start_query(continuous.arrival_stream(spark, f"{landing}/*", ENCOUNTER_SCHEMA)).awaitTermination()
    second_batch(spark).write.parquet(f"{landing}/00001")
    start_query(continuous.arrival_stream(spark, f"{landing}/*", ENCOUNTER_SCHEMA)).awaitTermination()
    return first_batch(spark).unionByName(second_batch(spark))


def test_department_rates_resume(spark):
    checkpoint, result = scratch_path(spark, "ckpt"), scratch_path(spark, "rates")
    everything = run_in_two_rounds(
        spark, lambda s: continuous.keep_department_rates(s, checkpoint, result)
    )
    got = spark.read.parquet(result).collect()
    want = reports.ranked_rates(everything).collect()
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert sum(r["total_encounters"] for r in got) == 7


def test_monthly_trend_counts_late_rows(spark):
    checkpoint, result = scratch_path(spark, "ckpt"), scratch_path(spark, "trend")
    everything = run_in_two_rounds(spark, lambda s: continuous.keep_monthly_trend(s, checkpoint, result))
    got = spark.read.parquet(result).orderBy("admit_month").collect()
    want = reports.monthly_trend(everything).collect()
    assert got == want
    march = [r for r in got if r["admit_month"] == "2024-03"][0]
    assert march["encounters"] == 3


def test_appended_scores_once_each(spark):
    checkpoint, table = scratch_path(spark, "ckpt"), scratch_path(spark, "scores")
    everything = run_in_two_rounds(spark, lambda s: continuous.append_logistic_scores(s, checkpoint, table))
    got = spark.read.parquet(table)
    assert got.count() == 7
    want = everything.select("encounter_id", logistic_score().alias("readmit_score"))
    assert sorted(got.select("encounter_id", "readmit_score").collect(), key=repr) == sorted(
        want.collect(), key=repr
    )


def test_csv_ingest_quarantines_and_resumes(spark):
    # Made-up delivered lines: a header, a good record, an empty line and one with a bad age.
    good = "P100001,45,Male,Cardiology,City Central,Private,Emergency,2024-02-01,2024-02-04,3,1,120,27.5,101,8400.00,8.0,0"
    bad = "P100002,abc,Female,Oncology,Riverside,Self-Pay,Elective,2024-02-02,2024-02-03,1,0,118,22.0,95,3000.00,7.0,1"
    header = ",".join(f.name for f in ENCOUNTER_SCHEMA.fields[1:-1])
    schema = "file_name string, line_no bigint, line string, received_at timestamp"
    t = datetime(2025, 1, 1)
    rounds = [
        [("a.csv", 1, header, t), ("a.csv", 2, good, t), ("a.csv", 3, "", t)],
        [("b.csv", 1, header, t), ("b.csv", 2, bad, t), ("b.csv", 3, good.replace("P100001", "P100003"), t)],
    ]
    landing, checkpoint = scratch_path(spark, "landing"), scratch_path(spark, "ckpt")
    typed, quarantine = scratch_path(spark, "typed"), scratch_path(spark, "quarantine")
    for i, rows in enumerate(rounds):
        spark.createDataFrame(rows, schema).write.parquet(f"{landing}/{i:05d}")
        stream = continuous.arrival_stream(spark, f"{landing}/*", spark.createDataFrame([], schema).schema)
        continuous.ingest_csv_lines(stream, checkpoint, typed, quarantine).awaitTermination()
    loaded = continuous.read_batched_table(spark, typed)
    assert sorted(r["patient_id"] for r in loaded.collect()) == ["P100001", "P100003"]
    assert loaded.where(F.col("patient_id") == "P100001").first()["bmi"] == Decimal("27.5")
    held = continuous.read_batched_table(spark, quarantine).collect()
    assert sorted((r["file_name"], r["line_no"]) for r in held) == [
        ("a.csv", 1), ("a.csv", 3), ("b.csv", 1), ("b.csv", 2)
    ]
