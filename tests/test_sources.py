"""CSV loads: the inferred-type load gives back the values that were written."""

from bisect import bisect, bisect_left
from datetime import datetime

from pyspark.sql import functions as F

from wardlens import jobs
from wardlens.operators import cleaning, reports
from wardlens.plans import runs
from wardlens.schema import read_csv_lines, read_encounters
from wardlens.session import scratch_path


def test_inferred_job_matches_table(spark, odd_dir):
    got = jobs.csv_inferred(spark, odd_dir)
    want = jobs.read_encounters(spark, odd_dir)
    cols = want.columns
    cast = [F.col(c).cast("double") if t.startswith("decimal") else F.col(c) for c, t in want.dtypes]
    left = sorted(map(tuple, got.select(*cols).collect()), key=repr)
    right = sorted(map(tuple, want.select(*cast).collect()), key=repr)
    assert left == right


def test_validated_split_with_no_rejected_rows(spark):
    df = spark.createDataFrame([(1, 40, 3), (2, 120, 1)], "encounter_id bigint, age int, length_of_stay_days int")
    valid, rejected = cleaning.write_validated(cleaning.validate(df), scratch_path(spark, "validated"))
    assert valid.count() == 2 and rejected.count() == 0
    assert rejected.columns == ["encounter_id", "age", "length_of_stay_days", "failed_rules"]
    assert "failed_rules" not in valid.columns


def test_cleaning_run_saves_its_reports(spark, sf0001):
    result = runs.sql_cleaning_run(
        spark, read_csv_lines(spark, sf0001), "wardlens_cleaning_test", scratch_path(spark, "warehouse")
    )
    assert result.table.where(F.col("bmi").isNull() & F.col("department").isNotNull()).count() == 0
    assert set(result.reports) == {
        "department_rates", "stay_and_cost", "monthly_trend", "top_segments", "costliest", "payer_summary"
    }
    saved = sorted(map(tuple, result.reports["department_rates"].collect()), key=repr)
    assert saved == sorted(map(tuple, reports.ranked_rates(result.table).collect()), key=repr)
    assert spark.catalog.tableExists("wardlens_cleaning_test.encounters_payer_summary")


def test_importance_export_file(spark, sf001):
    exported = jobs.importance_export(spark, sf001)
    lines = [r[0] for r in spark.read.text(exported.inputFiles()).collect()]
    known = {r["feature"]: r["importance"] for r in jobs.feature_importances(spark, sf001).collect()}
    assert lines[0] == "feature,importance" and len(lines) == 16
    values = [float(line.rpartition(",")[2]) for line in lines[1:]]
    assert values == sorted(known.values(), reverse=True)[:15]


def test_approximate_statistics_stay_within_their_rank_error(spark, sf001):
    rows = read_encounters(spark, sf001)
    bills = sorted(r[0] for r in rows.where("billing_amount IS NOT NULL").select("billing_amount").collect())
    found = jobs.approx_cost_quantile(spark, sf001).first()
    assert abs(bisect(bills, found["value"]) / len(bills) - 0.75) < 0.001
    approximate = {r["department"]: r for r in jobs.approx_department_median(spark, sf001).collect()}
    for name in ("Cardiology", "Oncology"):
        values = sorted(r[0] for r in rows.where(F.col("department") == name).where("bmi IS NOT NULL").select(F.col("bmi").cast("double")).collect())
        found = approximate[name]["bmi_median"]
        assert bisect_left(values, found) / len(values) - 0.002 <= 0.5 <= bisect(values, found) / len(values) + 0.002


def test_cleaning_run_caches_no_lines(spark, sf0001, monkeypatch):
    kept = []
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *_: kept.append(df.columns) or df)
    assert not jobs.sql_cleaning_run(spark, sf0001).isEmpty()
    assert not [columns for columns in kept if "line" in columns]
