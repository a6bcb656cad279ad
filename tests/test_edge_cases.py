"""Small hand-built inputs with known answers, including odd rows (nulls, repeats, ties)."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlens.functions import age_band, age_bins, logistic_score, month_label, rate_pct, risk_tier
from wardlens.functions.bands import flag_above, flag_at_least
from wardlens.operators import cleaning, profiling, reports, selection
from wardlens.operators.selection import exact_quantile, values_at_ranks
from wardlens.schema import ENCOUNTER_SCHEMA


def encounters(spark, rows):
    """Encounter rows from partial dicts; every column not given is null.

    The rows are made up for the test.
    """
    full = []
    for i, r in enumerate(rows):
        base = {f.name: None for f in ENCOUNTER_SCHEMA.fields}
        base["encounter_id"] = i + 1
        base["received_at"] = datetime(2025, 1, 1)
        base.update(r)
        full.append(tuple(base[f.name] for f in ENCOUNTER_SCHEMA.fields))
    return spark.createDataFrame(full, ENCOUNTER_SCHEMA)


def test_rate_rounds_as_if_exact(spark):
    df = spark.createDataFrame([(201, 20000), (1, 8), (0, 5), (None, 3)], "p long, n long")
    got = [r[0] for r in df.select(rate_pct(F.col("p"), F.col("n"))).collect()]
    assert got == [1.01, 12.5, 0.0, None]


def test_age_bands_and_bins(spark):
    ages = [0, 29, 30, 50, 51, 70, 71, None, 999, -1, 120, 121]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    rows = df.select(age_band("age"), age_bins("age")).collect()
    assert [r[0] for r in rows] == ["<30", "<30", "30-50", "30-50", "51-70", "51-70", "70+", "70+",
                                    "70+", "<30", "70+", "70+"]
    assert [r[1] for r in rows] == [None, "<30", "<30", "30-50", "51-70", "51-70", "70+", None,
                                    None, None, "70+", None]


def test_month_label_and_flags(spark):
    df = spark.createDataFrame(
        [(date(2024, 3, 9), 2), (None, 3), (date(2025, 12, 30), None)], "d date, c int"
    )
    rows = df.select(month_label("d"), flag_at_least("c", 3)).collect()
    assert [tuple(r) for r in rows] == [("2024-03", 0), (None, 1), ("2025-12", 0)]


def test_risk_tier_edges(spark):
    df = spark.createDataFrame([(x,) for x in [0.0, 0.33, 0.34, 0.66, 0.67, 1.0, None, 1.5]], "s double")
    assert [r[0] for r in df.select(risk_tier("s")).collect()] == [
        None, "Low", "Medium", "Medium", "High", "High", None, None]


def test_logistic_score_exact_zero_logit(spark):
    # z = -4.2 + 0.028*50 + 0.55*2 + 0.10*17 = 0 exactly
    df = encounters(spark, [
        {"age": 50, "comorbidity_count": 2, "length_of_stay_days": 17},
        {"age": None, "comorbidity_count": 2, "length_of_stay_days": 17},
        {"age": 999, "comorbidity_count": 6, "length_of_stay_days": 45, "department": "Oncology"},
        {"age": 1, "comorbidity_count": 0, "length_of_stay_days": 1, "department": "Nephrology"},
    ])
    got = [r[0] for r in df.select(logistic_score()).collect()]
    assert got[0] == 0.5
    assert got[1] is None
    assert got[2] == 0.95
    assert got[3] == 0.02


def test_ranks_share_equal_ratios(spark):
    df = encounters(spark, (
        [{"department": "a", "readmitted_30d": v} for v in (1, 0)]
        + [{"department": "b", "readmitted_30d": v} for v in (1, 1, 0, 0)]
        + [{"department": "c", "readmitted_30d": v} for v in (1, 1, 1, 0)]
        + [{"department": None, "readmitted_30d": None}]
        + [{"department": "A ", "readmitted_30d": 0}]
    ))
    rows = {r["department"]: r for r in reports.ranked_rates(df).collect()}
    assert rows["c"]["risk_rank"] == 1
    assert rows["a"]["risk_rank"] == rows["b"]["risk_rank"] == 2
    assert rows["A "]["risk_rank"] == 4
    assert rows[None]["risk_rank"] == 5 and rows[None]["readmit_rate_pct"] is None


def test_rolling_mean_skips_null_rates(spark):
    df = encounters(spark, (
        [{"admit_date": date(2024, 1, 5), "readmitted_30d": 1}]
        + [{"admit_date": date(2024, 2, 5), "readmitted_30d": None}]
        + [{"admit_date": date(2024, 4, 5), "readmitted_30d": v} for v in (0, 0, 1)]
        + [{"admit_date": None, "readmitted_30d": 0}]
    ))
    rows = reports.monthly_trend(df).collect()
    assert [r["admit_month"] for r in rows] == [None, "2024-01", "2024-02", "2024-04"]
    assert [r["rolling_3mo_avg_rate"] for r in rows] == [0.0, 50.0, 50.0, 66.67]


def test_quantile_interpolates(spark):
    df = spark.createDataFrame([(Decimal(x),) for x in ("10", "20", "30", "40")], "b decimal(10,2)")
    assert exact_quantile(df, "b", 0.75) == Decimal("32.5")
    df2 = spark.createDataFrame([(Decimal(x) if x else None,) for x in ("10", "20", "30", "40", "50", None)], "b decimal(10,2)")
    cut = exact_quantile(df2, "b", 0.75)
    assert cut == Decimal("40")
    assert [r[0] for r in df2.select(flag_above("b", cut)).collect()] == [0, 0, 0, 0, 1, 0]
    empty = spark.createDataFrame([(None,)], "b decimal(10,2)")
    assert exact_quantile(empty, "b", 0.75) is None


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_values_at_ranks_match_sorting(spark, seed):
    import random

    rng = random.Random(seed)
    values = [rng.choice([rng.randint(-10**12, 10**12), 3000, 3000, None]) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(7)
    present = sorted(v for v in values if v is not None)
    ranks = [0, 1, len(present) // 3, len(present) // 2, len(present) - 1]
    found = values_at_ranks(df, F.col("v"), {None: ranks}, buckets=64, exact_limit=10)
    for r in ranks:
        value, below, equal = found[(None, r)]
        assert value == present[r]
        assert below == sum(1 for v in present if v < value)
        assert equal == present.count(value)


def test_neighbouring_ranks_are_counted_once(spark, monkeypatch):
    asked, counts = [], selection._bucket_counts
    monkeypatch.setattr(selection, "_bucket_counts", lambda data, ranges: asked.append(len(ranges)) or counts(data, ranges))
    assert exact_quantile(spark.range(1000), "id", 0.75) == Decimal("749.25")
    assert asked == [1]


def test_medians_and_mean_imputation(spark):
    df = encounters(spark, [
        {"department": "Cardiology", "bmi": Decimal("20.1"), "satisfaction_score": Decimal("8.0")},
        {"department": "Cardiology", "bmi": Decimal("20.2"), "satisfaction_score": None},
        {"department": "Cardiology", "bmi": Decimal("20.0")},
        {"department": "Cardiology", "bmi": Decimal("40.0")},
        {"department": "Cardiology", "bmi": None},
        {"department": None, "bmi": None},
        {"department": "cardiology", "bmi": None},
    ])
    med = {r["department"]: r for r in profiling.group_medians(df).collect()}
    assert med["Cardiology"]["bmi_median"] == 20.15
    assert med["cardiology"]["bmi_median"] is None
    mean = cleaning.impute_group_mean(df).orderBy("encounter_id").collect()
    assert [r["bmi"] for r in mean] == [Decimal("20.1"), Decimal("20.2"), Decimal("20.0"),
                                        Decimal("40.0"), Decimal("25.1"), None, None]
    medf = cleaning.impute_group_median(df).orderBy("encounter_id").collect()
    assert [r["bmi"] for r in medf][4:] == [20.15, None, None]
    assert [r["satisfaction_score"] for r in medf][:2] == [8.0, 8.0]


def test_rules_null_passes(spark):
    df = encounters(spark, [
        {"age": -1, "length_of_stay_days": 0},
        {"age": 120, "length_of_stay_days": 1},
        {"age": None, "length_of_stay_days": None},
        {"age": 121, "length_of_stay_days": 3},
        {"age": 121, "length_of_stay_days": 3},
    ])
    checked = cleaning.validate(df)
    valid, rejected = cleaning.split_valid(checked)
    assert valid.count() + rejected.count() == df.count()
    assert sorted(tuple(r["failed_rules"]) for r in rejected.collect()) == [
        ("chk_age",), ("chk_age",), ("chk_age", "chk_los")]
    counts = {r["rule"]: r["failed_rows"] for r in cleaning.violation_counts(df).collect()}
    assert counts == {"chk_age": 3, "chk_los": 1}


def test_value_counts_show_empty_levels(spark):
    df = spark.createDataFrame([("Low",), ("Low",), ("High",), (None,)], "risk_tier string")
    got = [tuple(r) for r in profiling.value_counts(df, "risk_tier", ["Low", "Medium", "High"]).collect()]
    assert got == [("Low", 2), ("High", 1), ("Medium", 0)]


def test_correlation_null_for_constant(spark):
    df = encounters(spark, [{"age": 40, "readmitted_30d": v, "comorbidity_count": v} for v in (0, 1, 0, 1)])
    got = {r["feature"]: r["correlation"] for r in profiling.target_correlations(df).collect()}
    assert got["age"] is None
    assert got["comorbidity_count"] == pytest.approx(1.0)
    assert got["readmitted_30d"] == pytest.approx(1.0)


def test_worklist_numbering_matches_window(spark):
    import random

    rng = random.Random(7)
    rows = [(rng.choice(["A", "B", None]), i, round(rng.uniform(0.66, 0.95), rng.choice([2, 4, 8]))) for i in range(2000)]
    df = spark.createDataFrame(rows, "department string, encounter_id long, readmit_score double")
    got = {r["encounter_id"]: r["priority"] for r in reports.number_within_groups(
        df, "department", "readmit_score", "encounter_id").collect()}
    by = {}
    for d, i, s in rows:
        by.setdefault(d, []).append((-s, i))
    for d, items in by.items():
        for pos, (_, i) in enumerate(sorted(items), start=1):
            assert got[i] == pos


def test_worklist_numbering_splits_one_hot_score(spark):
    # Most rows share one department and one exact score, so the sort must cut that pair
    # across partitions and still number it 1..n by key.
    rows = [("A", i, 0.8) for i in range(3000)] + [("B", 5000 + i, 0.7 + i / 1000) for i in range(50)]
    rows += [("A", 9000 + i, 0.9) for i in range(5)] + [(None, 9100, 0.75)]
    df = spark.createDataFrame(rows, "department string, encounter_id long, readmit_score double").repartition(8)
    out = reports.number_within_groups(df, "department", "readmit_score", "encounter_id")
    got = {r["encounter_id"]: r["priority"] for r in out.collect()}
    assert len(got) == len(rows)
    assert [got[9000 + i] for i in range(5)] == [1, 2, 3, 4, 5]
    assert [got[i] for i in range(3000)] == list(range(6, 3006))
    assert [got[5000 + i] for i in range(50)] == list(range(50, 0, -1))
    assert got[9100] == 1

def test_tier_mix_shows_every_tier(spark):
    df = spark.createDataFrame(
        [("A", "Low"), ("A", "Low"), ("A", "High"), ("B", None), ("B", "Unknown"), (None, "Medium")],
        "department string, risk_tier string",
    )
    got = [tuple(r) for r in reports.tier_mix(df, ["Low", "Medium", "High"]).collect()]
    assert got == [
        (None, "Low", 0, 0.0), (None, "Medium", 1, 100.0), (None, "High", 0, 0.0),
        ("A", "Low", 2, 66.67), ("A", "Medium", 0, 0.0), ("A", "High", 1, 33.33),
        ("B", "Low", 0, None), ("B", "Medium", 0, None), ("B", "High", 0, None),
    ]
