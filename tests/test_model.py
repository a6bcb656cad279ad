"""The readmission forest: reproducible under any input layout, and sane on real encounters."""

import numpy as np
from pyspark.sql import functions as F

from wardlens import jobs
from wardlens.operators import profiling
from wardlens.plans import runs
from wardlens.schema import read_encounters
from wardlens.session import scratch_path

SMALL_FOREST = {"numTrees": 12, "maxDepth": 5}


def test_forest_learns_and_importances_sum_to_one(spark, sf001):
    run = runs.train_risk_model(read_encounters(spark, sf001), params=SMALL_FOREST)
    metrics = runs.evaluation(runs.test_scores(run)).first()
    assert metrics["roc_auc"] > 0.6
    imp = run.model.importances(spark).collect()
    assert len(imp) == len(run.model.features)
    assert abs(sum(r["importance"] for r in imp) - 1.0) < 1e-9
    assert [r["importance"] for r in imp] == sorted((r["importance"] for r in imp), reverse=True)


def test_full_forest_within_quality_bands(spark, sf001):
    """The analysis as specified (300 trees of depth 8) lands in the expected quality bands:
    overall rate 29% to 35%, Oncology and Cardiology highest among large departments, hold-out
    AUC 0.69 to 0.79, 9% to 19% of encounters in the High tier, and age and comorbidity count
    among the three most important inputs."""
    rate = jobs.overall_rate(spark, sf001).first()["readmit_rate_pct"]
    assert 29.0 <= rate <= 35.0
    depts = jobs.department_rates(spark, sf001).collect()
    total = sum(r["total_encounters"] for r in depts)
    large = [r["department"] for r in depts if r["total_encounters"] >= 0.05 * total]
    assert set(large[:2]) == {"Oncology", "Cardiology"}
    run = jobs.trained_run(spark, sf001)
    auc = runs.evaluation(runs.test_scores(run)).first()["roc_auc"]
    assert 0.69 <= auc <= 0.79
    result = runs.readmission_risk_run(spark, run.source, scratch_path(spark, "risk_run"), run=run)
    assert abs(result.metrics.first()["roc_auc"] - auc) < 1e-12
    assert result.class_report.count() >= 2
    tiers = {r["risk_tier"]: r["rows"] for r in result.tier_counts.collect()}
    assert 0.09 <= tiers["High"] / sum(tiers.values()) <= 0.19
    top3 = [r["feature"] for r in run.model.importances(spark).limit(3).collect()]
    assert {"age", "comorbidity_count"} <= set(top3)


def test_saved_forest_scores_like_the_trained_one(spark, sf001):
    saved, fresh = jobs.saved_forest_scores(spark, sf001), jobs.pending_risk_scores(spark, sf001)
    assert sorted(map(str, saved.collect())) == sorted(map(str, fresh.collect()))
    per_key = saved.groupBy("encounter_id").agg(F.count_distinct("predicted_readmit_risk").alias("n"))
    assert per_key.where("n > 1").isEmpty()


def test_forest_tiers_add_up(spark, sf001):
    rows = jobs.forest_tier_mix(spark, sf001).collect()
    assert len(rows) % 3 == 0
    assert sum(r["encounters"] for r in rows) == read_encounters(spark, sf001).count()


def test_known_medians_give_the_same_features(spark, sf001):
    encounters = read_encounters(spark, sf001)
    known = runs.engineered_features(encounters, medians=profiling.group_medians(encounters), partitions=3)
    plain = runs.engineered_features(encounters)
    assert known.schema == plain.schema and known.exceptAll(plain).isEmpty() and plain.exceptAll(known).isEmpty()


def test_explanations_add_up_to_the_scores(spark, sf001):
    rows = jobs.risk_explanations(spark, sf001)
    assert rows.columns == ["encounter_id", "input", "contribution", "base_risk", "predicted_readmit_risk"]
    sums = rows.groupBy("encounter_id", "base_risk", "predicted_readmit_risk").agg(F.sum("contribution").alias("all"), F.count_distinct("input").alias("n"), F.count("*").alias("rows"))
    assert sums.where("n <> 12 OR rows <> 12 OR abs(base_risk + all - predicted_readmit_risk) > 1e-6").isEmpty()
    scores = jobs.pending_risk_scores(spark, sf001).select("encounter_id", "predicted_readmit_risk").distinct()
    assert sums.count() == scores.count()
    assert scores.join(sums.withColumnRenamed("predicted_readmit_risk", "s"), "encounter_id").where("abs(s - predicted_readmit_risk) > 1e-9").isEmpty()


def test_boosted_trees_beside_the_forest(spark, sf001):
    found = {r["model"]: r for r in jobs.model_comparison(spark, sf001).collect()}
    forest, boosted = found["forest"], found["boosted"]
    assert (forest["test_rows"], forest["test_positives"]) == (boosted["test_rows"], boosted["test_positives"])
    assert all(0.69 <= r["roc_auc"] <= 0.79 for r in found.values()) and abs(forest["roc_auc"] - boosted["roc_auc"]) < 0.03
    assert abs(boosted["mean_score"] - boosted["test_positives"] / boosted["test_rows"]) < 0.03
    assert boosted["brier_score"] < forest["brier_score"]
