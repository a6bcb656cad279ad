"""Spelling variants of encounter texts."""

import pytest
from pyspark.sql import functions as F

from wardlens import jobs
from wardlens.operators import standardise
from wardlens.schema import ENCOUNTER_COLUMNS, read_encounters


@pytest.mark.parametrize(
    "column, text, want",
    [
        ("department", "CARDIOLOGY ", "Cardiology"),
        ("department", "Oncólogy", "Oncology"),
        ("department", "Orthopaedics", "Orthopedics"),
        ("department", "Neuro", "Neurology"),
        ("department", "Gen. Medicine", None),
        ("department", "general medicine", "General Medicine"),
        ("insurance_type", "Self Pay", "Self-Pay"),
        ("gender", "M", "Male"),
        ("gender", "Unknown", None),
        ("admission_type", "E", None),
        ("admission_type", "Transfer", None),
        ("branch", "-", None),
        ("branch", "", None),
    ],
)
def test_known_value(column, text, want):
    assert standardise.known_value(text, standardise.KNOWN_VALUES[column]) == want


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_only_texts_change(spark, request, folder):
    folder = request.getfixturevalue(folder)
    cleaned, source = jobs.standardised_encounters(spark, folder), read_encounters(spark, folder)
    assert cleaned.columns == ENCOUNTER_COLUMNS and cleaned.count() == source.select("encounter_id").distinct().count()
    others = [c for c in ENCOUNTER_COLUMNS if c not in standardise.KNOWN_VALUES]
    assert cleaned.select(others).exceptAll(source.dropDuplicates(["encounter_id"]).select(others)).isEmpty()
    again = standardise.standardise(cleaned, standardise.match_texts(cleaned))
    assert again.exceptAll(cleaned).isEmpty()
    texts = source.select("encounter_id", F.col("department").alias("old")).distinct().join(cleaned, "encounter_id")
    for old, new in texts.select("old", "department").distinct().collect():
        assert new == (old if old is None else standardise.known_value(old, standardise.KNOWN_VALUES["department"]) or old)
