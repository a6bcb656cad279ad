"""Each job with a reference SQL file returns the same rows as that SQL run in DuckDB."""

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck_for
from wardlens import jobs
from wardlens.sqlfiles import reference_sql, reference_sql_names

# Jobs whose result rows come out in a defined order; the order is compared as well.
ORDERED = {
    "department_rates": ["readmit_rate_pct"],
    "payer_summary": ["readmit_rate_pct"],
    "monthly_trend": ["admit_month"],
    "top_segments": ["age_bucket", "comorbidity_count"],
    "costliest": ["department", "dept_rank"],
    "preview": ["encounter_id"],
    "null_counts": ["column_name"],
    "feature_names": ["slot", "feature"],
    "tier_counts": ["rows"],
    "department_tier_mix": ["department", "risk_tier"],
}


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    got = df.collect()
    con = duck_for(sf001)
    rel = con.sql(reference_sql(name))
    want = rel.fetchall()
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert_same_rows(got, want)
    if name in ORDERED:
        cols = ORDERED[name]
        idx_got = [df.columns.index(c) for c in cols]
        idx_want = [rel.columns.index(c) for c in cols]
        seq_got = [tuple(r[i] for i in idx_got) for r in got]
        seq_want = [tuple(r[i] for i in idx_want) for r in want]
        assert seq_got == seq_want


@pytest.mark.parametrize("name", reference_sql_names())
def test_odd_tables_match_reference_sql(spark, odd_dir, name):
    """The copy with nulls, repeats and dirty text gives the same rows as the SQL."""
    got = getattr(jobs, name)(spark, odd_dir).collect()
    assert_same_rows(got, duck_for(odd_dir).sql(reference_sql(name)).fetchall())
