"""Physical plans: built-in expressions only, pruned scans, bounded broadcasts, partial top-k."""

import pytest

from wardlens import jobs
from wardlens.schema import read_encounters
from wardlens.sqlfiles import reference_sql_names

# Jobs that write files when called; their plans are those of a plain read-back.
WRITERS = {"csv_roundtrip", "csv_inferred", "table_roundtrip"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", sorted(set(reference_sql_names()) - WRITERS))
def test_no_python_in_plan(spark, sf0001, capsys, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001), capsys)
    for node in PYTHON_NODES:
        assert node not in plan


def test_report_scan_reads_only_its_columns(spark, sf0001, capsys):
    plan = plan_of(jobs.department_rates(spark, sf0001), capsys)
    assert "ReadSchema: struct<department:string,readmitted_30d:tinyint>" in plan


def test_costliest_limits_before_shuffle(spark, sf0001, capsys):
    plan = plan_of(jobs.costliest(spark, sf0001), capsys)
    assert plan.count("WindowGroupLimit") >= 2
    assert "Partial" in plan


@pytest.mark.parametrize("name", ["impute_mean", "impute_median"])
def test_imputation_broadcasts_group_statistics(spark, sf0001, capsys, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001), capsys)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
