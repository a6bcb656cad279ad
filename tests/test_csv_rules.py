"""CSV field rules, the null audit and the monthly mean, on lines and counts made up for the tests."""

import datetime
import uuid

from pyspark.sql import functions as F

from wardlens.functions.rounding import round_mean_of_ratios
from wardlens.plans import runs
from wardlens.schema import CSV_HEADER
from wardlens.session import scratch_path
from wardlens.sources import csv_lines

GOOD = "P1,40,Female,Cardiology,Riverside,Private,Elective,2024-01-02,2024-01-05,3,1,120,25.5,90,5000.00,8.0,0"


def _lines(spark, lines):
    rows = [("f", n, line, datetime.datetime(2024, 1, 1)) for n, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string, received_at timestamp")


def test_field_rules(spark):
    lines = [
        CSV_HEADER,
        GOOD,
        GOOD.replace("2024-01-02", "NaN"),
        GOOD.replace("Cardiology", 'Card"io'),
        GOOD.replace("Cardiology", '"Heart, ""main"" ward"'),
        GOOD + "\r",
        GOOD + "\r\r",
        "\ufeff" + GOOD,
        GOOD.replace("25.5", "NaN"),
        GOOD.replace("5000.00", "123456789012.00"),
        GOOD.replace("Cardiology", "x" * 31),
        GOOD + ",1",
        "",
    ]
    table = _lines(spark, lines)
    got = {r["line_no"]: r for r in csv_lines.typed_lines(table).collect()}
    assert [n for n, r in got.items() if r["loaded"]] == [2, 4, 5, 6, 8, 9, 11]
    assert got[4]["department"] == 'Card"io' and got[5]["department"] == 'Heart, "main" ward'
    assert got[9]["bmi"] is None and got[12]["reason"] == "field_count:18"
    found = {(r["line_no"], r["column_name"], r["problem"]) for r in csv_lines.conformance_report(table).collect()}
    assert found == {
        (7, "readmitted_30d", "bad_type"), (10, "billing_amount", "too_large"), (11, "department", "too_long"), (12, None, "field_count")
    }


def test_audit_counts_gaps_from_before_the_fill(spark):
    table = _lines(spark, [CSV_HEADER, GOOD, GOOD.replace("25.5", ""), GOOD.replace("25.5", "30.5").replace("8.0", "")])
    result = runs.sql_cleaning_run(spark, table, f"audit_{uuid.uuid4().hex[:8]}", scratch_path(spark, "warehouse"))
    assert sorted(result.audit.first()) == [1, 1]
    assert sorted(float(r["bmi"]) for r in result.table.collect()) == [25.5, 28.0, 30.5]


def test_mean_of_ratios_holds_large_counts_and_exact_halves(spark):
    def mean(*terms):
        columns = [(F.lit(a).cast("long"), F.lit(b).cast("long")) for a, b in terms]
        return spark.range(1).select(round_mean_of_ratios(columns, 2, mult=100)).first()[0]

    big = 10**12
    assert mean((big // 4, big), (big // 2, big), (3 * big // 4, big)) == 50.0
    assert mean((201, 20_000)) == 1.01
    assert mean((1, 3), (1, 3), (66_703, 200_000), (None, 5)) == 33.34
