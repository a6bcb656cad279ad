"""Declared layout of the encounter tables and the constants the jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The seventeen columns of a delivered encounter record, in file order, with their declared types.
DECLARED_FIELDS: list[tuple[str, T.DataType]] = [
    ("patient_id", T.StringType()),
    ("age", T.IntegerType()),
    ("gender", T.StringType()),
    ("department", T.StringType()),
    ("branch", T.StringType()),
    ("insurance_type", T.StringType()),
    ("admission_type", T.StringType()),
    ("admit_date", T.DateType()),
    ("discharge_date", T.DateType()),
    ("length_of_stay_days", T.IntegerType()),
    ("comorbidity_count", T.IntegerType()),
    ("systolic_bp", T.IntegerType()),
    ("bmi", T.DecimalType(4, 1)),
    ("glucose_level", T.IntegerType()),
    ("billing_amount", T.DecimalType(10, 2)),
    ("satisfaction_score", T.DecimalType(3, 1)),
    ("readmitted_30d", T.ByteType()),
]

DECLARED_COLUMNS: list[str] = [name for name, _ in DECLARED_FIELDS]

DECLARED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in DECLARED_FIELDS])

# The warehouse table adds a surrogate encounter number in front and the arrival time at the end.
ENCOUNTER_SCHEMA = T.StructType(
    [T.StructField("encounter_id", T.LongType(), False)]
    + [T.StructField(n, t, True) for n, t in DECLARED_FIELDS]
    + [T.StructField("received_at", T.TimestampType(), False)]
)

ENCOUNTER_COLUMNS: list[str] = [f.name for f in ENCOUNTER_SCHEMA.fields]

PENDING_COLUMNS: list[str] = [c for c in ENCOUNTER_COLUMNS if c != "readmitted_30d"]

# Declared maximum lengths of the text columns (VARCHAR sizes).
TEXT_LIMITS: dict[str, int] = {
    "patient_id": 10,
    "gender": 10,
    "department": 30,
    "branch": 30,
    "insurance_type": 30,
    "admission_type": 20,
}

# The header line every delivered CSV file starts with.
CSV_HEADER = ",".join(DECLARED_COLUMNS)

# Every unidentified patient has this id.
UNIDENTIFIED_PATIENT = "P000000000"

LABEL = "readmitted_30d"
KEY = "encounter_id"

# Model inputs: one-hot encoded categories, then numeric measures, in this order.
CATEGORICAL_INPUTS = ["gender", "department", "branch", "insurance_type", "admission_type"]
NUMERIC_INPUTS = [
    "age",
    "comorbidity_count",
    "length_of_stay_days",
    "systolic_bp",
    "bmi",
    "glucose_level",
    "billing_amount",
]

# Risk tiers of a readmission probability: label and right-closed upper edge, lowest first.
RISK_TIERS = [("Low", 0.33), ("Medium", 0.66), ("High", 1.0)]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "encounters")


def read_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pending_encounters")


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "encounter_csv")


def distinct_encounters(df: DataFrame) -> DataFrame:
    """Collapse delivered copies: rows with the same encounter number are identical."""
    return df.dropDuplicates([KEY])
