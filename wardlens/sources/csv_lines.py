"""Typed loading of delivered CSV lines, with a field-level conformance report.

The raw files arrive as one row per line (file name, line number, text). Parsing stays in Spark
expressions: a possessive regular expression reads a line field by field, a field
that is wholly in double quotes loses its quotes and has doubled quotes collapsed, and each field is checked and
converted with a pattern test plus ``try_cast``. Every line is handled on its own, so the work
spreads over all partitions of the line table with no shuffle.

Rules:

* one trailing carriage return and one leading byte order mark are dropped;
* empty lines and header lines are not data;
* a data line needs exactly 17 fields;
* an empty field is null, as is ``NaN`` in a numeric field;
* integers are ASCII digits with an optional sign and an optional ``.0``, within the type;
* decimals are plain numbers, rounded half away from zero to the column's scale, within its
  precision;
* dates are valid ``yyyy-MM-dd``;
* text is kept exactly; it is only reported (not rejected) when longer than its declared size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlens.schema import CSV_HEADER, DECLARED_COLUMNS, DECLARED_FIELDS, TEXT_LIMITS

# One field after its comma: in double quotes, where a quote is doubled, or up to the next comma.
_FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
_QUOTED = '(?s)^".*"$'
_INTEGER = r"^[+-]?[0-9]+(\.0)?\z"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# ``NaN`` marks a missing number. In a date field it stops the line from loading, but as a marker of
# a missing value it is no breach of the declared type to report.
_NAN_DATE = "nan_date"

N_FIELDS = len(DECLARED_FIELDS)


def clean_line(line: Column) -> Column:
    """The line without one trailing carriage return and one leading byte order mark."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.regexp_replace(no_cr, "^\\x{FEFF}", "")


def split_fields(text: Column) -> Column:
    """The unquoted fields of one CSV line as an array of strings."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(1))

    def unquote(f: Column) -> Column:
        inner = F.substring(f, 2, F.greatest(F.length(f) - 2, F.lit(0)))
        return F.when(
            f.rlike(_QUOTED) & (F.length(f) >= 2), F.regexp_replace(inner, '""', '"')
        ).otherwise(f)

    return F.transform(raw, unquote)


def parse_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Classify each line as ``blank``, ``header`` or ``data`` and split data lines into fields.

    Keeps every input column and adds ``line_kind``, ``fields`` and ``n_fields``.
    """
    text = clean_line(F.col(line))
    kind = F.when(text == "", "blank").when(text == F.lit(CSV_HEADER), "header").otherwise("data")
    with_kind = lines.withColumns({"_text": text, "line_kind": kind})
    fields = F.when(F.col("line_kind") == "data", split_fields(F.col("_text")))
    return with_kind.withColumn("fields", fields).withColumn(
        "n_fields", F.when(F.col("fields").isNotNull(), F.size("fields"))
    ).drop("_text")


def _convert(field: Column, name: str, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, problem) of one field; problem is null when the field converts."""
    empty = field == ""
    if isinstance(dtype, T.StringType):
        limit = TEXT_LIMITS.get(name)
        problem = F.lit(None).cast("string")
        if limit is not None:
            problem = F.when(F.length(field) > limit, F.lit("too_long"))
        return F.when(~empty, field), problem
    missing = empty | (field == "NaN")
    if isinstance(dtype, T.DateType):
        ok_shape = field.rlike(_DATE)
        value = F.when(ok_shape, field.try_cast("date"))
        problem = F.when(field == "NaN", F.lit(_NAN_DATE)).when(~empty & value.isNull(), F.lit("bad_type"))
        return value, problem
    if isinstance(dtype, T.DecimalType):
        ok_shape = field.rlike(_NUMBER)
        value = F.when(ok_shape, field.try_cast(dtype))
        problem = F.when(~missing & ~ok_shape, F.lit("bad_type")).when(
            ~missing & value.isNull(), F.lit("too_large")
        )
        return F.when(~missing, value), problem
    ok_shape = field.rlike(_INTEGER)
    digits = F.regexp_replace(field, r"\.0$", "")
    value = F.when(ok_shape, digits.try_cast(dtype))
    problem = F.when(~missing & ~ok_shape, F.lit("bad_type")).when(
        ~missing & value.isNull(), F.lit("too_large")
    )
    return F.when(~missing, value), problem


def convert_fields(parsed: DataFrame) -> DataFrame:
    """Add the 17 typed columns and a ``problems`` array of (column_name, value, problem)."""
    values = {}
    problems = []
    full = F.col("n_fields") == N_FIELDS
    for i, (name, dtype) in enumerate(DECLARED_FIELDS):
        field = F.col("fields")[i]
        value, problem = _convert(field, name, dtype)
        values[name] = F.when(full, value).cast(dtype)
        problems.append(
            F.when(
                full & problem.isNotNull(),
                F.struct(
                    F.lit(name).alias("column_name"),
                    field.alias("value"),
                    problem.alias("problem"),
                ),
            )
        )
    return parsed.withColumns(values).withColumn("problems", F.array_compact(F.array(*problems)))


def _rejecting(problems: Column) -> Column:
    """Problems that stop a line from loading: everything except over-long text."""
    return F.filter(problems, lambda p: p["problem"] != F.lit("too_long"))


def load_status(converted: DataFrame) -> DataFrame:
    """Add ``loaded`` (boolean) and ``reason`` (null when loaded) to converted lines."""
    blocking = _rejecting(F.col("problems"))
    first = blocking[0]
    reason = (
        F.when(F.col("line_kind") != "data", F.col("line_kind"))
        .when(F.col("n_fields") != N_FIELDS, F.format_string("field_count:%d", F.col("n_fields")))
        .when(F.size(blocking) > 0, F.concat(first["problem"], F.lit(":"), first["column_name"]))
    )
    return converted.withColumn("reason", reason).withColumn("loaded", F.col("reason").isNull())


def typed_lines(lines: DataFrame) -> DataFrame:
    """Every input line with its typed columns, ``loaded`` flag and rejection ``reason``."""
    return load_status(convert_fields(parse_lines(lines)))


def line_results(status: DataFrame) -> DataFrame:
    """What ``loaded_rows`` and ``quarantined_lines`` need of ``typed_lines``, without the split fields."""
    return status.select("file_name", "line_no", "line", "reason", "loaded", *DECLARED_COLUMNS)


def loaded_rows(status: DataFrame) -> DataFrame:
    """The loaded lines of ``typed_lines``: file name, line number and the 17 typed columns."""
    return status.where(F.col("loaded")).select("file_name", "line_no", *DECLARED_COLUMNS)


def quarantined_lines(status: DataFrame) -> DataFrame:
    """The lines of ``typed_lines`` that were not loaded, with their text and reason."""
    return status.where(~F.col("loaded")).select("file_name", "line_no", "line", "reason")


def conformance_report(lines: DataFrame) -> DataFrame:
    """One row per field that breaks its declared type, length or size.

    A data line without exactly 17 fields gives one ``field_count`` row with null column and
    value. Header and empty lines give nothing.
    """
    converted = convert_fields(parse_lines(lines)).where(F.col("line_kind") == "data")
    count_problem = F.array(
        F.struct(
            F.lit(None).cast("string").alias("column_name"),
            F.lit(None).cast("string").alias("value"),
            F.lit("field_count").alias("problem"),
        )
    )
    found = F.when(F.col("n_fields") != N_FIELDS, count_problem).otherwise(
        F.filter("problems", lambda p: p["problem"] != F.lit(_NAN_DATE))
    )
    return converted.select("file_name", "line_no", F.explode(found).alias("p")).select(
        "file_name", "line_no", "p.column_name", "p.value", "p.problem"
    )
