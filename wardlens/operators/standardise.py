"""Bring spelling variants of texts to known values, so that reports stop splitting groups."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.joins import attach_group_stats

#: The values that each text column of an encounter should have.
KNOWN_VALUES = {
    "gender": ["Male", "Female"],
    "department": ["Cardiology", "Orthopedics", "General Medicine", "Oncology", "Neurology", "Pediatrics"],
    "branch": ["City Central", "Riverside", "North Campus"],
    "insurance_type": ["Private", "Government Scheme", "Self-Pay", "Corporate"],
    "admission_type": ["Emergency", "Elective", "Referral"],
}


def letters_and_digits(text: str) -> str:
    """What of a text is compared: its letters and digits in lower case, without accents."""
    return "".join(c for c in unicodedata.normalize("NFKD", text).lower() if unicodedata.category(c)[0] == "L" or c.isdecimal())


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    at = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a != b and (a[at + 1 :] == b[at + 1 :] or a[at:] == b[at + 1 :] or a[at + 1 :] == b[at:])


def known_value(text: str, values: Sequence[str]) -> str | None:
    """The value that ``text`` spells, or else the only one that it begins or nearly spells; None if there is no single one."""
    own, plain = letters_and_digits(text), {letters_and_digits(v): v for v in values}
    near = [v for p, v in plain.items() if p.startswith(own) or one_edit_apart(own, p)]
    return plain.get(own) or (near[0] if len(near) == 1 else None)


def match_texts(df: DataFrame, known: dict[str, list[str]] | None = None) -> DataFrame:
    """(column, text, rows, standard) for every distinct text; ``standard`` is null where no known value matches."""
    known = known or KNOWN_VALUES
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("text")) for c in known])
    texts = df.select(F.inline(pairs)).where("text IS NOT NULL").groupBy("column", "text").agg(F.count("*").alias("rows"))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [known_value(text, known[column]) for column, text in zip(batch["column"].to_pylist(), batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], ["column", "text", "rows", "standard"])

    return texts.mapInArrow(match, "column string, text string, rows long, standard string")


def standardise(df: DataFrame, matches: DataFrame) -> DataFrame:
    """``df`` with every text that has a known value in ``matches`` replaced by it; all else stays as it is."""
    out = df
    for column in [r[0] for r in matches.select("column").distinct().orderBy("column").collect()]:
        changes = matches.where((F.col("column") == column) & (F.col("standard") != F.col("text"))).select(F.col("text").alias("_text"), F.col("standard").alias("_standard"))
        out = attach_group_stats(out, changes, F.col(column) == F.col("_text")).withColumn(column, F.coalesce("_standard", column)).drop("_text", "_standard")
    return out.select(df.columns)
