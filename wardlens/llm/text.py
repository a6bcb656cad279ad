"""Small text rules and storage helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.session import scratch_path

#: The characters that separate words: space and U+0009 to U+000D.
SPACES = " \t\n\x0b\x0c\r"
SPACE_CLASS = r"[\x20\x09-\x0D]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def whole_text(column: str | Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def without_spaces(text: Column) -> Column:
    """The text after deleting every separating character."""
    return F.translate(text, SPACES, "")


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other letter as it is."""
    return F.translate(text, UPPER, LOWER)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


#: Where ``saved`` notes its folders at the moment, if anywhere.
_noted: ContextVar[list[str] | None] = ContextVar("saved_tables", default=None)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new path in the shared scratch folder, noted for ``delete_saved``."""
    path = scratch_path(spark, name)
    if _noted.get() is not None:
        _noted.get().append(path)
    return path


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back.

    Later steps read the files instead of computing the rows again, also after an executor is
    lost, and Spark knows the table's true size when it chooses a join.
    """
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def noting_saved(folders: list[str]) -> Iterator[None]:
    """Add the folders that ``saved`` writes in this block to ``folders``, for ``delete_saved``.

    An operator's result reads its saved tables, so only its caller knows when they are no longer
    needed: once the result is written elsewhere.
    """
    token = _noted.set(folders)
    try:
        yield
    finally:
        _noted.reset(token)


def delete_saved(spark: SparkSession, folders: list[str]) -> None:
    """Delete the folders that ``noting_saved`` collected, and empty the list."""
    while folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folders.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def checked_broadcast(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows; a larger one is joined by shuffle."""
    return F.broadcast(df) if df.count() <= max_rows else df
