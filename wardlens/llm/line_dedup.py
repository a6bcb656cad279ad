"""Remove lines that many documents repeat, with an index of line hashes kept in sorted runs."""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.text import SPACES, lower_ascii, saved, scratch_folder, whole_text

#: Dropped lines are broadcast up to this size (about 10 bytes each, 8 more of them per document); beyond it they are joined by shuffle.
BROADCAST_PLACES = 10_000_000
_STATE = "level int, name string, buckets int"


class LineRuns:
    """An index of lines: for each line hash, in how many documents it was seen and the largest id.

    Every batch adds one run: a table bucketed and sorted by line, with the counts up to then of the
    batch's lines. For these a new batch is merged with all runs, bucket by bucket, so only the
    batch is shuffled. When a level holds ``fanout`` runs they are compacted into one run of the next
    level, so the number of runs grows with the logarithm of the number of batches.
    ``common_in`` documents make a line common. A common line needs no further count, so batches must
    come in falling order of id: the first batch that holds a line then has its largest id.

    The runs lie in ``folder``, with a list of the current ones written after every batch. An index
    opened on the same folder later, in any session, goes on from there.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, common_in: int = 5, fanout: int = 4):
        self.spark, self.folder = spark, folder or scratch_folder(spark, "line-runs")
        self.common_in, self.fanout = common_in, fanout
        states = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/state-*")
        found = states.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(states)
        self.batches = len(found or [])
        #: (level, name, buckets) of every current run.
        self.runs: list[tuple[int, str, int]] = []
        if self.batches:
            self.runs = [tuple(r) for r in spark.read.schema(_STATE).json(f"{self.folder}/state-{self.batches}").collect()]
            for _, name, buckets in self.runs:
                spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {name} (line BINARY, n_docs BIGINT, last_id {self._id_type(name)}) USING parquet "
                    f"CLUSTERED BY (line) SORTED BY (line) INTO {buckets} BUCKETS LOCATION '{self.folder}/{name}'"
                )

    def _id_type(self, name: str) -> str:
        return self.spark.read.parquet(f"{self.folder}/{name}").schema["last_id"].dataType.simpleString()

    def _write(self, rows: DataFrame, level: int) -> None:
        name, buckets = f"line_run_{uuid4().hex}", int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        rows.write.bucketBy(buckets, "line").sortBy("line").option("path", f"{self.folder}/{name}").saveAsTable(name)
        self.runs.append((level, name, buckets))

    def _forget(self, runs: list[tuple[int, str, int]]) -> None:
        """Take runs out of the index and the catalog; their files stay."""
        for _, name, _ in runs:
            self.spark.sql(f"DROP TABLE {name}")
        self.runs = [r for r in self.runs if r not in runs]

    def close(self) -> None:
        """Take all runs out of the catalog. The index can be opened again from its folder."""
        self._forget(self.runs)

    def common(self) -> DataFrame | None:
        """Lines seen in ``common_in`` documents or more, or None before the first batch.

        Once a line is common no later run has it, so none comes twice.
        """
        tables = [self.spark.table(name).where(F.col("n_docs") >= self.common_in) for _, name, _ in self.runs]
        return reduce(DataFrame.unionByName, tables) if tables else None

    def counted(self, batch: DataFrame) -> DataFrame:
        """The lines of a batch of (line, id) with their counts so far, without those that were common before."""
        counts = batch.groupBy("line").agg(F.count("*").alias("n_docs"), F.max("id").alias("last_id"))
        for _, name, _ in self.runs:
            # Of the counts in several runs, the latest one is the largest.
            counts = counts.join(self.spark.table(name).toDF("line", f"n_{name}", f"last_{name}").hint("merge"), "line", "left")
        if not self.runs:
            return counts
        before = F.greatest(F.lit(0), *[f"n_{name}" for _, name, _ in self.runs])
        last = F.greatest("last_id", *[f"last_{name}" for _, name, _ in self.runs])
        return counts.where(before < self.common_in).select("line", (F.col("n_docs") + before).alias("n_docs"), last.alias("last_id"))

    def add(self, batch: DataFrame) -> None:
        """Add a batch of (line, id), one row per line and document."""
        self._write(self.counted(batch), 0)
        level = 0
        while len(full := [r for r in self.runs if r[0] == level]) >= self.fanout:
            rows = self.spark.read.parquet(*[f"{self.folder}/{name}" for _, name, _ in full])
            self._write(rows.groupBy("line").agg(F.max("n_docs").alias("n_docs"), F.max("last_id").alias("last_id")), level + 1)
            self._forget(full)
            level += 1
        self.batches += 1
        self.spark.createDataFrame(self.runs, _STATE).coalesce(1).write.json(f"{self.folder}/state-{self.batches}")


def hashed_lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """(id, row, at, line) of every line long enough: the row's hash, the line's place and its hash."""
    text = whole_text(text_col)
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text).alias("row"), F.posexplode(F.split(text, "\n", -1)).alias("at", "raw"))
    key = F.btrim("raw", F.lit(SPACES))
    return keyed.where(F.length(key) >= min_chars).select("id", "row", "at", F.unhex(F.md5(lower_ascii(key))).alias("line"))


def without_lines(docs: DataFrame, dropped: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per document: ``doc`` with the text without its ``dropped`` lines (row, line places), ``n_lines``, ``n_dropped``."""
    text, lines = whole_text(text_col), F.split(whole_text(text_col), "\n", -1)
    places = saved(dropped.groupBy("row").agg(F.collect_set(F.col("at") + 1).alias("dropped")), "dropped-lines")
    # Places count too, so that the limit holds in bytes.
    size = places.agg(F.count("*") * 8 + F.sum(F.size("dropped"))).first()[0] or 0
    if size <= BROADCAST_PLACES:
        places = F.broadcast(places)
    # The text travels once, as its lines.
    rest = [F.lit(None).cast("string").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns]
    packed = docs.select(F.struct(*rest).alias("doc"), F.xxhash64(id_col, text).alias("row"), lines.alias("lines"))
    joined = packed.join(places, "row", "left")
    kept = F.transform(F.array_except(F.sequence(F.lit(1), F.size("lines")), F.col("dropped")), lambda at: F.element_at("lines", at))
    cleaned = F.when(F.col("dropped").isNull(), F.array_join("lines", "\n")).otherwise(F.array_join(kept, "\n"))
    return joined.select(
        F.col("doc").withField(f"`{text_col}`", cleaned).alias("doc"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def drop_known_lines(docs: DataFrame, runs: LineRuns, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40) -> DataFrame:
    """A new delivery without the lines that earlier ones made common; ``runs`` then counts its other lines too.

    Only the delivery and the index are read, not the earlier documents, which keep their lines.
    The result is that of ``drop_repeated_lines``.
    """
    occurrences, known = saved(hashed_lines(docs, id_col, text_col, min_chars), "line-hashes"), runs.common()
    dropped = occurrences.limit(0) if known is None else occurrences.hint("merge").join(known.select("line"), "line", "left_semi")
    cleaned = without_lines(docs, dropped, id_col, text_col)
    runs.add(occurrences.select("id", "row", "line").distinct().select("line", "id"))
    return cleaned


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, common_in: int = 5, batches: int = 6) -> DataFrame:
    """One row per document: ``doc`` (all its columns, the text without repeated lines),
    ``n_lines`` before and ``n_dropped``.

    A line is compared without spaces at its ends and with A-Z in lower case. Lines of at least
    ``min_chars`` characters that ``common_in`` documents hold stay only in the document with the
    largest id, every occurrence of them there included. A null or empty text is one empty line
    and becomes empty. Rows that repeat an id and its text count as one document and are
    treated alike. Rows without an id count too, and keep all their lines.
    """
    occurrences = saved(hashed_lines(docs, id_col, text_col, min_chars), "line-hashes")
    cuts = occurrences.agg(F.percentile_approx("id", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    runs = LineRuns(docs.sparkSession, common_in=common_in)
    once = saved(occurrences.select("id", "row", "line").distinct(), "document-lines")
    bounds = [None, *sorted(set(cuts)), None]
    for low, high in reversed(list(zip(bounds, bounds[1:]))):
        batch = once
        if low is not None:
            batch = batch.where(F.col("id") > low)
        if high is not None:
            batch = batch.where((F.col("id") <= high) | F.col("id").isNull() if low is None else F.col("id") <= high)
        runs.add(batch.select("line", "id"))
    common = saved(runs.common(), "common-lines")
    runs.close()
    return without_lines(docs, occurrences.join(common, "line").where("id < last_id"), id_col, text_col)
