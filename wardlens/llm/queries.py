"""The corpus operators applied to a folder's tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm import bpe, collocations, exact_dedup, filter_audit, language_id, language_model, line_dedup, near_dedup, packing, private_data, quality_rules
from wardlens.llm import sharding, toxicity
from wardlens.llm.text import whole_text, without_spaces


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(n: int) -> Column:
    """A document's fold of ``n``, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every text, learned from the labels of four of five folds."""
    labels = _table(spark, folder, "labels").where(_fold(5) != 0)
    scored = toxicity.score_toxicity(_table(spark, folder, "documents"), labels)
    return scored.withColumn("held_out", _fold(5) == 0)


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksum of every text's token ids, and the checksum of the text decoded from them."""
    encoded = bpe.encode_documents(_table(spark, folder, "documents"))
    decoded = bpe.decode_documents(encoded)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return decoded.select("doc_id", n_tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every text, learned from six of seven folds."""
    return language_model.score_documents(_table(spark, folder, "documents"), held_out=_fold(7) == 2)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text, and the checksum of the text without spaces."""
    digest = F.sha2(without_spaces(whole_text("text")), 256)
    docs = _table(spark, folder, "documents").select("doc_id", "text", digest.alias("text_sha256"))
    return exact_dedup.exact_groups(docs, carry=["text_sha256"])


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per document before and after lines that five documents share are removed."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    cleaned = line_dedup.drop_repeated_lines(docs)
    return cleaned.select("doc.doc_id", "n_lines", "n_dropped", F.sha2(F.col("doc.text"), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint (16 hex digits) and group of every document."""
    groups = near_dedup.near_groups(_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the learned rules keep it."""
    judged, _ = quality_rules.judge(_table(spark, folder, "documents"), _table(spark, folder, "labels"), carry=["doc_id"])
    return judged.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of eight, its slot there, and its shard if there were nine."""
    return sharding.shard_documents(_table(spark, folder, "documents")).withColumn("law", F.lit("key"))


def cleaned_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every text with personal data and secrets replaced, and what was replaced."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    cleaned = private_data.replace_private_data(docs, private_data.session_key(spark))
    return cleaned.select("doc.*", "entities")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of 1024 tokens; every 64 sequences hold the sources at their shares."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def collocation_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return collocations.collocations(_table(spark, folder, "documents"))


def filter_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five quality filters removes per language, in every order."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text, learned from three of four folds."""
    return language_id.identify_languages(_table(spark, folder, "documents"), held_out=_fold(4) == 2)
