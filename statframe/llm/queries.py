"""Corpus jobs over a folder of tables, each ``job(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.llm import (
    context_tree,
    decontamination,
    line_quality,
    main_text,
    near_duplicates,
    nearest_vectors,
    piece_codec,
    repeated_passages,
    repeated_windows,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _bucket(parts: int) -> Column:
    """A document's share of a split by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What every document says first: bytes that 100-byte strings from earlier repeat are cut."""
    found = repeated_passages.remove_repeats(_table(spark, folder, "documents"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return found.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; those with checksum 2 of 7 are held out from training."""
    found = context_tree.score_documents(_table(spark, folder, "documents"), F.coalesce(_bucket(7) != 2, F.lit(True)))
    return found.select("doc_id", (~F.col("learn")).alias("held_out"), *found.drop("doc_id", "learn").columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; those with checksum 1 of 3 are held out from training."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(_bucket(3) == 1, F.lit(False))
    model = line_quality.train(documents, _table(spark, folder, "labels").where(~held_out))
    return line_quality.score(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "good_share",
    )


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract(_table(spark, folder, "pages"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 13-word passages of benchmark items."""
    found = decontamination.benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    return nearest_vectors.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 85 % alike."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), width=3, percent=85)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text decoded from them."""
    model = piece_codec.load_pieces()
    tokens = piece_codec.encode(_table(spark, folder, "documents"), model)
    return piece_codec.decode(tokens, model).select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "text")


def documents_without_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document alone says: 35-word windows found in more than one place are cut."""
    found = repeated_windows.drop_repeated_windows(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
