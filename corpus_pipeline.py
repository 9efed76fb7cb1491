"""Prepare a document corpus for training: filter, deduplicate, decontaminate and tokenise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statframe.llm import decontamination, line_quality, near_duplicates, piece_codec, repeated_passages
from statframe.session import fresh_work_path, temporary_tables, write_new


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the line model, fitted on labelled ones, scores below 0.5.

    Every row is judged by its own text, whatever its id; null and empty texts count as one empty line.
    """
    return line_quality.keep_good(docs, line_quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that repeat both id and text are one document. Rows without an id all stay, and so do
    null and empty texts.
    """
    others = near_duplicates.near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("other")).distinct()
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.lit(1))
    rest = docs.join(others, F.col("doc_id") == F.col("other"), "left_anti")
    numbered = rest.select(F.struct("*").alias("row"), "doc_id", F.row_number().over(same).alias("copy"))
    return numbered.where("copy = 1 or doc_id is null").select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages of 100 bytes or more out of a text that an earlier place already holds."""
    cut = repeated_passages.drop_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which 5 % or more of the words repeat passages of benchmark items.

    Every row is judged by itself, with or without an id: rows go by a hash of id and text, which
    repeated rows share. Null and empty texts stay.
    """
    key = F.xxhash64("doc_id", "text")
    rows = docs.select(key.alias("doc_id"), "text")
    found = decontamination.benchmark_overlap(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.where("contaminated").select(F.col("doc_id").alias("hit")).distinct(), key == F.col("hit"), "left_anti")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with the text they decode to. Null and empty texts have no tokens."""
    model = piece_codec.load_pieces()
    tokens = piece_codec.decode(piece_codec.encode(docs, model), model)
    return tokens.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "text")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_each_group),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("piece encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents table, each to what the one before it has written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = fresh_work_path(spark, f"corpus-stage-{number}")
        with temporary_tables():
            write_new(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
    return docs
