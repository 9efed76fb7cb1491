"""Speech stream: per-speech term counts and a running vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.functions.stopwords import ENGLISH_STOP_WORDS
from statframe.operators import text
from statframe.plans.speech import assemble_speeches
from statframe.session import publish
from statframe.streaming.common import default_dir, read_batches, read_table_stream, run_available, write_batch

DOC_TERMS = "id long, text_len int, text_key string, term string, count long"
DOCS = "id long, text_len int, text_key string"


def _version_key(df: DataFrame) -> DataFrame:
    return df.withColumn("text_len", F.length("text")).withColumn("text_key", F.md5("text"))


def speech_stream_term_counts(spark: SparkSession, folder: str, out_dir: str | None = None,
                              stop_words=None) -> DataFrame:
    """Term document frequencies and occurrences over speeches arriving as a stream.

    Each micro-batch writes the term counts of its speeches, tagged with the version of
    the text they came from (``<out>/doc_terms``). The vocabulary counts every speech
    id once, in the version with the longest text, so repeats and arrival order do not
    change it and a replayed batch only rewrites its own folder.
    """
    out = out_dir or default_dir(spark, "speech_stream_term_counts", folder)
    stop = ENGLISH_STOP_WORDS if stop_words is None else stop_words

    def handle(batch: DataFrame, batch_id: int) -> None:
        docs = _version_key(assemble_speeches(batch))
        toks = text.add_tokens(docs, "text", stop)
        counts = text.term_counts(toks, "id", by=["text_len", "text_key"], one_row=True)
        write_batch(counts.select("id", "text_len", "text_key", "term", "count"), f"{out}/doc_terms", batch_id)
        write_batch(docs.select("id", "text_len", "text_key"), f"{out}/docs", batch_id)

    stream = read_table_stream(spark, folder, "speeches")
    run_available(stream.writeStream.foreachBatch(handle), f"{out}/checkpoint")
    return spark.read.parquet(publish(stream_vocabulary(spark, out), f"{out}/vocabulary"))


def stream_vocabulary(spark: SparkSession, out: str) -> DataFrame:
    """Frequencies of every term, each speech counted in its longest version.

    A batch holds one version of a speech, so the batch that brought the longest one tells its terms.
    """
    docs = read_batches(spark, f"{out}/docs", DOCS, with_batch=True)
    kept = docs.groupBy("id").agg(F.max(F.struct("text_len", "text_key", "batch")).alias("_v")).select("id", "_v.batch")
    terms = read_batches(spark, f"{out}/doc_terms", DOC_TERMS, with_batch=True)
    # only the ids are held in memory, the far more numerous terms pass by
    per_doc = terms.select("id", "batch", "term", "count").join(kept.hint("shuffle_hash"), ["id", "batch"])
    return text.document_frequency(per_doc).select("term", "doc_freq", "total")
