"""Corpus jobs: each reads the tables under a folder and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.llm.benchmark_overlap import find_benchmark_text
from dwell.llm.chat_format import chat_report, format_chats, read_turns
from dwell.llm.main_text import extract_main_text
from dwell.llm.phrases import find_phrases
from dwell.llm.quality import score_quality
from dwell.llm.repeated_strings import drop_repeated_strings
from dwell.llm.repeated_windows import drop_repeated_windows
from dwell.llm.similar_documents import group_similar
from dwell.llm.source_mix import plan_mix
from dwell.llm.token_files import read_tokens, write_tokens
from dwell.llm.toxicity import score_toxicity
from dwell.llm.web_archive import read_archive, write_archive
from dwell.session import new_output_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repeated_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without 13-word windows that an earlier document holds, as counts and a digest of what is kept."""
    kept = drop_repeated_windows(_table(spark, tables_dir, "documents"), width=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "removed")


def repeated_strings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the bytes of 200-byte strings that start elsewhere too, as counts and a digest of what is kept."""
    kept = drop_repeated_strings(_table(spark, tables_dir, "documents"), length=200)
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"), "removed")


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with their quality measures and whether the fitted rules keep them."""
    judged = score_quality(_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")


def benchmark_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with the words they share with benchmark items in windows of ten words."""
    found = find_benchmark_text(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), width=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "items", "bytes")


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with a toxicity score learned from four fifths of the labels; the rest is held out."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, tables_dir, "labels").filter(~held_out).select("doc_id", "toxic")
    scored = score_toxicity(docs, labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def similar_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with the component of near duplicates they belong to: five-word shingles, similarity 0.75 or more."""
    return group_similar(_table(spark, tables_dir, "documents"), width=5, percent=75, count_links=True)


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with the words that a mix of all sources by target weight takes from each, and the shards and slots they go to."""
    return plan_mix(_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "pieces")


def web_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and read every record back: payload size, digest, and which page a copy refers to."""
    folder = new_output_dir(spark, "web_archive")
    index = write_archive(_table(spark, tables_dir, "pages"), folder)
    return read_archive(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_files_job(spark: SparkSession, tables_dir: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Write the token ids of all documents to files and read them back, as places, counts and checksums."""
    return store_tokens(_table(spark, tables_dir, "documents"), tokenizer)


def store_tokens(docs: DataFrame, tokenizer: str = "word_bpe_49k.json", order_by: tuple[str, ...] = ()) -> DataFrame:
    folder = new_output_dir(docs.sparkSession, "token_files")
    write_tokens(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], tokenizer), end_id=1, order_by=order_by)
    return read_tokens(docs.sparkSession, folder).select("doc_id", "start", "n_tokens", "ids_crc32")


def main_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    found = extract_main_text(_table(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def phrases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language that occur 100 times or more."""
    return find_phrases(_table(spark, tables_dir, "documents"), least=100, top=2000)


def store_chats(records: DataFrame) -> DataFrame:
    """Write chat records in the training format and read them back, as counts and digests of their turns."""
    folder = new_output_dir(records.sparkSession, "chats")
    format_chats(read_turns(records)).write.parquet(folder)
    return chat_report(records.sparkSession.read.parquet(folder))
