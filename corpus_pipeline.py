"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Every stage takes the documents that the stage before it kept, written as a
table and read again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.llm.benchmark_overlap import find_benchmark_text
from dwell.llm.jobs import store_tokens
from dwell.llm.quality import score_quality
from dwell.llm.similar_documents import group_similar
from dwell.llm.source_mix import PLACE, mix_texts
from dwell.session import new_output_dir


def _only(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id, null included, is in ``wanted``."""
    return docs.alias("d").join(wanted.select("doc_id").alias("w"), F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")), "left_semi")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose posterior probability of being good is at least one half."""
    return _only(docs, score_quality(docs).filter("kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near duplicates, the document with the least id."""
    return _only(docs, group_similar(docs).filter(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a window of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _only(docs, find_benchmark_text(docs, benchmark).filter("n_hit = 0"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The texts that a mix by target weight takes, a row for each run of adjacent words that a slot reads."""
    return mix_texts(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files in the order of the mix, as the place, count and checksum of every text's tokens."""
    return store_tokens(docs, order_by=PLACE)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``."""
    folder = new_output_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
