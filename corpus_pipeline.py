"""From raw documents to token ids: the corpus operators as one pipeline.

Each stage takes what the one before it kept and decides on all of it. Stages
are stored as Parquet tables, so a run can be inspected and continued.

Documents without text count as empty, and those without an id are judged like
all others. Of repeated documents one stays, whatever their ids. Other columns
are kept as they are; an empty table stays empty.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm import byte_bpe, quality, toxicity
from ordermill.llm.decontamination import contaminated
from ordermill.llm.filtering import keep_texts, one_row_per_id, per_text, without
from ordermill.llm.near_duplicates import near_duplicates
from ordermill.llm.storage import stored


#: Documents that Spark hands to Python at once. Executors keep the memory of the largest batch from stage to stage.
BATCH_ROWS = 1000

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` with at most ``BATCH_ROWS`` documents in a batch. The setting stays in the session, as stages run later."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        return stage(spark, docs, data_dir)
    return run_stage


@in_small_batches
def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.train_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return keep_texts(docs, lambda texts: model.score(*quality.passages(texts))[0] >= 0.5)


@in_small_batches
def drop_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity chain finds toxic."""
    chain = toxicity.train_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return keep_texts(docs, lambda texts: chain.probabilities(texts)[:, -1] < 0.5)


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its runs of five words."""
    def single(own: DataFrame) -> DataFrame:
        copies = stored(near_duplicates(own).filter("not kept").select("doc_id"), "copies")
        return one_row_per_id(without(own, copies))

    return per_text(docs, single)


@in_small_batches
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, exactly or edited."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")

    def clean(own: DataFrame) -> DataFrame:
        return without(own, stored(contaminated(own, benchmark).select("doc_id").distinct(), "leaks"))

    return per_text(docs, clean)


@in_small_batches
def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of each document, with proof that they decode to its text."""
    return byte_bpe.round_trip(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken", keep_ids=True)


STAGES = [
    ("quality", keep_good_documents),
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
