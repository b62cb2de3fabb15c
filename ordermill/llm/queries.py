"""The corpus operators over whole tables, with production parameters.

Each function takes the session and the folder that holds ``documents.parquet``
and the other tables. Vocabulary files lie in the folder that the environment
variable ``TOKENIZER_DIR`` names, unless one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import byte_bpe, katz, quality, token_files, toxicity
from ordermill.llm.decontamination import contaminated
from ordermill.llm.labelled import fold
from ordermill.llm.licenses import scan_licenses
from ordermill.llm.near_duplicates import near_duplicates
from ordermill.llm.quality_rules import judge_quality
from ordermill.llm.url_rules import judge_urls
from ordermill.session import new_run_dir

#: One in so many labelled documents is held out to measure classifiers, and which remainder that is.
LABEL_FOLDS, HELD_OUT_FOLD = 3, 1
#: The same for the documents that a language model learns from.
CORPUS_FOLDS, UNSEEN_FOLD = 7, 2
#: The id that ends a document in token files.
END_ID = 2


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licenses(_table(spark, data_dir, "documents")).drop("notices")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model that has not seen the held-out third of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = quality.train_quality(docs, labels.filter(fold(F.col("doc_id"), LABEL_FOLDS) != HELD_OUT_FOLD))
    return quality.score_quality(docs, model).select(
        "doc_id", F.coalesce(fold(F.col("doc_id"), LABEL_FOLDS) == HELD_OUT_FOLD, F.lit(False)).alias("held_out"),
        "score", "predicted", "n_passages", "weightiest")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a chain that has not seen the held-out third of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    chain = toxicity.train_toxicity(docs, labels.filter(fold(F.col("doc_id"), LABEL_FOLDS) != HELD_OUT_FOLD))
    return toxicity.score_toxicity(docs, chain).select(
        "doc_id", F.coalesce(fold(F.col("doc_id"), LABEL_FOLDS) == HELD_OUT_FOLD, F.lit(False)).alias("held_out"),
        "score", "predicted", *toxicity.SEEDS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, exactly or edited."""
    return contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their runs of three words."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, similarity="0.85")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document and the text decoded from them, as fingerprints."""
    return byte_bpe.round_trip(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken", tokenizer_dir))



def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a word model that has not seen one seventh of them."""
    return katz.score_corpus(_table(spark, data_dir, "documents"), CORPUS_FOLDS, UNSEEN_FOLD)


def corpus_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' token ids to binary files and return what the files hold of each."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json", tokenizer_dir),
                                  path, END_ID)
    return token_files.token_file_digests(spark, path)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the URL rules allow or block."""
    return judge_urls(_table(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are worth keeping, by quality rules that vote."""
    return judge_quality(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "probability")
