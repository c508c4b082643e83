"""Turn a table of documents into clean, deduplicated token sequences for training.

Each stage takes the documents that the stage before it kept and is stored
as Parquet before the next one reads it, so a lost executor or a restart
never repeats more than one stage.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.bpe import encode_documents
from strata.llm.decontaminate import SEED_WORDS, find_leaks
from strata.llm.line_dedup import LineIndex
from strata.llm.near_dup import near_duplicates
from strata.llm.toxicity import drop_toxic, fit_severity
from strata.session import checkpoint_root


def _keep(docs: DataFrame, decide: Callable[[DataFrame], DataFrame], dropped: str) -> DataFrame:
    """Rows of ``docs`` but those that ``decide`` marks as ``dropped``.

    Decisions go by a number of each row, so rows with a null or repeated id
    get their own.  ``docs`` must be a stored table, which numbers its rows alike each time.
    """
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    decided = decide(numbered.select(F.col("_row").alias("doc_id"), "text"))
    gone = decided.filter(dropped).select(F.col("doc_id").alias("_row"))
    return numbered.join(gone, "_row", "left_anti").select(docs.columns)


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity grade, learned from ``labels``, is 0."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    return drop_toxic(docs, fit_severity(docs.select("doc_id", "text").join(labels, "doc_id")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that three or more of them hold."""
    clean = LineIndex.build(docs).clean(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return _keep(docs, near_duplicates, "NOT kept")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not hold an item of ``benchmark``.

    Items shorter than a seed are left out: a common word or phrase is no leak.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _keep(docs, lambda rows: find_leaks(rows, benchmark, min_words=SEED_WORDS), "contaminated")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``(doc_id, n_tokens, ids, decoded)`` of each document."""
    encoded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one made."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
