"""One job per operator: apply it to the whole table of a folder of Parquet exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.bpe import encode_documents
from strata.llm.decontaminate import find_leaks
from strata.llm.language import fit_languages, predict_languages
from strata.llm.line_dedup import LineIndex
from strata.llm.main_text import extract_main_text, fit_extractor
from strata.llm.near_dup import near_duplicates
from strata.llm.page_layouts import labelled_pages
from strata.llm.pseudo_likelihood import fit_window_model, score_documents
from strata.llm.quality import judge_quality
from strata.llm.search import rank_documents
from strata.llm.substring_dedup import drop_repeated_passages
from strata.llm.toxicity import fit_severity, score_severity
from strata.llm.url_filter import fit_urls, judge_urls, labelled_urls

URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _sha256(text: str):
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose two-word shingles overlap by at least 80%."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=2, similarity=0.8)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps after lines held by three or more documents go."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return LineIndex.build(docs).clean(docs).select("doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps after passages of twenty words that occur earlier go."""
    kept = drop_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", _sha256("text").alias("kept_sha256"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the token ids of each document and of the text they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encode_documents(_table(spark, folder, "documents"), tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of each document and whether the certified quality rules keep it."""
    judged = judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity grade of each document, learned from the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", "toxic")
    return score_severity(docs, fit_severity(docs.join(labels, "doc_id")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from two thirds of them; the others are held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    predicted = predict_languages(docs, fit_languages(docs.filter(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by the learned classifier."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES, fit_urls(labelled_urls(spark)))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item, in any order."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document's words given their neighbours, under a model of the corpus."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return score_documents(docs, fit_window_model(docs))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), top=20)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each page, without menus, adverts and whatever else surrounds it."""
    articles = extract_main_text(_table(spark, folder, "pages"), fit_extractor(labelled_pages(spark)))
    return articles.withColumn("n_chars", F.length("text").cast("long"))
