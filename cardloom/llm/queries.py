"""Jobs that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``,
``quality``) and ``pages`` (``page_id``, ``url``). Each job requires only the tables it reads.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from cardloom.llm.best_fit import pack_documents
from cardloom.llm.bottom_k import SimilarityConfig
from cardloom.llm.exact_dedup import find_exact_duplicates
from cardloom.llm.fingerprints import fingerprint_documents
from cardloom.llm.language import identify_languages, learn_dictionaries
from cardloom.llm.mixing import plan_mix
from cardloom.llm.near_dedup import near_copies
from cardloom.llm.quality import score_quality
from cardloom.llm.token_counts import length_histogram
from cardloom.llm.token_matrices import pack_token_ids, write_token_matrices
from cardloom.llm.url_filter import filter_urls
from cardloom.storage import child, resolve_output_path

SEQUENCE_TOKENS = 2048
# The id of <|endoftext|> in the default tokenizer.
END_OF_TEXT = 50256
# Mixing weights, assigned to the sources round-robin.
SOURCE_WEIGHTS = (5, 2, 1)
# Explicit URL rules as (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``source_dir``."""
    return spark.read.parquet(child(source_dir, f"{name}.parquet"))


def packed_pieces(
    spark: SparkSession, source_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the placement of each piece."""
    return pack_documents(
        read_table(spark, source_dir, "documents"), SEQUENCE_TOKENS, 0, tokenizer_file
    )


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint each document using a one-eighth sample of its five-word shingles."""
    return fingerprint_documents(read_table(spark, source_dir, "documents"))


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training.

    ``lang_pred`` is the top-scoring language, even when ``rejected`` flags its margin as too small.
    """
    docs = read_table(spark, source_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    predictions = identify_languages(
        docs, learn_dictionaries(docs.filter(~is_held_out))
    )
    return predictions.withColumn("held_out", is_held_out).selectExpr(
        "doc_id",
        "held_out",
        "best AS lang_pred",
        "score",
        "margin",
        "lang != best AS rejected",
    )


def near_copy_groups(
    spark: SparkSession, source_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents by five-word shingle similarity, keeping the first of each group."""
    return near_copies(
        read_table(spark, source_dir, "documents"), SimilarityConfig(threshold)
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    is_held_out = _in_fold(1, of=3)
    train_labels = read_table(spark, source_dir, "labels").filter(~is_held_out)
    scores = score_quality(read_table(spark, source_dir, "documents"), train_labels)
    predicted = col("accepted").cast("int")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, source_dir: str, budget: float = 1.0) -> DataFrame:
    """Mix sources with round-robin weights 5, 2 and 1, and return the word count sampled from each document."""
    plan = plan_mix(
        read_table(spark, source_dir, "documents"), SOURCE_WEIGHTS, [budget]
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def token_matrices(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as packed rows of 2,048 token ids, and return the stored rows."""
    sequences = pack_token_ids(
        read_table(spark, source_dir, "documents"), END_OF_TEXT, SEQUENCE_TOKENS
    )
    return write_token_matrices(
        sequences, resolve_output_path(spark, output_dir, "token_matrices")
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block each page using the explicit rules, falling back to rules mined from their verdicts."""
    rule_list = pa.table(
        list(map(list, zip(*URL_RULES))), names=["host", "path", "verdict"]
    )
    return filter_urls(
        read_table(spark, source_dir, "pages"), spark.createDataFrame(rule_list)
    )


def token_lengths(
    spark: SparkSession, source_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Build a histogram of document lengths in tokens, with totals, quantiles and truncation statistics."""
    return length_histogram(read_table(spark, source_dir, "documents"), tokenizer_file)


def exact_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalization, keeping the first of each group."""
    return find_exact_duplicates(read_table(spark, source_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``; false for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


JOBS = (
    packed_pieces,
    document_fingerprints,
    predicted_languages,
    near_copy_groups,
    quality_scores,
    source_mix,
    token_matrices,
    url_verdicts,
    token_lengths,
    exact_copy_groups,
)
