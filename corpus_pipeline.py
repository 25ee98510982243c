"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the source folder. All but the last
return rows of ``documents`` unchanged. Part of :mod:`cardloom.llm`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardloom.llm.best_fit import pack_documents
from cardloom.llm.bottom_k import SimilarityConfig
from cardloom.llm.exact_dedup import drop_exact_duplicates
from cardloom.llm.mixing import mix_sources
from cardloom.llm.near_dedup import drop_near_duplicates
from cardloom.llm.quality import drop_low_quality
from cardloom.llm.queries import SEQUENCE_TOKENS, SOURCE_WEIGHTS, read_table
from cardloom.storage import resolve_output_path, short_lived_work


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the ``labels`` table in ``sf_dir``."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the first document; null text is treated as empty."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, linked by at least 80% five-word shingle similarity."""
    return drop_near_duplicates(docs, SimilarityConfig(threshold=0.8))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. A repeated document keeps its ``doc_id``."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every document, including repeated ones, a position in a training sequence."""
    return pack_documents(docs, SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage's output is written under its name in ``output_dir``, which must not contain a previous run,
    or in the shared folder if it is unset. Nulls, empty texts, ties and duplicate rows are handled as
    documented by each operator. Extra columns pass through, and an empty input produces no chunks.
    """
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        path = resolve_output_path(spark, output_dir, stage_name)
        with short_lived_work(spark):
            stage_fn(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
