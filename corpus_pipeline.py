"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All stages except the last preserve the columns of ``documents``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loadbay.llm import packing, queries
from loadbay.llm.exact_dedup import drop_exact_duplicates
from loadbay.llm.jaccard_join import drop_near_duplicates
from loadbay.llm.suffix_dedup import remove_repeated_spans
from loadbay.workspace import materialize, scratch_tables


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels."""
    labels = queries.read_table(spark, sf_dir, "labels")
    return queries.fit_quality_model(docs, labels).keep_passing(docs)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (word 5-gram Jaccard threshold of 0.8)."""
    return drop_near_duplicates(docs)


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every 200-byte substring that still occurs more than once in the corpus."""
    return remove_repeated_spans(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks of token ``ids`` and pack them into 2,048-token sequences."""
    return packing.pack_pieces(packing.tokenize_and_split(docs))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("ngram_jaccard_join", keep_one_near_copy),
    ("suffix_array_dedup", cut_repeated_spans),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory."""
    return _run_stages(STAGES, spark, sf_dir, materialize)


def _run_stages(
    stages: list, spark: SparkSession, sf_dir: str, keep: Callable
) -> DataFrame:
    """Run the stages in order and materialize the final output with ``keep``.

    Intermediate inputs are deleted once the output is written, so at most two corpora are stored.
    """
    *upstream_stages, (_, stage) = stages
    with scratch_tables(spark) as materialize_temp:
        if upstream_stages:
            docs = _run_stages(upstream_stages, spark, sf_dir, materialize_temp)
        else:
            docs = queries.read_table(spark, sf_dir, "documents")
        return keep(stage(spark, docs, sf_dir))
