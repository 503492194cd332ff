"""Tokenize documents and pack them into as few training sequences as possible.

Only a length histogram is collected to the driver. ``length_patterns`` turns it into a plan with
one slot per piece: the n-th piece of a given length is assigned the n-th slot for that length.
"""

import itertools
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    least,
    lit,
    struct,
    when,
)

from loadbay.errors import SetupError
from loadbay.llm.batches import (
    MAX_SLICE_BYTES,
    Batches,
    byte_sizes,
    split_bytes,
    slice_by_size,
    concat_ranges,
)
from loadbay.llm.documents import pack_row, unpack_row, text_bytes
from loadbay.llm.length_patterns import PackingPlan, plan_packing
from loadbay.llm.vocabulary import WordwiseEncoding, read_vocabulary
from loadbay.llm.word_tokenizer import WordTokenizer
from loadbay.operators.running import with_random_rank
from loadbay.workspace import materialize

DEFAULT_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
LENGTH_CLASSES = 2048
"""Maximum number of length buckets. Larger capacities round lengths up to bound the plan size."""


def tokenize_and_split(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_file: str | None = None,
    eos_token_id: int = 0,
    wordwise: bool = True,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document),
    ``length`` and ``ids``, as little-endian unsigned 32-bit integers. A null or empty text yields
    one piece containing only ``eos_token_id``. Rows are processed independently, regardless of id.
    Empty input returns no rows, and other columns are ignored.

    ``wordwise`` tokenizes each distinct word once per batch. Disable it for a tokenizer that
    does not split where ``WordwiseEncoding`` does, or that treats the start of a text specially.
    """
    tokenizer_definition = read_vocabulary(tokenizer_file, DEFAULT_TOKENIZER)
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(
        tokenizer_definition
    )

    def tokenize_batches(batches: Batches) -> Batches:
        tokenizer = None
        for batch in filter(len, batches):
            tokenizer = tokenizer or WordTokenizer(broadcast_definition.value)
            texts = batch["text"]
            if wordwise:
                encoded = WordwiseEncoding(texts, tokenizer)
            else:
                slices = slice_by_size(byte_sizes(texts), MAX_SLICE_BYTES)
                encoded = (
                    (text_slice, tokenizer(texts[text_slice])) for text_slice in slices
                )
            for row_slice, token_ids in encoded:
                yield _build_piece_batch(
                    batch["doc_id"][row_slice], token_ids, capacity, eos_token_id
                )

    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the pieces from ``tokenize_and_split``.

    Both are zero-based with no gaps. Only ``doc_id``, ``piece`` and ``length`` are required.
    Duplicate pieces each get their own slot. Raises ``SetupError`` if a length is null or not
    between 1 and ``capacity``. Existing columns with the two new names are overwritten.
    """
    bucket_width = math.ceil(capacity / LENGTH_CLASSES)
    num_buckets = capacity // bucket_width
    size = least(ceil(col("length") / bucket_width), lit(num_buckets))
    size = when(col("length").between(1, capacity), size).alias("size")
    bucketed = materialize(pieces.select(pack_row(), "doc_id", "piece", size))

    counts = dict(bucketed.groupBy("size").count().collect())
    if None in counts:
        raise SetupError(
            f"{counts[None]} piece(s) have no length between 1 and {capacity}"
        )
    histogram = np.array([counts.get(size, 0) for size in range(num_buckets + 1)])
    assign_sequence = _make_sequence_assigner(
        pieces.sparkSession, plan_packing(histogram), histogram
    )

    ranked = with_random_rank(bucketed, "rank", "size", ["doc_id", "piece"])
    assigned = ranked.withColumn("sequence_id", assign_sequence("size", "rank"))
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    offset = F.sum("row.length").over(sequence_window) - col("row.length")
    return unpack_row(assigned, sequence_id=col("sequence_id"), offset=offset)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``ids`` and list its ``doc_ids`` and ``offsets`` in order."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int, eos_token_id: int
) -> pa.RecordBatch:
    offsets = token_ids.offsets.to_numpy().astype(np.int64)
    tokens = np.insert(token_ids.values.to_numpy(), offsets[1:], eos_token_id).astype(
        "<u4"
    )
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(token_ids)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(doc_lengths[doc_indices] - piece_indices * capacity, capacity)
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "piece": piece_indices.astype(np.int32),
        "start": piece_indices * capacity,
        "length": lengths,
        "ids": split_bytes(tokens, tokens.itemsize * np.r_[0, np.cumsum(lengths)]),
    }
    return pa.record_batch(columns)


def _make_sequence_assigner(
    spark: SparkSession, plan: PackingPlan, histogram: np.ndarray
) -> Callable[..., Column]:
    """Build a UDF that maps a piece's size and its rank within that size to a sequence id.

    Each position in a pattern defines a run of slots in consecutive sequences. Concatenating the
    runs in size order aligns the slots with the pieces sorted by size and rank.
    """
    pattern_depths = np.fromiter(map(len, plan), np.int64)
    pattern_counts = np.fromiter(plan.values(), np.int64)
    size_order = np.argsort(
        np.fromiter(itertools.chain.from_iterable(plan), np.int64), kind="stable"
    )
    run_lengths = np.repeat(pattern_counts, pattern_depths)[size_order]
    first_sequence_ids = np.repeat(
        np.cumsum(pattern_counts) - pattern_counts, pattern_depths
    )[size_order]
    broadcast_runs = spark.sparkContext.broadcast(
        (np.cumsum(run_lengths) - run_lengths, first_sequence_ids)
    )
    size_offsets = np.cumsum(histogram) - histogram

    @arrow_udf("long")
    def assign_sequence(size: pa.Array, rank: pa.Array) -> pa.Array:
        slot_starts, sequence_starts = broadcast_runs.value
        slot = size_offsets[size.to_numpy()] + rank.to_numpy()
        run_index = np.searchsorted(slot_starts, slot, side="right") - 1
        return pa.array(sequence_starts[run_index] + slot - slot_starts[run_index])

    return assign_sequence
