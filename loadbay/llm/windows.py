"""Hash sliding windows of tokens and prune those that cannot be duplicates.

A window's signature is its minimizer, the minimum hash of the shorter n-grams inside it, so equal
windows have equal signatures. Adjacent windows usually share a signature, so one row can represent
a whole run of windows. See Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    inline,
    lead,
    sort_array,
    struct,
    when,
)

from loadbay.llm.batches import flat_map_rows, run_starts
from loadbay.llm.documents import KEY

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_BITS = 20


class MinimizerRuns(NamedTuple):
    """Runs of windows that share a minimizer, with start offsets in ``[start, stop)``."""

    signature: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def hash_words(text: bytes) -> np.ndarray:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64)


def hash_windows(tokens: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``width`` tokens."""
    tokens = tokens.astype(np.uint64)
    return mix64(
        _reduce_windows(tokens, width, lambda left, right: mix64(left) + right)
    )


def build_shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Return the distinct shingle hashes in ascending order.

    Input shorter than ``width`` produces one shingle, and empty input produces none.
    """
    hashes = np.sort(hash_windows(words, min(width, len(words))))
    return hashes[run_starts(hashes)]


def compute_minimizer_runs(
    tokens: np.ndarray, width: int, ngram_size: int
) -> MinimizerRuns:
    """Group all windows into runs that share a minimizer.

    Windows within a run are distinct, because each has the minimizer at a different offset.
    """
    block_size = 2 ** (_POSITION_BITS - 1)
    position_mask = np.uint64(2 ** max(_POSITION_BITS, width.bit_length() + 1) - 1)
    signatures = [np.empty(0, np.uint64)]
    starts = [np.empty(0, np.int64)]
    num_windows = len(tokens) - width + 1
    for offset in range(0, num_windows, block_size):
        ngram_hashes = hash_windows(
            tokens[offset : offset + block_size + width - 1], ngram_size
        )
        packed = ngram_hashes & ~position_mask | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        minimizers = _reduce_windows(packed, width - ngram_size + 1, np.minimum)
        run_offsets = run_starts(minimizers)
        signatures.append(ngram_hashes[minimizers[run_offsets] & position_mask])
        starts.append(offset + run_offsets)
    bounds = np.concatenate([*starts, [num_windows]])
    return MinimizerRuns(
        np.concatenate(signatures).view(np.int64), bounds[:-1], bounds[1:]
    )


def find_unique_runs(
    texts_df: DataFrame,
    tokenize: Callable[[bytes], np.ndarray],
    width: int,
    ngram_size: int,
) -> DataFrame:
    """Collect each document's window ranges with a globally unique signature into ``lone``.

    Finding unique signatures needs no join, so a very common signature causes no skew.
    """

    def compute_signatures(text: bytes) -> tuple[np.ndarray, ...]:
        runs = compute_minimizer_runs(tokenize(text), width, ngram_size)
        distinct, first, counts = np.unique(
            runs.signature, return_index=True, return_counts=True
        )
        return distinct, np.where(
            counts == 1, runs.start[first] << 32 | runs.stop[first], -1
        )

    runs_df = flat_map_rows(
        texts_df, KEY, compute_signatures, "signature bigint, bounds bigint"
    )
    min_exprs = [F.min(name).alias(name) for name in (*KEY, "bounds")]
    counts_df = runs_df.groupBy("signature").agg(count("*").alias("runs"), *min_exprs)
    unique_df = counts_df.filter((col("runs") == 1) & (col("bounds") >= 0))
    return unique_df.groupBy(*KEY).agg(collect_list("bounds").alias("lone"))


def get_candidate_ranges(
    unique_runs: list[int] | None, num_windows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of the window ranges not ruled out by ``find_unique_runs``."""
    bounds = np.sort(np.array(unique_runs or [], np.int64))
    starts = np.append(0, bounds & 0xFFFFFFFF)
    stops = np.append(bounds >> 32, num_windows)
    return starts[starts < stops], stops[starts < stops]


def find_covered_spans(ranges_df: DataFrame, width: int) -> DataFrame:
    """Find each document's spans where ``(start, stop, weight)`` ranges sum to a positive weight.

    Spans are extended so that each position covers ``width`` positions, starting with itself.
    """
    events = array(
        struct(col("start"), col("weight")),
        struct(col("stop").alias("start"), (-col("weight")).alias("weight")),
    )
    window_spec = Window.partitionBy(*KEY).orderBy("start")
    segments_df = ranges_df.select(*KEY, inline(events)).withColumns(
        {
            "weight": F.sum("weight").over(window_spec),
            "stop": lead("start").over(window_spec),
        }
    )
    covered_df = segments_df.filter((col("weight") > 0) & (col("start") < col("stop")))
    return covered_df.select(*KEY, "start", (col("stop") - 1 + width).alias("stop"))


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges into a sorted ``spans`` array."""
    window_spec = Window.partitionBy(*KEY).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_start = when(
        prev_max_stop.isNull() | (col("start") > prev_max_stop), col("start")
    )
    return (
        spans_df.withColumn("opening", merged_start)
        .withColumn("opening", F.max("opening").over(window_spec))
        .groupBy(*KEY, col("opening").alias("start"))
        .agg(F.max("stop").alias("stop"))
        .groupBy(*KEY)
        .agg(sort_array(collect_list(struct("start", "stop"))).alias("spans"))
    )


def _reduce_windows(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window by repeated doubling. The two combined halves may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values
