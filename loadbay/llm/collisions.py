"""Partition token windows by signature into buckets of bounded size.

Consecutive windows are shuffled as runs, and identical runs are deduplicated before the shuffle.
Buckets that still have too many runs are split by longer n-gram signatures, up to the full window.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from loadbay.llm.batches import (
    Batches,
    flat_map_rows,
    flatten_bytes,
    concat_ranges,
    run_starts,
    rebatch_by_key,
)
from loadbay.llm.documents import KEY
from loadbay.llm.windows import find_covered_spans, compute_minimizer_runs
from loadbay.operators.lookup import Lookup

RUNS_PER_BUCKET = 1000
"""Buckets with more distinct runs than this are split again. Does not affect results."""


class WindowBatch(NamedTuple):
    """Windows from complete buckets, each with its ``run`` index and offset (``place``) in ``tokens``.

    ``runs`` is sorted by ascending ``signature`` and holds the number of ``copies`` and the document
    of the first occurrence. ``start`` is each window's offset in that document.
    """

    runs: pa.Table
    tokens: np.ndarray
    run: np.ndarray
    place: np.ndarray
    start: np.ndarray

    def of_run(self, column: str) -> np.ndarray:
        return self.runs[column].to_numpy()[self.run]


@dataclass(frozen=True)
class WindowDedupPolicy:
    """Deduplication policy for ``width``-token windows; ``spare`` selects first occurrences to retain."""

    width: int
    token_type: np.dtype
    spare: Callable[[WindowBatch], np.ndarray]
    runs_per_bucket: int = RUNS_PER_BUCKET

    @property
    def grams(self) -> list[int]:
        """N-gram lengths for successive signatures, from a third of the window to its full width."""
        gaps = (2 * self.width // 3 >> shift for shift in (0, 1, 3))
        return sorted({self.width - gap for gap in (*gaps, 0)})


def find_duplicate_spans(
    judge: WindowDedupPolicy, segments: DataFrame, checkpoint: Callable
) -> DataFrame:
    """Return the spans covered by non-retained windows in the ``(bytes, start)`` text segments."""
    buckets = reduce(
        DataFrame.unionByName, _iter_bounded_buckets(judge, segments, checkpoint)
    )
    schema = "doc_id long, variant int, start long, stop long"
    retained_ranges = (
        buckets.repartition("signature")
        .sortWithinPartitions("signature")
        .mapInArrow(partial(_find_retained_ranges, judge), schema)
    )
    num_tokens = expr(f"octet_length(bytes) div {judge.token_type.itemsize}")
    stop = (col("start") + num_tokens - judge.width + 1).alias("stop")
    input_ranges = segments.select(
        *KEY, "start", stop, lit(1).alias("weight")
    ).distinct()
    weighted_ranges = input_ranges.unionByName(
        retained_ranges.withColumn("weight", lit(-1))
    )
    return find_covered_spans(weighted_ranges, judge.width)


def _iter_bounded_buckets(
    judge: WindowDedupPolicy, segments: DataFrame, checkpoint: Callable
) -> Iterator[DataFrame]:
    schema = "signature long, bytes binary, start long, copies long"
    segments = segments.withColumn("copies", lit(1))
    for gram in judge.grams:
        source = segments.select(*KEY, "bytes", "start", "copies")
        runs = checkpoint(
            flat_map_rows(source, KEY, partial(_distinct_runs, judge, gram), schema)
            .groupBy("signature", "bytes")
            .agg(
                F.sum("copies").alias("copies"),
                F.min(struct(*KEY, "start")).alias("first"),
            )
            .select("signature", "bytes", "copies", "first.*")
        )
        bucket_sizes = runs.groupBy("signature").count()
        oversized = Lookup(
            bucket_sizes.filter(col("count") > judge.runs_per_bucket), "signature"
        )
        if not oversized.row_count or gram == judge.width:
            yield runs
            return
        yield oversized.drop_matching(runs)
        segments = oversized.keep_matching(runs)


def _distinct_runs(
    judge: WindowDedupPolicy, gram: int, stretch: bytes, offset: int, copies: int
) -> tuple:
    runs = compute_minimizer_runs(
        np.frombuffer(stretch, judge.token_type), judge.width, gram
    )
    byte_bounds = judge.token_type.itemsize * np.array(
        [runs.start, runs.stop + judge.width - 1]
    )
    first_index_by_bytes: dict[bytes, int] = {}
    first_indices = [
        first_index_by_bytes.setdefault(stretch[start:stop], index)
        for index, (start, stop) in enumerate(zip(*byte_bounds.tolist()))
    ]
    distinct = list(first_index_by_bytes.values())
    counts = copies * np.bincount(first_indices)[distinct]
    return (
        runs.signature[distinct],
        list(first_index_by_bytes),
        offset + runs.start[distinct],
        counts,
    )


def _find_retained_ranges(judge: WindowDedupPolicy, batches: Batches) -> Batches:
    for runs in rebatch_by_key(batches, "signature"):
        data, offsets = flatten_bytes(runs["bytes"].combine_chunks())
        offsets //= judge.token_type.itemsize
        counts = np.diff(offsets) - judge.width + 1
        run_indices = np.repeat(np.arange(len(runs)), counts)
        token_offsets = concat_ranges(offsets[:-1], counts)
        doc_offsets = concat_ranges(runs["start"].to_numpy(), counts)
        windows = WindowBatch(
            runs, data.view(judge.token_type), run_indices, token_offsets, doc_offsets
        )
        retained = np.flatnonzero(judge.spare(windows))

        range_starts = run_starts(
            retained + run_indices[retained] - np.arange(len(retained))
        )
        first_windows = retained[range_starts]
        lengths = np.diff(range_starts, append=len(retained))
        ranges = (
            runs.select(KEY)
            .take(run_indices[first_windows])
            .append_column("start", [doc_offsets[first_windows]])
        )
        yield from ranges.append_column(
            "stop", [doc_offsets[first_windows] + lengths]
        ).to_batches()
