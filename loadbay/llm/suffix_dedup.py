"""Remove all bytes covered by repeated windows, using a depth-limited suffix radix sort.

Based on Lee et al., "Deduplicating training data makes language models better", ACL 2022. Suffixes
are sorted most significant digit first, to a depth of ``width`` bytes. Singleton groups are pruned
immediately, so the remaining groups are exactly the repeated windows.

Shuffling every suffix would move many times the corpus size, so the leading digit, used as the
partition key, is the window's signature (see ``windows``). Adjacent suffixes are then shuffled
together as one run, and runs in singleton buckets are pruned before their bytes are fetched.
Buckets too large for one task are split further (see ``collisions``). Within a task, each later
digit is the next eight bytes. Hashes are only used for partitioning; equality is checked on bytes.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    decode,
    encode,
    octet_length,
    regexp_replace,
    size,
    substring,
    transform,
    when,
    zip_with,
)

from loadbay.errors import SetupError
from loadbay.llm.batches import flat_map_rows
from loadbay.llm.collisions import (
    RUNS_PER_BUCKET,
    WindowBatch,
    WindowDedupPolicy,
    find_duplicate_spans,
)
from loadbay.llm.documents import (
    KEY,
    select_texts_with_id,
    unpack_row,
    text_bytes,
    join_findings,
    replace_text,
)
from loadbay.llm.windows import find_unique_runs, merge_spans, get_candidate_ranges
from loadbay.workspace import materialize, scratch_tables

WINDOW_BYTES = 200

_DIGIT_BYTES = 8


def find_repeated_spans(
    docs: DataFrame, width: int = WINDOW_BYTES, runs_per_bucket: int = RUNS_PER_BUCKET
) -> DataFrame:
    """Add ``spans``, the maximal byte ranges ``(start, stop)`` to remove, and ``kept_bytes``.

    A byte is removed if it falls in a ``width``-byte window that also occurs elsewhere, in the same
    document or another. All occurrences are removed, and duplicate rows count as separate copies.
    Null or empty texts, texts shorter than ``width`` and rows without an id have no spans.
    Texts are never truncated. Empty input returns no rows, and existing ``spans`` and
    ``kept_bytes`` columns are overwritten.
    """
    df = _with_spans(docs, width, runs_per_bucket)
    retained_bytes = array_join(_retained_segments(), "").cast("binary")
    return unpack_row(df, spans=col("spans"), kept_bytes=retained_bytes)


def remove_repeated_spans(docs: DataFrame, width: int = WINDOW_BYTES) -> DataFrame:
    """Remove repeated spans, and any characters they split, from ``text``. All rows are kept."""
    df = _with_spans(docs, width, RUNS_PER_BUCKET)
    trimmed_segments = transform(_retained_segments(), _trim_partial_characters)
    deduplicated_text = when(size("spans") > 0, array_join(trimmed_segments, ""))
    return replace_text(df, deduplicated_text)


def _with_spans(docs: DataFrame, width: int, runs_per_bucket: int) -> DataFrame:
    if width < 1:
        raise SetupError("a window needs at least one byte")
    texts = select_texts_with_id(docs)
    policy = WindowDedupPolicy(
        width, np.dtype(np.uint8), partial(_mark_unique_windows, width), runs_per_bucket
    )
    with scratch_tables(docs.sparkSession) as persist:
        unique_runs = persist(
            find_unique_runs(texts, _byte_tokens, width, policy.grams[0])
        )
        extract = partial(_extract_candidate_segments, width)
        segments = flat_map_rows(
            texts.join(unique_runs, KEY, "left"),
            KEY,
            extract,
            "bytes binary, start bigint",
        )
        spans = materialize(
            merge_spans(find_duplicate_spans(policy, persist(segments), persist))
        )
    return join_findings(docs, spans).withColumn("spans", coalesce("spans", array()))


def _byte_tokens(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8)


def _extract_candidate_segments(
    width: int, text: bytes, lone: list[int] | None
) -> tuple:
    starts, stops = get_candidate_ranges(lone, len(text) - width + 1)
    return [
        text[start : stop + width - 1] for start, stop in zip(starts, stops)
    ], starts


def _mark_unique_windows(width: int, suffixes: WindowBatch) -> np.ndarray:
    is_unique = find_unique_suffixes(
        suffixes.tokens, suffixes.place, suffixes.of_run("signature"), width
    )
    return is_unique & (suffixes.of_run("copies") == 1)


def find_unique_suffixes(
    data: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Radix sort each bucket's suffixes to ``depth`` bytes and return a mask of the unique ones.

    ``suffixes`` are offsets into ``data``; ``buckets`` are their initial groups, sorted ascending.
    """
    padded = np.append(data, np.zeros(_DIGIT_BYTES, np.uint8))
    digit_at = np.ndarray(len(data), ">u8", padded, strides=1)
    is_unique = np.ones(len(suffixes), bool)
    active, groups = np.arange(len(suffixes)), buckets
    for offset in range(0, depth, _DIGIT_BYTES):
        excess_bits = np.uint64(8 * max(offset + _DIGIT_BYTES - depth, 0))
        digits = digit_at[suffixes[active] + offset] >> excess_bits
        same_group = groups[1:] == groups[:-1]
        unsorted = np.flatnonzero(
            np.isin(groups, groups[1:][same_group & (digits[1:] < digits[:-1])])
        )
        order = unsorted[np.lexsort((digits[unsorted], groups[unsorted]))]
        active[unsorted], digits[unsorted] = active[order], digits[order]

        is_boundary = np.ones(len(active) + 1, bool)
        is_boundary[1:-1] = ~same_group | (digits[1:] != digits[:-1])
        shares_prefix = ~(is_boundary[:-1] & is_boundary[1:])
        active = active[shares_prefix]
        groups = np.cumsum(is_boundary[:-1])[shares_prefix]
    is_unique[active] = False
    return is_unique


def _retained_segments() -> Column:
    """Return the byte segments outside the spans, cast to strings for use with ``array_join``."""

    def slice_segments(text: Column) -> Column:
        starts = array_prepend(col("spans.stop"), 0)
        stops = array_append(col("spans.start"), octet_length(text))
        return zip_with(
            starts, stops, lambda start, stop: substring(text, start + 1, stop - start)
        )

    # Passing the text through a lambda keeps Spark from copying all of it for each span.
    return transform(array(text_bytes("row.text")), slice_segments)[0].cast(
        "array<string>"
    )


def _trim_partial_characters(part: Column) -> Column:
    # Decode as Latin-1 so the regex can match the bytes of a partial UTF-8 character at either end.
    pattern = r"\A[\x80-\xBF]+|([\xC0-\xFF]|[\xE0-\xFF][\x80-\xBF]|[\xF0-\xFF][\x80-\xBF]{2})\z"
    trimmed = regexp_replace(decode(part.cast("binary"), "ISO-8859-1"), pattern, "")
    return encode(trimmed, "ISO-8859-1").cast("string")
