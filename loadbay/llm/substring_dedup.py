"""Deduplicate paragraphs and passages with MinHash, keeping the first occurrence.

Each line is a paragraph. Exact duplicates are grouped and counted. Each distinct paragraph gets a
MinHash signature split into LSH bands, tuned so that a pair at the threshold collides with the
configured probability. Candidates are verified by exact Jaccard similarity and clustered into
connected components, and only the first occurrence in each cluster is kept.

Paragraph similarity misses passages embedded in otherwise different paragraphs, so MinHash also
runs over a sliding window: each window of ``min_words`` words gets a single-row band (see
``windows``). Colliding windows are compared in full, and again only the first occurrence is kept.
"""

import itertools
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from loadbay.errors import SetupError
from loadbay.llm.batches import flat_map_rows, run_starts
from loadbay.llm.buckets import jaccard_at_least, find_similarity_components
from loadbay.llm.collisions import WindowBatch, WindowDedupPolicy, find_duplicate_spans
from loadbay.llm.documents import (
    KEY,
    select_texts_with_id,
    unpack_row,
    text_bytes,
    join_findings,
    replace_text,
)
from loadbay.llm.windows import (
    find_unique_runs,
    merge_spans,
    get_candidate_ranges,
    mix64,
    build_shingle_set,
    hash_windows,
    hash_words,
)
from loadbay.workspace import materialize, scratch_tables

_SHINGLES_PER_STEP = 2**14
_NO_PARAGRAPH = -1


@dataclass(frozen=True)
class PassageDedupConfig:
    """Matching thresholds and target recall for passage deduplication."""

    min_words: int = 50
    """Width of the sliding window that detects passages regardless of paragraph boundaries."""
    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99
    """Minimum collision probability for two paragraphs exactly at the threshold."""
    max_hashes: int = 48
    min_paragraph_words: int = 14
    """Skips short boilerplate (e.g. notices) shared by unrelated documents. 1 compares all lines."""

    def banding(self) -> tuple[int, int]:
        """Return ``(bands, rows)`` meeting the recall, maximizing rows to limit false positives."""
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - self.threshold**rows) ** bands >= self.recall:
                    return bands, rows
        raise SetupError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def find_repeated_passages(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Add ``spans``, the maximal word ranges ``(start, stop)`` to remove, and ``kept_text``.

    Words are split on ASCII whitespace and compared with A-Z lowercased. The first occurrence has
    the lowest document id, then the lowest offset. Duplicate rows count as one document. Null,
    empty or short texts and rows without an id have no spans.
    Texts are never truncated. Empty input returns no rows, and existing ``spans`` and
    ``kept_text`` columns are overwritten.
    """
    df = _with_spans(docs, config)
    return unpack_row(
        df, spans=col("spans"), kept_text=coalesce(_text_without_spans(), "row.text")
    )


def remove_repeated_passages(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove duplicate spans from ``text``, preserving all input rows and columns."""
    return replace_text(_with_spans(docs, config), _text_without_spans())


def _with_spans(docs: DataFrame, config: PassageDedupConfig) -> DataFrame:
    spark = docs.sparkSession
    texts = select_texts_with_id(docs)
    width = config.min_words
    policy = WindowDedupPolicy(
        width, np.dtype(np.uint32), partial(_mark_first_occurrences, width)
    )
    with scratch_tables(spark) as persist:
        with scratch_tables(spark) as persist_temp:
            paragraphs, distinct, postings = _compute_lsh_bands(
                texts, config, persist_temp
            )
            unique_runs = persist_temp(
                find_unique_runs(texts, _hash_words, width, policy.grams[0])
            )
            candidates = persist_temp(distinct.join(postings, "node", "left_semi"))
            excerpts = persist(_extract_excerpts(texts, candidates, unique_runs, width))

            is_paragraph = col("node") != _NO_PARAGRAPH
            clusters = _cluster_paragraphs(
                postings, excerpts.filter(is_paragraph), config, persist_temp
            )
            paragraph_spans = persist(
                _find_duplicate_paragraphs(paragraphs, distinct, clusters)
            )
        passage_spans = find_duplicate_spans(
            policy, excerpts.filter(~is_paragraph), persist
        )
        spans = materialize(merge_spans(paragraph_spans.unionByName(passage_spans)))
    return join_findings(docs, spans).withColumn("spans", coalesce("spans", array()))


def _hash_words(text: bytes) -> np.ndarray:
    """Hash words to 32 bits, enough since a false match needs every differing word to collide."""
    return hash_words(text).astype(np.uint32)


def _compute_lsh_bands(
    texts: DataFrame, config: PassageDedupConfig, persist: Callable
) -> tuple[DataFrame, ...]:
    """Return all paragraph positions, the distinct paragraphs and their colliding LSH bands."""
    with scratch_tables(texts.sparkSession) as persist_temp:
        schema = "start bigint, stop bigint, digest binary, bands array<bigint>"
        hashed = persist_temp(
            flat_map_rows(texts, KEY, _make_paragraph_hasher(config), schema)
        )
        distinct = persist_temp(_deduplicate_paragraphs(hashed))
        return (
            persist(hashed.drop("digest", "bands")),
            persist(distinct.select("node", "first")),
            persist(_find_colliding_bands(distinct, persist_temp)),
        )


def _make_paragraph_hasher(config: PassageDedupConfig) -> Callable:
    bands, rows = config.banding()
    seeds = mix64(mix64(np.arange(1, bands * rows + 1, dtype=np.uint64)))
    permutations = (seeds | np.uint64(1))[:, None]
    min_paragraph_words = max(config.min_paragraph_words, 1)

    def compute_band_keys(words: np.ndarray) -> np.ndarray:
        shingles = hash_windows(words, min(config.shingle_words, len(words)))
        chunk_starts = range(0, len(shingles), _SHINGLES_PER_STEP)
        minima = [
            (permutations * shingles[i : i + _SHINGLES_PER_STEP]).min(1)
            for i in chunk_starts
        ]
        return (
            mix64(np.minimum.reduce(minima)).reshape(bands, rows).sum(1).view(np.int64)
        )

    def hash_paragraphs(text: bytes) -> tuple[list, ...]:
        words = hash_words(text)
        offsets = itertools.accumulate(
            (len(line.split()) for line in text.splitlines()), initial=0
        )
        spans = [
            (start, stop)
            for start, stop in itertools.pairwise(offsets)
            if stop - start >= min_paragraph_words
        ]
        return (
            [start for start, _ in spans],
            [stop for _, stop in spans],
            [xxhash.xxh3_128_digest(words[start:stop]) for start, stop in spans],
            [compute_band_keys(words[start:stop]) for start, stop in spans],
        )

    return hash_paragraphs


def _deduplicate_paragraphs(paragraphs: DataFrame) -> DataFrame:
    grouped = paragraphs.groupBy("digest").agg(
        F.min(struct(*KEY, "start", "stop")).alias("first"),
        count("*").alias("copies"),
        any_value("bands").alias("bands"),
    )
    return grouped.drop("digest").withColumn("node", monotonically_increasing_id())


def _find_colliding_bands(distinct: DataFrame, persist: Callable) -> DataFrame:
    """Return the postings of LSH buckets that contain more than one paragraph.

    The most frequent paragraph in a bucket is likely the original, so it ranks first.
    """
    postings = distinct.select(
        explode("bands").alias("bucket"),
        "node",
        (col("first.stop") - col("first.start")).alias("size"),
        (-col("copies")).alias("rank"),
    )
    shared_buckets = postings.groupBy("bucket").count().filter(col("count") > 1)
    return postings.join(persist(shared_buckets), "bucket", "left_semi").withColumn(
        "indexed", lit(True)
    )


def _extract_excerpts(
    texts: DataFrame, paragraphs: DataFrame, unique_runs: DataFrame, width: int
) -> DataFrame:
    """Extract word hashes for ``paragraphs`` and segments outside ``unique_runs`` in one pass."""

    def extract(
        text: bytes, doc_unique_runs: list[int] | None, paragraph_spans: list | None
    ) -> tuple[list, ...]:
        starts, stops = get_candidate_ranges(
            doc_unique_runs, len(text.split()) - width + 1
        )
        segments = zip(
            starts.tolist(), stops + width - 1, itertools.repeat(_NO_PARAGRAPH)
        )
        spans = [*segments, *(paragraph_spans or [])]
        words = _hash_words(text) if spans else None
        return (
            [words[start:stop].tobytes() for start, stop, _ in spans],
            [start for start, _, _ in spans],
            [node for _, _, node in spans],
        )

    span_list = collect_list(array("start", "stop", "node")).alias("wanted")
    spans_by_doc = paragraphs.select("node", "first.*").groupBy(*KEY).agg(span_list)
    joined = texts.join(unique_runs, KEY, "left").join(spans_by_doc, KEY, "left")
    return flat_map_rows(
        joined, KEY, extract, "bytes binary, start bigint, node bigint"
    )


def _cluster_paragraphs(
    postings: DataFrame,
    excerpts: DataFrame,
    config: PassageDedupConfig,
    persist: Callable,
) -> DataFrame:
    def build_shingles(words: bytes) -> tuple[list]:
        tokens = build_shingle_set(
            np.frombuffer(words, np.uint32), config.shingle_words
        )
        return ([tokens.view(np.int64)],)

    shingle_sets = persist(
        flat_map_rows(
            excerpts.select("node", "bytes"),
            ["node"],
            build_shingles,
            "tokens array<long>",
        )
    )
    threshold = Fraction(config.threshold).limit_denominator(10**6)
    return find_similarity_components(
        postings, shingle_sets, partial(jaccard_at_least, threshold)
    )


def _find_duplicate_paragraphs(
    paragraphs: DataFrame, distinct: DataFrame, clusters: DataFrame
) -> DataFrame:
    clustered = distinct.join(clusters, "node", "left").groupBy(
        coalesce("component", "node")
    )
    first_occurrences = clustered.agg(F.min("first").alias("first")).select("first.*")
    return paragraphs.join(first_occurrences, [*KEY, "start"], "left_anti").select(
        *KEY, "start", "stop"
    )


def _mark_first_occurrences(width: int, stretches: WindowBatch) -> np.ndarray:
    """Flag the first occurrence of each window in a bucket, comparing hashes of all their words."""
    content_hash = hash_windows(stretches.tokens, width)[stretches.place]
    signature, doc_id, variant = map(stretches.of_run, ["signature", *KEY])
    order = np.lexsort((stretches.start, variant, doc_id, content_hash, signature))
    is_first = np.zeros(len(order), bool)
    for key in content_hash, signature:
        is_first[order[run_starts(key[order])]] = True
    return is_first


def _text_without_spans() -> Column:
    """Return the text with spans removed, or null if it has none, so most texts stay in the JVM."""

    @arrow_udf("binary")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                text and b"".join(_iter_retained_segments(text, doc_spans))
                for text, doc_spans in rows
            ],
            "binary",
        )

    return remove_spans(when(size("spans") > 0, text_bytes("row.text")), "spans").cast(
        "string"
    )


def _iter_retained_segments(text: bytes, spans: list[dict]) -> Iterator[bytes]:
    """Yield the text outside the spans, separated by the adjacent whitespace with more newlines."""
    word_starts = [word.start() for word in re.finditer(rb"\S+", text)] + [len(text)]
    offset = 0
    for span in spans:
        start = word_starts[span["start"]]
        stop = word_starts[span["stop"]]
        before = text[offset:start]
        removed = text[start:stop]
        separators = before[len(before.rstrip()) :], removed[len(removed.rstrip()) :]
        yield before.rstrip()
        if span["start"] and stop < len(text):
            yield max(separators, key=lambda sep: sep.count(b"\n"))
        offset = stop
    yield text[offset:]
