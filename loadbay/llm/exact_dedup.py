"""Exact deduplication using composable polynomial fingerprints.

The fingerprint of bytes ``b`` is their length and ``sum(b[i] * base**i)`` modulo two primes. A
chunk at byte offset ``n`` contributes its own hash times ``base**n``, so the chunks of a large
document can be hashed in separate tasks and combined with a sum.

Fingerprints only identify candidates. Documents that share one are compared chunk by chunk with
the first in their group, in a join that holds one pair of chunks at a time. Mismatches are compared
with each other in another pass, so a hash collision adds run time but never drops a document.
"""

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sequence,
    struct,
    substring,
)

from loadbay.llm.batches import flat_map_rows
from loadbay.llm.documents import (
    KEY,
    select_texts_with_id,
    unpack_row,
    text_bytes,
    join_findings,
)
from loadbay.operators.lookup import HotKeys, Lookup
from loadbay.workspace import materialize, observe_metrics, scratch_tables

CHUNK_BYTES = 2**16
POLYNOMIALS = ((1_103_515_245, 2_147_483_647), (1_588_635_695, 2_147_483_629))
"""Base and prime modulus of each polynomial. Both fit in 31 bits, so chunk sums cannot overflow."""

Polynomials = Sequence[tuple[int, int]]


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space and return the text as bytes."""
    # Single spaces need no replacement, and skipping them avoids most of the work.
    whitespace_pattern = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    return text_bytes(regexp_replace(text.cast("string"), whitespace_pattern, " "))


def mark_exact_duplicates(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    polynomials: Polynomials = POLYNOMIALS,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row.

    Texts are duplicates if they are identical after normalization; null is treated as empty. Each
    group keeps the row with the smallest id, and only one copy if that row is repeated. Repeated
    rows count toward ``group_size``. A row with a null id forms its own group. Texts are never
    truncated. Empty input returns no rows, and existing columns with these three names are
    overwritten. The result does not depend on ``chunk_bytes`` or ``polynomials``.
    """
    flagged = _flag_duplicates(docs, chunk_bytes, polynomials)
    return unpack_row(
        flagged,
        keep_id=coalesce("first.doc_id", "doc_id"),
        group_size=coalesce("group_size", lit(1)),
        kept=col("kept"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with the input schema."""
    return unpack_row(_flag_duplicates(docs, CHUNK_BYTES, POLYNOMIALS).filter("kept"))


def compute_fingerprints(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    polynomials: Polynomials = POLYNOMIALS,
) -> DataFrame:
    """Return each document's normalized-text ``fingerprint`` and row count (``repeats``)."""
    texts = select_texts_with_id(docs)
    is_large = octet_length("text") > chunk_bytes
    large_doc_chunks = _split_into_chunks(
        texts.filter(is_large), chunk_bytes
    ).repartition(*KEY, "start")
    chunks = _split_into_chunks(texts.filter(~is_large), chunk_bytes).unionByName(
        large_doc_chunks
    )
    terms = flat_map_rows(
        chunks.select(*KEY, (col("start") == 0).alias("opens"), "chunk", "start"),
        [*KEY, "opens"],
        _make_chunk_hasher(chunk_bytes, polynomials),
        "terms array<bigint>",
    )
    length, *sums = (
        expr(f"sum(terms[{index}]) div count_if(opens)")
        for index in range(len(polynomials) + 1)
    )
    hashes = [total % prime for total, (_, prime) in zip(sums, polynomials)]
    return terms.groupBy(*KEY).agg(
        array(length, *hashes).alias("fingerprint"), count_if("opens").alias("repeats")
    )


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Normalize ``text`` and replace it with one row per ``chunk``, at byte offset ``start``."""
    last_offset = greatest(octet_length("text") - 1, lit(0))
    return (
        texts.withColumn("text", normalize_whitespace(col("text")))
        .withColumn("start", explode(sequence(lit(0), last_offset, lit(chunk_bytes))))
        .withColumn("chunk", substring("text", col("start") + 1, chunk_bytes))
        .drop("text")
    )


def _make_chunk_hasher(chunk_bytes: int, polynomials: Polynomials) -> Callable:
    primes = np.array([prime for _, prime in polynomials])

    def compute_shift(offset: int) -> np.ndarray:
        return np.array([pow(base, offset, prime) for base, prime in polynomials])

    powers = np.ones((len(primes), 1), np.int64)
    while powers.shape[1] < chunk_bytes:
        powers = np.hstack(
            [powers, powers * compute_shift(powers.shape[1])[:, None] % primes[:, None]]
        )
    powers = powers.astype(np.int32)

    def hash_chunk(chunk: bytes, start: int) -> tuple[list]:
        hashes = (
            powers[:, : len(chunk)]
            @ np.frombuffer(chunk, np.uint8).astype(np.int64)
            % primes
        )
        return ([[len(chunk), *(hashes * compute_shift(start) % primes).tolist()]],)

    return hash_chunk


def _flag_duplicates(
    docs: DataFrame, chunk_bytes: int, polynomials: Polynomials
) -> DataFrame:
    groups = _find_duplicate_groups(docs, chunk_bytes, polynomials)
    is_canonical = col("first").isNull() | (col("first") == struct(*KEY))
    needs_tiebreak = is_canonical & (coalesce("repeats", lit(1)) > 1)
    flagged = join_findings(docs, groups).withColumn("kept", is_canonical)
    if groups.filter(needs_tiebreak).isEmpty():
        return flagged
    tied_rows = join_findings(docs, groups.filter(needs_tiebreak), "inner")
    return flagged.filter(~needs_tiebreak).unionByName(
        _mark_one_row_per_document(tied_rows)
    )


def _mark_one_row_per_document(df: DataFrame) -> DataFrame:
    """Mark one row per document as ``kept``, without shuffling all its rows to one task."""
    numbered = materialize(df.withColumn("row_no", monotonically_increasing_id()))
    kept_row_ids = (
        numbered.groupBy(*KEY).agg(F.min("row_no").alias("kept_no")).select("kept_no")
    )
    marked = numbered.join(kept_row_ids, col("row_no") == col("kept_no"), "left")
    return marked.withColumn("kept", col("kept_no").isNotNull()).drop(
        "row_no", "kept_no"
    )


def _find_duplicate_groups(
    docs: DataFrame, chunk_bytes: int, polynomials: Polynomials
) -> DataFrame:
    """Return ``repeats``, canonical key (``first``) and ``group_size`` per duplicate candidate."""
    with scratch_tables(docs.sparkSession) as persist:
        fingerprints = persist(compute_fingerprints(docs, chunk_bytes, polynomials))
        counts = fingerprints.groupBy("fingerprint").agg(F.sum("repeats").alias("rows"))
        candidates = fingerprints.join(
            persist(counts.filter(col("rows") > 1)), "fingerprint", "left_semi"
        )
        chunks = persist(
            _split_into_chunks(
                select_texts_with_id(docs).join(candidates, KEY), chunk_bytes
            )
        )

        matches = []
        while True:
            comparisons, observation = observe_metrics(
                _compare_chunks(chunks), differing=count_if(~col("equal"))
            )
            comparisons = persist(comparisons)
            matches.append(comparisons.filter("equal"))
            if not observation.get["differing"]:
                break
            chunks = persist(
                chunks.join(comparisons.filter(~col("equal")), KEY, "left_semi")
            )

        members = reduce(DataFrame.unionByName, matches)
        group_sizes = members.groupBy("first").agg(F.sum("repeats").alias("group_size"))
        members_with_size = Lookup(group_sizes, "first").attach(members)
        return materialize(
            members_with_size.select(*KEY, "repeats", "first", "group_size")
        )


def _compare_chunks(chunks: DataFrame) -> DataFrame:
    """Flag each document as ``equal`` if all chunks match the ``first`` with its fingerprint."""
    join_keys = ["fingerprint", "start"]
    reference_chunk = F.min(struct(struct(*KEY).alias("first"), "chunk")).alias("model")
    chunk_pairs = HotKeys(chunks, *join_keys).join(
        chunks, chunks.groupBy(*join_keys).agg(reference_chunk), "inner"
    )
    return chunk_pairs.groupBy(*KEY, "repeats", col("model.first").alias("first")).agg(
        bool_and(col("chunk") == col("model.chunk")).alias("equal")
    )
