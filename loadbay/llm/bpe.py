"""Byte-level BPE encoding and decoding, implemented as DuckDB queries inside each Spark task.

A word is one match of the split pattern. Each of its bytes starts as a row with a token, its
position and the next token. A recursive query joins the rows to the merge table and merges each
word's leftmost lowest-ranked pair until no ranked pair remains. Decoding joins ids to their bytes
and concatenates them in order. There is no shuffle, and only the vocabulary is sent to executors.
"""

import base64
import itertools
import math
from collections.abc import Mapping
from functools import partial

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    StructField,
    StructType,
)

from loadbay.errors import SetupError
from loadbay.llm.batches import (
    Batches,
    byte_sizes,
    flatten_bytes,
    slice_by_size,
    concat_ranges,
)
from loadbay.llm.documents import pack_row, unpack_row, text_bytes
from loadbay.llm.vocabulary import WordwiseEncoding, read_vocabulary, concat_lists

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern used with the public rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ROWS_PER_QUERY = 2**18
_LONG_WORD_BYTES = 64

# Merging a pair keeps the right-hand row, which already holds the following token.
_CONTRACT_UNTIL_FIXPOINT = """
WITH RECURSIVE state(word, start, stop, token, next_token, done) AS (
    SELECT word, start, start + 1, token, next_token, false FROM word_bytes
    UNION ALL
    ({step})
)
SELECT word, token FROM state WHERE done ORDER BY start
"""

WORD_TOKENS_SQL = _CONTRACT_UNTIL_FIXPOINT.format(step="""
    WITH lowest AS (
        SELECT word, min((rank::BIGINT << 32) | stop) AS rank_and_seam
        FROM state JOIN merges USING (token, next_token)
        GROUP BY word
    ), chosen AS (
        SELECT word, (rank_and_seam >> 32)::INT AS rank, (rank_and_seam & 4294967295)::INT AS seam
        FROM lowest
    ), pair AS (
        SELECT chosen.word, rank, seam, start AS opening
        FROM state JOIN chosen ON stop = seam
    )
    SELECT word,
        if(start = seam, opening, start),
        stop,
        if(start = seam, rank, token),
        if(stop = opening, rank, next_token),
        rank IS NULL
    FROM state LEFT JOIN pair USING (word)
    WHERE NOT done AND stop IS DISTINCT FROM seam
    """)

# With one merge per iteration, a long word needs as many iterations as it has bytes. If a merge
# cannot enable a lower-ranked one, the next merges are known: the remaining occurrences of the
# same pair, from left to right. This query applies them all in one iteration.
LONG_WORD_TOKENS_SQL = _CONTRACT_UNTIL_FIXPOINT.format(step="""
    WITH ranked AS (
        SELECT * FROM state JOIN merges USING (token, next_token)
    ), lowest AS (
        SELECT *, lag(stop) OVER (PARTITION BY word ORDER BY start) AS earlier_seam
        FROM ranked
        JOIN (SELECT word, min(rank) AS rank FROM ranked GROUP BY word) USING (word, rank)
    ), chained AS (
        SELECT *,
            max(if(earlier_seam = start, NULL, start)) OVER (PARTITION BY word ORDER BY start)
                AS chain_start
        FROM lowest WHERE repeatable OR earlier_seam IS NULL
    ), pair AS (
        SELECT word, rank, start AS opening, stop AS seam
        FROM chained WHERE (start - chain_start) // (stop - start) % 2 = 0
    )
    SELECT state.word,
        coalesce(closed.opening, start),
        stop,
        coalesce(closed.rank, token),
        coalesce(ahead.rank, next_token),
        state.word NOT IN (SELECT word FROM pair)
    FROM state
    ANTI JOIN pair AS opened ON opened.opening = start
    LEFT JOIN pair AS closed ON closed.seam = start
    LEFT JOIN pair AS ahead ON ahead.opening = stop AND ahead.word = state.word
    WHERE NOT done
    """)

DECODED_BYTES_SQL = """
SELECT list_no, unhex(string_agg(coalesce(hex, 'EFBFBD'), '' ORDER BY place)) AS decoded
FROM placed_tokens LEFT JOIN vocabulary USING (token)
GROUP BY list_no
"""


class BytePairCodec:
    """BPE codec built from a token-to-rank mapping. Matches tiktoken without special tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise SetupError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._ranks = pa.table(
            {"bytes": list(ranks), "token": pa.array(ranks.values(), "int32")}
        )
        self._merges = _build_merge_table(ranks)

    @classmethod
    def from_file(cls, path: str | None = None) -> "BytePairCodec":
        """Load a rank file in which each line holds a Base64 token, a space and its rank."""
        lines = (
            line.rpartition(" ")
            for line in read_vocabulary(path, DEFAULT_RANKS).splitlines()
        )
        ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines if rank}
        return cls({token: rank for token, rank in ranks.items() if token})

    def encode(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with its token ``ids``. Null or empty text produces an empty list.

        Rows are encoded independently, regardless of id. Invalid UTF-8 is treated as U+FFFD.
        Texts and words can be any length. Empty input produces no rows, and an existing ``ids``
        column is overwritten.
        """

        def encode_batches(batches: Batches) -> Batches:
            with self._connect() as conn:
                for batch in filter(len, batches):
                    encoded = WordwiseEncoding(
                        batch["text"], partial(self._encode, conn)
                    )
                    for chunk_slice, ids in encoded:
                        yield pa.record_batch(
                            {"row": batch["row"][chunk_slice], "ids": ids}
                        )

        passthrough = struct("*").withField("text", lit("")).alias("row")
        packed_df = docs.select(passthrough, text_bytes().alias("text"))
        schema = StructType(
            [packed_df.schema["row"], StructField("ids", ArrayType(IntegerType()))]
        )
        return unpack_row(
            packed_df.mapInArrow(encode_batches, schema), ids=col("ids")
        ).drop("text")

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``ids`` into a binary ``decoded`` column, which is empty for null or empty lists.

        Null and out-of-vocabulary ids decode to U+FFFD.
        """

        def decode_batches(batches: Batches) -> Batches:
            with self._connect() as conn:
                for batch in batches:
                    ids = batch["row"].field("ids")
                    counts = pc.list_value_length(ids).fill_null(0).to_numpy()
                    for chunk_slice in slice_by_size(counts, _ROWS_PER_QUERY):
                        decoded = _decode_ids(
                            conn, ids[chunk_slice], counts[chunk_slice]
                        )
                        yield pa.record_batch(
                            {"row": batch["row"][chunk_slice], "decoded": decoded}
                        )

        packed_df = encoded.select(pack_row())
        schema = StructType(
            [packed_df.schema["row"], StructField("decoded", BinaryType())]
        )
        return unpack_row(
            packed_df.mapInArrow(decode_batches, schema), decoded=col("decoded")
        )

    def _connect(self) -> duckdb.DuckDBPyConnection:
        """Open an in-memory database that uses the task's single core and never spills to disk."""
        conn = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        conn.from_arrow(self._merges).create("merges")
        conn.from_arrow(self._ranks).select("token, hex(bytes) AS hex").create(
            "vocabulary"
        )
        return conn

    def _encode(self, conn: duckdb.DuckDBPyConnection, texts: pa.Array) -> pa.ListArray:
        split_words = regex.compile(
            SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}")
        ).findall
        words, counts = [], [0]
        for chunk_slice in slice_by_size(byte_sizes(texts), _ROWS_PER_QUERY):
            matches = [
                split_words(text.decode(errors="replace"))
                for text in texts[chunk_slice].to_pylist()
            ]
            words.append(pa.array(itertools.chain.from_iterable(matches), pa.binary()))
            counts.extend(map(len, matches))
        dict_encoded = pc.dictionary_encode(
            pa.chunked_array(words, pa.binary())
        ).combine_chunks()
        ids = self._encode_words(conn, dict_encoded.dictionary)
        return concat_lists(ids.take(dict_encoded.indices), np.cumsum(counts))

    def _encode_words(
        self, conn: duckdb.DuckDBPyConnection, words: pa.Array
    ) -> pa.ListArray:
        """Encode each word. An in-vocabulary word maps to its token even if no merges produce it."""
        vocab_indices = pc.index_in(words, self._ranks["bytes"].combine_chunks())
        in_vocab = vocab_indices.is_valid().to_numpy(zero_copy_only=False)
        sizes = byte_sizes(words)
        tokens = self._ranks["token"].take(vocab_indices.drop_null()).combine_chunks()
        word_indices = [np.flatnonzero(in_vocab)]
        token_lists = [_to_list_array(tokens, np.ones(len(tokens), int))]
        is_long = sizes > _LONG_WORD_BYTES
        for query, mask in (WORD_TOKENS_SQL, ~is_long), (LONG_WORD_TOKENS_SQL, is_long):
            pending = np.flatnonzero(mask & ~in_vocab)
            for chunk_slice in slice_by_size(sizes[pending], _ROWS_PER_QUERY):
                word_indices.append(pending[chunk_slice])
                token_lists.append(
                    self._contract(conn, query, words.take(pending[chunk_slice]))
                )
        return pa.concat_arrays(token_lists).take(
            np.argsort(np.concatenate(word_indices))
        )

    def _contract(
        self, conn: duckdb.DuckDBPyConnection, query: str, words: pa.Array
    ) -> pa.ListArray:
        data, offsets = flatten_bytes(words)
        tokens = self._byte_tokens[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        columns = {
            "word": np.repeat(np.arange(len(words), dtype=np.int32), np.diff(offsets)),
            "start": np.arange(len(data), dtype=np.int32),
            "token": tokens,
            "next_token": next_tokens,
        }
        merged = (
            conn.register("word_bytes", pa.table(columns)).sql(query).to_arrow_table()
        )
        return _to_list_array(
            merged["token"].combine_chunks(), np.bincount(merged["word"].to_numpy())
        )


def _decode_ids(
    conn: duckdb.DuckDBPyConnection, ids: pa.Array, counts: np.ndarray
) -> pa.Array:
    list_indices = np.arange(len(ids), dtype=np.int32)
    columns = {
        "list_no": np.repeat(list_indices, counts),
        "place": concat_ranges(np.zeros_like(counts), counts).astype(np.int32),
        "token": ids.flatten(),
    }
    conn.register("placed_tokens", pa.table(columns))
    result = conn.sql(DECODED_BYTES_SQL).to_arrow_table()
    ordered = result["decoded"].take(
        pc.index_in(list_indices, result["list_no"].combine_chunks())
    )
    return ordered.combine_chunks().cast(pa.binary()).fill_null(b"")


def _to_list_array(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(counts)].astype(np.int32), values
    )


def _build_merge_table(ranks: Mapping[bytes, int]) -> pa.Table:
    """Return each token's merge pair, marked ``repeatable`` if no lower-ranked merge uses the token."""
    pairs = {
        rank: pair
        for token, rank in ranks.items()
        if (pair := _find_final_merge(token, ranks))
    }
    used_in_lower_merge = {
        part for rank, pair in pairs.items() for part in pair if part > rank
    }
    columns = {
        "token": pa.array([left for left, _ in pairs.values()], "int32"),
        "next_token": pa.array([right for _, right in pairs.values()], "int32"),
        "rank": pa.array(list(pairs), "int32"),
        "repeatable": pa.array(
            [rank not in used_in_lower_merge for rank in pairs], "bool"
        ),
    }
    return pa.table(columns)


def _find_final_merge(
    token: bytes, ranks: Mapping[bytes, int]
) -> tuple[int, int] | None:
    """Return the ranks of the pair that merges into ``token``, or None if there is no such pair.

    Rank files do not list merges, but they can be recovered by running BPE on the token alone:
    wherever a token is produced, its bytes merge the same way as in isolation.
    """
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(b"".join(pair), math.inf) for pair in itertools.pairwise(parts)
        ]
        if min(pair_ranks) == math.inf:
            return None
        index = pair_ranks.index(min(pair_ranks))
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return (ranks[parts[0]], ranks[parts[1]]) if len(parts) == 2 else None
