import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadbay.errors import SetupError
from loadbay.llm import queries
from loadbay.llm.length_patterns import (
    fit_pattern_counts,
    enumerate_full_patterns,
    plan_packing,
)
from loadbay.llm.packing import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from loadbay.llm.vocabulary import read_vocabulary
from tests.llm.support import documents, edge_case_rows
from tests.support import assert_rows, make_df, collect_rows

PIECES_SCHEMA = "doc_id long, piece int, length long, size string"


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_str(read_vocabulary(None, DEFAULT_TOKENIZER))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = np.array(ids[start : start + capacity], "<u4")
            yield doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes()


def sequence_lengths(packed, capacity):
    """Return each sequence's token count, asserting its pieces are contiguous and fit capacity."""
    end_offsets = defaultdict(int)
    placements = collect_rows(packed.select("sequence_id", "offset", "length"))
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id] and offset + length <= capacity
        end_offsets[sequence_id] += length
    assert sorted(end_offsets) == list(range(len(end_offsets)))
    return list(end_offsets.values())


def test_query_matches_reference_tokenizer_and_packs_near_lower_bound(
    spark, corpus_dir
):
    rows = collect_rows(
        queries.read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    packed = queries.packed_pieces(spark, corpus_dir)
    expected = [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected_pieces(rows, 2048)
    ]
    assert_rows(
        packed.select("doc_id", "piece", "start", "length", "ids_crc32"), expected
    )
    lengths = sequence_lengths(packed, 2048)
    assert len(lengths) <= 1.002 * math.ceil(sum(lengths) / 2048)


@pytest.mark.parametrize("wordwise", [True, False])
def test_packing_round_trips_edge_cases(spark, wordwise):
    texts = ["a " * 63, "a " * 64, "ΟΔΟΣ e ́ it 's x  <|endoftext|> İ\x1c"]
    texts += ["Élan, ÀÖØÞß×ÿ.\nWord!!x=\u0338 don't a<|startoftext|>b"]
    rows = [*enumerate(texts), *edge_case_rows()]
    packed = pack_pieces(
        tokenize_and_split(documents(spark, rows), 64, wordwise=wordwise), 64
    )
    expected = list(expected_pieces(rows, 64))
    assert_rows(packed.drop("sequence_id", "offset"), expected)
    unpacked = Counter(
        (doc_id, ids[4 * start : 4 * stop])
        for _, ids, doc_ids, offsets in collect_rows(assemble_sequences(packed))
        for doc_id, start, stop in zip(doc_ids, offsets, [*offsets[1:], 64])
    )
    assert unpacked == Counter((doc_id, ids) for doc_id, *_, ids in expected)


def test_long_sequences_are_packed_by_length_bucket(spark):
    pieces = [
        (doc_id, 0, length, "own")
        for doc_id, length in enumerate([1, 4999, 5000, 1200] * 8)
    ]
    packed = pack_pieces(make_df(spark, pieces, PIECES_SCHEMA), 5000)
    assert_rows(packed.drop("sequence_id", "offset"), pieces)
    assert len(sequence_lengths(packed, 5000)) == 18


@examples(deadline=None, max_examples=50)
@given(st.lists(st.sampled_from([0, 1, 2, 7, 10**12]), min_size=1, max_size=24))
def test_packing_plan_assigns_each_piece_exactly_once(counts):
    assigned_counts = Counter()
    for pattern, num_sequences in plan_packing(np.array([0, *counts])).items():
        assert 0 < sum(pattern) <= len(counts)
        for length in pattern:
            assigned_counts[length] += num_sequences
    assert assigned_counts == Counter(dict(enumerate(counts, start=1)))


def test_least_squares_recovers_pattern_counts_of_perfect_packing():
    histogram = np.bincount([11, 5, 4] * 300 + [7, 7, 6] * 200, minlength=21)
    patterns = enumerate_full_patterns(histogram)
    counts = dict(
        zip(
            map(tuple, patterns.T.tolist()),
            fit_pattern_counts(patterns, histogram).round(),
        )
    )
    assert counts == {(11, 5, 4): 300, (7, 7, 6): 200}


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(SetupError, match="2 piece"):
        pack_pieces(make_df(spark, [(1, 0, 9, ""), (2, 0, None, "")], PIECES_SCHEMA), 8)


def test_empty_input(spark):
    assert_rows(pack_pieces(tokenize_and_split(documents(spark, []))), [])
