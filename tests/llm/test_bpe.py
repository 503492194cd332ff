import base64
import hashlib
import itertools
import random

import pytest
import tiktoken

from loadbay.llm import queries
from loadbay.llm.bpe import DEFAULT_RANKS, SPLIT_PATTERN, BytePairCodec
from loadbay.llm.vocabulary import read_vocabulary
from tests.llm.support import COLLIDING_COLUMNS, documents, edge_case_rows
from tests.support import assert_rows, make_df, get_query_plan, collect_rows


def reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def expected_ids():
    lines = map(str.split, read_vocabulary(None, DEFAULT_RANKS).splitlines())
    return reference_encoder(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file()


def assert_round_trip(spark, codec, rows, expected_ids):
    result = codec.decode(codec.encode(documents(spark, rows)))
    assert result.columns == ["doc_id", *COLLIDING_COLUMNS, "ids", "decoded"]
    assert "Exchange" not in get_query_plan(result)
    assert collect_rows(result) == [
        (doc_id, *COLLIDING_COLUMNS, expected_ids(text), (text or "").encode())
        for doc_id, text in rows
    ]


def test_query_matches_tiktoken(spark, corpus_dir, expected_ids):
    def compute_digests(text):
        ids = expected_ids(text)
        ids_str = " ".join(map(str, ids))
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in (ids_str, text)
        )

    docs = collect_rows(
        queries.read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    expected = [(doc_id, *compute_digests(text)) for doc_id, text in docs]
    assert_rows(queries.bpe_round_trip(spark, corpus_dir), expected)


def test_round_trips_edge_cases_long_words_and_whitespace(spark, codec, expected_ids):
    rng = random.Random(0)
    symbols = [*"  \n\t\x1c\x85\xa0 　as'.!1é中—😀́", "'ll", "<|endoftext|>"]
    texts = ["".join(rng.choices(symbols, k=40)) for _ in range(500)]
    texts += ["ends in a blank line\n\n", "next"]
    texts += ["a" * 200_001, "ab" * 5_001 + "=" * 777, " " * 999 + "x", "中文" * 500]
    texts += ["".join(rng.choices("abcdefgh", k=3000))]
    assert_round_trip(
        spark, codec, [*enumerate(texts), *edge_case_rows()], expected_ids
    )


def test_respects_arbitrary_merge_rank_order(spark):
    # Synthetic vocabulary in which a merge can enable another merge with a lower rank.
    rng = random.Random(1)
    ngrams = [
        bytes(word)
        for size in (2, 3, 4)
        for word in itertools.product(b"abc", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(ngrams, 80)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = [
        "".join(rng.choices("aaabc", k=rng.choice([3, 4, 20, 150]))) for _ in range(300)
    ]
    assert_round_trip(
        spark, BytePairCodec(ranks), list(enumerate(texts)), reference_encoder(ranks)
    )


def test_unknown_ids_decode_to_replacement_character(spark, codec):
    ids_df = make_df(spark, [([64, -5, None, 65],), (None,), ([],)], "ids array<int>")
    decoded = codec.decode(ids_df).select("decoded")
    assert_rows(decoded, [("a��b".encode(),), (b"",), (b"",)])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_round_trips_empty_input_and_missing_text(spark, codec, expected_ids, rows):
    assert_round_trip(spark, codec, rows, expected_ids)
