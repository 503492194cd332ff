"""Helpers for building and checking small test corpora. All text is synthetic."""

import random
from collections import defaultdict
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_rows, make_df

Row = tuple[int | None, str | None]

COLLIDING_COLUMNS = (
    "row",
    "variant",
    "start",
    "size",
    "rank",
    "block",
    "first",
    "count",
    "a.b",
)
"""Column names that operators use internally, plus one that requires quoting."""


def random_text(seed: object, num_words: int) -> str:
    rng = random.Random(str(seed))
    letters = "aeioubdklmnrstéß"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_words(text: str, seed: object, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    rng = random.Random(str(seed))
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def edge_case_rows() -> list[Row]:
    """Return rows with nulls, blanks, a duplicate, an ID with two texts and a very long text."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t "),
        (None, random_text("nameless", 70)),
        (None, random_text("nameless", 70)),
        (9004, random_text("repeated", 70)),
        (9004, random_text("repeated", 70)),
        (9005, random_text("one version", 70)),
        (9005, random_text("another version", 70)),
        (-(2**63), "\U0001f600 \x00 中文"),
        (2**63 - 1, random_text("long", 100_000)),
    ]


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a documents DataFrame with extra columns that collide with internal column names."""
    docs = make_df(spark, rows, "doc_id bigint, text string")
    return docs.select("*", *(lit(name).alias(name) for name in COLLIDING_COLUMNS))


def assert_columns_preserved(result: DataFrame, expected: Iterable[Row]) -> None:
    assert result.columns == ["doc_id", "text", *COLLIDING_COLUMNS]
    assert_rows(result, [(*row, *COLLIDING_COLUMNS) for row in expected])


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def are_similar(a: frozenset, b: frozenset, threshold_pct: int = 80) -> bool:
    overlap = len(a & b)
    return overlap > 0 and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)


def component_labels(edges: Iterable[Sequence]) -> dict:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    adjacency, labels = defaultdict(set), {}
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += adjacency[node]
    return labels


def contiguous_ranges(positions: set[int]) -> list[dict]:
    """Merge a set of integers into maximal half-open ranges."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    stops = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return [{"start": start, "stop": stop} for start, stop in zip(starts, stops)]


def assert_matches_corpus_sql(
    result: DataFrame, corpus_dir: str, statement: str
) -> None:
    with duckdb.connect() as connection:
        for name in "documents", "embeddings":
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'"
            )
        expected = connection.sql(statement)
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())
