import itertools

import pytest

from loadbay.llm import queries
from loadbay.llm.substring_dedup import (
    PassageDedupConfig,
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.support import (
    are_similar,
    assert_columns_preserved,
    documents,
    replace_words,
    component_labels,
    edge_case_rows,
    random_text,
    contiguous_ranges,
    shingles,
)
from tests.support import assert_rows, collect_rows


def brute_force(rows, width=50, min_paragraph_words=14):
    """Return the word positions to remove from each document, computed by brute force."""
    removed = {row: set() for row in rows}
    seen_hashes = set()
    paragraphs = {}
    for row in sorted(row for row in removed if None not in row):
        words, start = row[1].encode().lower().split(), 0
        for offset in range(len(words) - width + 1):
            window_hash = hash(tuple(words[offset : offset + width]))
            if window_hash in seen_hashes:
                removed[row].update(range(offset, offset + width))
            seen_hashes.add(window_hash)
        for line in row[1].encode().splitlines():
            stop = start + len(line.split())
            if stop - start >= min_paragraph_words:
                paragraphs[row, start, stop] = shingles(line.decode())
            start = stop
    pairs = itertools.combinations(paragraphs.items(), 2)
    edges = (
        (a, b)
        for (a, x), (b, y) in pairs
        if len(x) <= 1.25 * len(y) and are_similar(x, y)
    )
    for (row, start, stop), representative in component_labels(edges).items():
        if (row, start, stop) != representative:
            removed[row].update(range(start, stop))
    return removed


def test_query_matches_brute_force(spark, corpus_dir):
    rows = collect_rows(
        queries.read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    cleaned_rows = collect_rows(queries.repeated_passages(spark, corpus_dir))
    result = {doc_id: rest for doc_id, *rest in cleaned_rows}
    assert len(result) == len(rows)
    for (doc_id, text), removed_positions in brute_force(rows).items():
        n_removed, n_spans, cleaned_text = result[doc_id]
        assert (n_removed, n_spans) == (
            len(removed_positions),
            len(contiguous_ranges(removed_positions)),
        )
        words = [
            word
            for i, word in enumerate(text.encode().split())
            if i not in removed_positions
        ]
        assert (
            cleaned_text.encode().split() == words
            if removed_positions
            else cleaned_text == text
        )


def test_near_duplicate_paragraphs_repeated_passages_and_edge_cases(
    spark, small_batches
):
    base = random_text("base", 90)
    texts = [
        f"{random_text(seed, 20)}\n{replace_words(base, seed, seed % 4)}"
        for seed in range(80)
    ]
    for seed, length in enumerate([49, 49, 50, 50, 51, 51, 51]):
        texts += [
            f"{random_text(-seed, 80)} {random_text(('pasted', length), length)} {random_text(seed + 99, 80)}"
        ]
    texts += [
        "again " * 300,
        random_text("twice", 60) + "\r\n" + random_text("twice", 60).title(),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    expected = brute_force(rows)
    result = find_repeated_passages(
        documents(spark, rows), PassageDedupConfig(recall=0.99999)
    )
    result = collect_rows(result.select("doc_id", "text", "spans"))
    assert len(result) == len(rows)
    assert all(
        spans == contiguous_ranges(expected[doc_id, text])
        for doc_id, text, spans in result
    )


def test_removes_short_duplicate_paragraphs_but_keeps_lines_below_min_length(spark):
    lines = [random_text(length, length) for length in (14, 20, 27, 49)]
    boilerplate = random_text("stock", 13)
    # Change the last word of each line so that no 50-word window is repeated.
    near_duplicates = [f"{line.rpartition(' ')[0]} changed" for line in lines]
    original = "\n".join([*lines, boilerplate])
    cases = {
        original: original,
        "\n".join([*near_duplicates, boilerplate]): boilerplate,
    }
    cases |= {f"a\n{line}\nb": "a\nb" for line in lines}
    cleaned_df = remove_repeated_passages(documents(spark, enumerate(cases)))
    assert_columns_preserved(cleaned_df, enumerate(cases.values()))


def test_deduplicates_paragraphs_shorter_than_a_shingle(spark):
    cases = {"a\n\nb c d": "a\n\nb c d", "B c d\n\nd c b\na": "d c b", "a": "", "": ""}
    docs_df = documents(spark, enumerate(cases))
    cleaned_df = remove_repeated_passages(
        docs_df, PassageDedupConfig(min_paragraph_words=1)
    )
    assert_columns_preserved(cleaned_df, enumerate(cases.values()))


def test_passage_removal_preserves_surrounding_lines(spark):
    passage = random_text(1, 60)
    prefix = random_text(2, 30)
    suffix = random_text(3, 30)
    cases = {
        passage: passage,
        f"{prefix} {passage}\nc": f"{prefix}\nc",
        f"{passage} {suffix}": suffix,
        f"a\nnearly {passage}\nb": "a\nb",
        f" {passage}\n": "",
        None: None,
    }
    cleaned_df = remove_repeated_passages(documents(spark, enumerate(cases)))
    assert_columns_preserved(cleaned_df, enumerate(cases.values()))


@pytest.mark.parametrize("threshold, recall", [(0.8, 0.99), (0.5, 0.99), (0.9, 0.9999)])
def test_lsh_banding_meets_target_recall(threshold, recall):
    bands, rows_per_band = PassageDedupConfig(
        threshold=threshold, recall=recall
    ).banding()
    assert rows_per_band > 1 and 1 - (1 - threshold**rows_per_band) ** bands >= recall


def test_empty_table_returns_no_rows(spark):
    assert_rows(remove_repeated_passages(documents(spark, [])), [])
