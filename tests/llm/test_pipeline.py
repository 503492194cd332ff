import pyarrow.parquet as pq

import corpus_pipeline
from loadbay.llm.packing import SEQUENCE_TOKENS, assemble_sequences
from loadbay.llm.queries import read_table
from loadbay.workspace import materialize
from tests.llm.support import replace_words, edge_case_rows, random_text
from tests.llm.test_packing import expected_pieces
from tests.support import arrow_table, assert_rows, collect_rows


def write_corpus(data_dir, rows, labels):
    docs = [
        (doc_id, text, None, "web", text and len(text) or 0, "own")
        for doc_id, text in rows
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long, spans string"
    pq.write_table(arrow_table(docs, schema), data_dir / "documents.parquet")
    pq.write_table(
        arrow_table(labels, "doc_id long, quality int"), data_dir / "labels.parquet"
    )
    return str(data_dir)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    clean = {doc_id: random_text(doc_id, 60 + 10 * doc_id) for doc_id in range(30)}
    # Synthetic low-quality documents for the classifier to reject.
    noisy = {
        doc_id: random_text(doc_id, 90).replace(" ", "$$$ ") for doc_id in range(30, 50)
    }
    duplicates = {
        50: clean[20].replace(" ", "\n", 1),
        51: replace_words(clean[21], 0, 1),
    }
    passage = random_text("passage", 60)
    overlapping = {
        52: f"{random_text(52, 90)}1{passage}2",
        53: f"{random_text(53, 90)}3{passage}4",
    }
    rows = [*(clean | noisy | duplicates | overlapping).items(), *edge_case_rows()]
    data_dir = write_corpus(
        tmp_path, rows, [(n, int(n in clean)) for n in range(5, 45)]
    )

    docs = read_table(spark, data_dir, "documents")
    input_dtypes, texts_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        texts_by_stage.append(
            dict(
                collect_rows(
                    docs.filter("doc_id BETWEEN 0 AND 99").select("doc_id", "text")
                )
            )
        )
    assert texts_by_stage == [
        clean | duplicates | overlapping,
        clean | {51: duplicates[51]} | overlapping,
        clean | overlapping,
        clean | {52: f"{random_text(52, 90)}12", 53: f"{random_text(53, 90)}34"},
    ]
    pieces = corpus_pipeline.pack_sequences(spark, docs, data_dir)
    assert_rows(
        pieces.filter("piece = 0").select("doc_id"), collect_rows(docs.select("doc_id"))
    )


def test_sequences_assemble_from_output_alone_after_span_removal(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    passage = random_text("passage", 60)
    short_text = random_text("short", 90)
    long_text = random_text("long", 1500)
    rows = [(1, f"{short_text}1{passage}2"), (2, f"{long_text}3{passage}4")]
    packed = corpus_pipeline.run(spark, write_corpus(tmp_path, rows, []))

    expected = list(
        expected_pieces(
            [(1, f"{short_text}12"), (2, f"{long_text}34")], SEQUENCE_TOKENS
        )
    )
    assert_rows(packed.select("doc_id", "piece", "start", "length", "ids"), expected)
    unpacked = [
        (doc_id, ids[4 * start : 4 * stop])
        for _, ids, doc_ids, offsets in collect_rows(assemble_sequences(packed))
        for doc_id, start, stop in zip(
            doc_ids, offsets, [*offsets[1:], SEQUENCE_TOKENS]
        )
    ]
    assert sorted(unpacked) == sorted((doc_id, ids) for doc_id, *_, ids in expected)


def test_empty_corpus(spark, tmp_path):
    packed = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert packed.columns[-2:] == ["sequence_id", "offset"]
    assert_rows(packed, [])
