"""Corpus pipeline tests. The injected low-quality text, duplicates, benchmark leaks and PII are synthetic."""

from tokenizers import Tokenizer

import corpus_pipeline
from flatgauge.llm.tokenizing import default_vocabulary_path
from flatgauge.sources.scratch import stage
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)


def test_each_stage_affects_only_its_target_documents(
    spark, sample_dir, tmp_path, monkeypatch
):
    clean = {doc_id: generate_text(doc_id, 400) for doc_id in range(200)}
    low_quality = {
        doc_id: generate_text(doc_id, 60).replace(" ", "### ")
        for doc_id in range(200, 240)
    } | {240: None, 241: "short"}
    duplicates = {300: clean[0], 301: clean[1].replace(" ", "  ")}
    benchmark_text = generate_text(999, 30)
    texts = (
        clean
        | low_quality
        | duplicates
        | {
            400: f"{generate_text(400, 90)} {benchmark_text}",
            500: f"{generate_text(500, 90)} ann@mail.example",
        }
    )
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "en", "n_chars": len(text or "")}
        for doc_id, text in texts.items()
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id in clean)} for doc_id in range(10, 230)
    ]
    benchmark = [{"item_id": 1, "text": benchmark_text}]
    data_dir = write_corpus(
        sample_dir, tmp_path, documents=rows, labels=labels, benchmark=benchmark
    )

    stage_outputs = []

    def stage_spy(df):
        stage_outputs.append(stage(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "stage", stage_spy)
    packed = corpus_pipeline.run(spark, data_dir).collect()

    for stage_df, dropped_ids in zip(
        stage_outputs[:4], (low_quality, duplicates, [400], []), strict=True
    ):
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        if stage_df is stage_outputs[3]:
            texts[500] = texts[500].replace("ann@mail.example", "[EMAIL]")
        assert (
            stage_df.dtypes
            == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        )
        assert sorted(stage_df.collect()) == [
            (doc_id, text, "en", None, len(text)) for doc_id, text in texts.items()
        ]
    tokenizer = Tokenizer.from_file(default_vocabulary_path())
    assert {row.doc_id: row.n_tokens for row in packed} == {
        doc_id: len(tokenizer.encode(texts[doc_id])) + 1 for doc_id in texts
    }


def test_redaction_changes_only_text_column_of_edge_case_rows(spark):
    df, expected_df = (
        with_conflicting_columns(
            make_documents_df(spark, [text, text, "", None], [1, 1, None, None])
        )
        for text in ("to ann@mail.example", "to [EMAIL]")
    )
    redacted_df = corpus_pipeline.redact(spark, df, "unused")
    assert redacted_df.dtypes == df.dtypes
    assert_same_rows(redacted_df, expected_df)


def test_empty_corpus_produces_no_sequences(spark, no_corpus_dir):
    assert corpus_pipeline.run(spark, no_corpus_dir).isEmpty()
