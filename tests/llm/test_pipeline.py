"""End-to-end tests for the corpus pipeline, running each stage on the previous stage's output."""

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    create_df,
    requires_tokenizers,
    generate_text,
    with_clashing_columns,
)
from tripledger.llm import queries
from tripledger.llm.frames import materialize

pytestmark = requires_tokenizers

DOCUMENT_SCHEMA = "doc_id long, text string, n_chars long"
# Synthetic card number and date.
PII_TEXT = "4111111111111111 on 1 May 2001"


def write_tables(spark, output_dir, documents, labels, items):
    rows = [
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in documents
    ]
    documents_df = with_clashing_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA), "pii_kinds", "score"
    )
    documents_df.coalesce(2).write.parquet(f"{output_dir}/documents.parquet")
    create_df(spark, labels, "doc_id long, quality int").coalesce(1).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    create_df(spark, items, "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )


def test_each_stage_filters_or_transforms_expected_documents(spark, tmp_path):
    clean = [(i, generate_text(i, 100 + 10 * i)) for i in range(30)]
    low_quality = [
        (i, generate_text(i, 100).upper().replace(" ", "!! ")) for i in range(30, 50)
    ]
    duplicates = [(60, clean[1][1]), clean[2], (None, clean[3][1])]
    contaminated_doc = (70, f"{generate_text(70, 200)} {generate_text('item', 12)}")
    pii_doc = (80, f"{generate_text(80, 300)} {PII_TEXT} {generate_text(81, 300)}")
    labels = [(doc_id, 1) for doc_id, _ in (*clean[5:], pii_doc)] + [
        (doc_id, 0) for doc_id, _ in low_quality[5:]
    ]
    documents = [
        *clean,
        *low_quality,
        *duplicates,
        contaminated_doc,
        pii_doc,
        (90, None),
        (91, ""),
    ]
    write_tables(
        spark, tmp_path, documents, [*labels, (90, 0)], [(1, generate_text("item", 12))]
    )

    documents_df, row_counts = queries.read_table(spark, str(tmp_path), "documents"), []
    schema = documents_df.schema
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = materialize(stage(spark, documents_df, str(tmp_path)))
        assert documents_df.schema == schema
        row_counts.append(documents_df.count())
    assert row_counts == [35, 32, 31, 31]
    texts = {
        row.doc_id: row.text
        for row in documents_df.filter("n_chars = length(text)").collect()
    }
    assert dict(clean).items() < texts.items() and not any(
        part in texts[80] for part in PII_TEXT.split(" on ")
    )

    chunks = (
        corpus_pipeline.STAGES[-1][1](spark, documents_df, str(tmp_path))
        .orderBy("piece")
        .collect()
    )
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    for doc_id, text in texts.items():
        ids = np.frombuffer(
            b"".join(chunk.ids for chunk in chunks if chunk.doc_id == doc_id), "<u4"
        ).tolist()
        assert (tokenizer.decode(ids[:-1]), ids[-1]) == (text, queries.END_ID)


def test_empty_input_returns_no_sequences(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
