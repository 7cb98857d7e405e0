"""Tests that each stage applies its filter and the last stage encodes exactly the remaining rows."""

import hashlib

import corpus_pipeline
from mintmart.llm import queries
from mintmart.session import materialized
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    row_multiset,
    documents,
    generate_text,
)
from tests.llm.test_decontamination import (
    reference_contamination as contamination_by_hand,
)
from tests.llm.test_simhash import reference_near_duplicates as simhash_by_hand


def test_sample_matches_reference(spark, sample, sample_rows):
    rows = sample_rows("documents", "doc_id", "text")
    scores = queries.quality_scores(spark, sample).collect()
    high_quality_ids = {row.doc_id for row in scores if row.predicted}
    high_quality_rows = [row for row in rows if row[0] in high_quality_ids]
    deduped_rows = [
        row
        for row, group in zip(high_quality_rows, simhash_by_hand(high_quality_rows))
        if row[0] == group[2]
    ]
    hits = contamination_by_hand(
        deduped_rows, sample_rows("benchmark", "item_id", "text")
    )
    clean_rows = [row for row, (_, _, n_hit, _) in zip(deduped_rows, hits) if not n_hit]
    assert (
        len(rows)
        > len(high_quality_rows)
        > len(deduped_rows)
        > len(clean_rows)
        > len(rows) / 2
    )

    assert row_multiset(
        corpus_pipeline.run(spark, sample).select("doc_id", "decoded_sha256")
    ) == row_multiset(
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in clean_rows
    )


def test_all_stages_handle_empty_input(spark, sample):
    docs = documents(spark, [])
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialized(stage(spark, docs, sample), name)
    assert docs.collect() == []


def test_quality_filter_depends_on_text_not_doc_id(spark, sample, sample_rows):
    texts_by_id = dict(sample_rows("documents", "doc_id", "text"))
    labels = sample_rows("labels", "doc_id", "quality")
    bad_text, good_text = (
        max((texts_by_id[i] for i, label in labels if label == q), key=len)
        for q in (0, 1)
    )
    expected = [(None, good_text), (1, good_text), (1, good_text)]
    docs = documents(
        spark,
        [
            *expected,
            (1, bad_text),
            (2, bad_text * 100),
            (3, None),
            (4, ""),
            (None, None),
        ],
    )
    filtered_df = corpus_pipeline.filter_quality(spark, docs, sample)
    assert filtered_df.columns == docs.columns
    assert row_multiset(filtered_df.select("doc_id", "text")) == row_multiset(expected)


def test_downstream_stages_handle_edge_case_rows(spark, sample):
    docs = documents(spark, [*EDGE_CASE_DOCUMENTS, (1, generate_text(100_000, 1))])
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[1:]:
        assert docs.columns == columns
        docs = materialized(stage(spark, docs, sample), name)
    expected_ids = [None, -7, 1, 9001, 9005, 9005, 9006]
    assert row_multiset(docs.select("doc_id")) == row_multiset(
        (doc_id,) for doc_id in expected_ids
    )
