"""Tests that positional index search and decontamination match a brute-force scan."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from mintmart.llm import inverted_index, queries
from mintmart.llm.decontamination import find_contamination, drop_contaminated
from mintmart.llm.inverted_index import PositionalIndex
from mintmart.session import create_literal_df
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    row_multiset,
    documents,
    generate_text,
    with_clashing_columns,
)

# Synthetic benchmark items covering long, short and duplicate text, text with no words, and nulls.
BENCHMARK_ITEMS = [
    (1, generate_text(40, 101)),
    (10, generate_text(12, 102)),
    (2, generate_text(12, 102)),
    (2, "Word for WORD!"),
    (None, "without any id"),
    (3, "?!"),
    (4, None),
    (5, "àéî straße"),
]


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def benchmark(spark, items):
    return with_clashing_columns(
        create_literal_df(spark, items, "item_id long, text string")
    )


def reference_contamination(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(1, len(words) - 9) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        )


def reference_phrase_search(words, terms, slop):
    for start in (position for position, word in enumerate(words) if word == terms[0]):
        window_iter = enumerate(words[start : start + len(terms) + slop], start + 1)
        ends = [
            next((end for end, word in window_iter if word == term), None)
            for term in terms
        ]
        if None not in ends:
            yield start, ends[-1]


@pytest.fixture(scope="module")
def corpus():
    long_item_words = BENCHMARK_ITEMS[0][1].split()
    return EDGE_CASE_DOCUMENTS + [
        (
            1,
            f"{generate_text(50, 1)} {BENCHMARK_ITEMS[0][1]} {generate_text(50, 2)} {BENCHMARK_ITEMS[1][1]}",
        ),
        (2, " -- ".join(long_item_words[5:15])),
        (3, " ".join(long_item_words[:9])),
        (4, " ".join(long_item_words[9:18])),
        (5, f"{generate_text(200_000, 3)} {BENCHMARK_ITEMS[1][1]}"),
        (6, generate_text(300, 4)),
    ]


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_phrase_and_proximity_search(spark, tmp_path, monkeypatch, as_if_large, slop):
    for limit, value in {
        "_BLOCK_PHRASES": 15,
        "_CANDIDATES": 40,
        "_BROADCAST_BYTES": 0,
    }.items():
        monkeypatch.setattr(inverted_index, limit, value)
    rng = random.Random(slop)
    texts = [
        rng.choices("abcde", [8, 4, 2, 1, 1], k=rng.randrange(40)) for _ in range(60)
    ]
    phrases = [
        rng.choices("abcdez", [4, 4, 4, 4, 4, 1], k=1 + n % 5) for n in range(40)
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    index = PositionalIndex.build(docs, str(tmp_path / "index"), segment_bytes=300)

    phrase_rows = enumerate([*phrases, [], None, ["a", None], ["a", ""]])
    matches_df = index.search(
        create_literal_df(spark, phrase_rows, "phrase_id long, terms array<string>"),
        slop,
    )
    assert row_multiset(
        matches_df.select("doc_id", "phrase_id", "start", "end")
    ) == row_multiset(
        (doc_id, phrase_id, *span)
        for doc_id, words in enumerate(texts)
        for phrase_id, terms in enumerate(phrases)
        for span in reference_phrase_search(words, terms, slop)
    )


def test_exact_phrase_search_prunes_non_matching_segments(spark, tmp_path, monkeypatch):
    probe_count = spark.sparkContext.accumulator(0)
    original_matches = inverted_index._matches

    def matches_spy(phrases, postings, slop):
        probe_count.add(len(phrases))
        return original_matches(phrases, postings, slop)

    monkeypatch.setattr(inverted_index, "_matches", matches_spy)
    texts = [
        random.Random(seed).sample("abcdefghijklmnopqrst", 20) for seed in range(30)
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    index = PositionalIndex.build(docs, str(tmp_path / "index"), segment_bytes=1)
    phrase_rows = [(i, words[i % 11 :]) for i, words in enumerate(texts)]
    matches_df = index.search(
        create_literal_df(spark, phrase_rows, "phrase_id long, terms array<string>")
    )
    assert row_multiset(
        matches_df.select("doc_id", "phrase_id", "end")
    ) == row_multiset((n, n, 20) for n in range(30))
    assert probe_count.value == 30


def test_search_covers_every_position_in_long_text(spark, tmp_path):
    docs = documents(spark, [(1, "a b c " * 20_000)])
    index = PositionalIndex.build(docs, str(tmp_path / "index"))
    phrase_rows = enumerate(map(list, ["abca", "bcab", "cabc"]))
    matches_df = index.search(
        create_literal_df(spark, phrase_rows, "phrase_id long, terms array<string>")
    )
    assert sorted(matches_df.toArrow()["start"].to_pylist()) == list(range(60_000 - 3))


def test_reports_hit_counts_item_ids_and_passages(spark, tmp_path, corpus):
    PositionalIndex.build(documents(spark, corpus).coalesce(1), str(tmp_path / "index"))
    reopened_index = PositionalIndex(spark, str(tmp_path / "index"))
    report = find_contamination(
        reopened_index, benchmark(spark, BENCHMARK_ITEMS)
    ).collect()
    actual = [(row.doc_id, row.n_words, row.n_hit, row.item_ids) for row in report]
    assert row_multiset(actual) == row_multiset(
        reference_contamination(corpus, BENCHMARK_ITEMS)
    )
    passages = {row.doc_id: list(map(tuple, row.passages)) for row in report}
    assert passages[1] == [(50, 90), (140, 152)]
    assert passages[3] == passages[4] == []


def test_only_contaminated_rows_are_dropped(spark, corpus):
    docs = documents(spark, corpus)
    clean_df = drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS))
    expected = [
        row
        for row, (_, _, n_hit, _) in zip(
            corpus, reference_contamination(corpus, BENCHMARK_ITEMS)
        )
        if not n_hit
    ]
    assert clean_df.columns == docs.columns
    assert row_multiset(clean_df.select("doc_id", "text")) == row_multiset(expected)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        drop_contaminated(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    assert drop_contaminated(docs, benchmark(spark, [])).count() == len(
        EDGE_CASE_DOCUMENTS
    )


def test_sample_matches_reference(spark, sample, sample_rows):
    tables = sample_rows("documents", "doc_id", "text"), sample_rows(
        "benchmark", "item_id", "text"
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in reference_contamination(*tables)
    ]
    assert any(row[-1] for row in expected)
    assert row_multiset(queries.benchmark_contamination(spark, sample)) == row_multiset(
        expected
    )
