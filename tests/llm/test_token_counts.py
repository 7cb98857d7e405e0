"""Tests that token counts match the tokenizer libraries and that caching avoids re-tokenizing."""

import random

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from mintmart.llm import queries
from mintmart.llm.queries import tokenizer_path
from mintmart.llm.token_counts import TokenizerFile, count_tokens
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    row_multiset,
    documents,
    generate_text,
)

BYTE_LEVEL = "byte_bpe_50k.json"
SENTENCEPIECE = "piece_bpe_32k.model"


def load(name):
    return TokenizerFile.load(tokenizer_path(name))


def reference_token_counts(name, rows):
    path = str(tokenizer_path(name))
    texts = [text or "" for _, text in rows]
    if name == SENTENCEPIECE:
        encoded = sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    else:
        tokenizer = tokenizers.Tokenizer.from_file(path)
        encoded = [tokenizer.encode(text, add_special_tokens=False) for text in texts]
    return [
        (row[0], len(text.encode()), len(ids))
        for row, text, ids in zip(rows, texts, encoded)
    ]


@pytest.mark.parametrize("name", [BYTE_LEVEL, "word_bpe_49k.json", SENTENCEPIECE])
def test_counts_match_reference_on_edge_case_and_long_texts(spark, tmp_path, name):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, generate_text(60_000, 1)),
        (2, "before <|endoftext|> after </s>"),
    ]
    counts_df = count_tokens(documents(spark, rows), load(name), str(tmp_path))
    assert row_multiset(counts_df.drop("was_cached")) == row_multiset(
        reference_token_counts(name, rows)
    )
    assert spark.read.parquet(str(tmp_path)).count() == len(
        {text or "" for _, text in rows}
    )


def test_per_word_counting_matches_full_text_tokenization():
    text = "it 's  two\n \n lines  <|endoftext|> ! 12 \x1c  é "
    whitespace = [char for char in map(chr, range(0x110000)) if char.isspace()]
    fragments = [
        *whitespace,
        *" " * 20,
        *"ast'1.é日🙂\x00\u180e\u200b",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(20_000)
    ]
    token_counter = load(BYTE_LEVEL).counter()
    for texts in ([text, "", "x" * 500 + " y", *random_texts], [""], [" "], []):
        expected = [
            row[2] for row in reference_token_counts(BYTE_LEVEL, list(enumerate(texts)))
        ]
        assert token_counter(pa.array(["skipped", *texts])[1:]).tolist() == expected


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, as_if_large
):
    def run_with_cache(name, texts):
        counts_df = count_tokens(
            documents(spark, enumerate(texts)), load(name), str(tmp_path)
        )
        cache_hits = [row.was_cached for row in counts_df.orderBy("doc_id").collect()]
        return cache_hits, spark.read.parquet(str(tmp_path)).count()

    assert run_with_cache(BYTE_LEVEL, ["one", "two", "two"]) == (
        [False, False, False],
        2,
    )
    assert run_with_cache(BYTE_LEVEL, ["two", "three", "three"]) == (
        [True, False, False],
        3,
    )
    assert run_with_cache(BYTE_LEVEL, ["three", "one"]) == ([True, True], 3)
    assert run_with_cache(SENTENCEPIECE, ["one"]) == ([False], 4)


def test_uses_cached_counts_and_deduplicates_cache_entries(spark, tmp_path):
    tokenizer = load(BYTE_LEVEL)
    # Cache a fake count to prove that the result comes from the cache, not the tokenizer.
    cache_entry = F.unhex(F.sha2(F.lit("text"), 256)).alias("digest"), F.lit(
        10**10
    ).alias("n_tokens")
    spark.range(2).select(*cache_entry).write.parquet(
        f"{tmp_path}/tokenizer={tokenizer.version()}"
    )
    counts_df = count_tokens(
        documents(spark, [(1, "  text ")]), tokenizer, str(tmp_path), F.trim
    )
    assert row_multiset(counts_df) == row_multiset([(1, 4, 10**10, True)])


def test_empty_input_writes_nothing_to_cache(spark, tmp_path):
    assert (
        count_tokens(documents(spark, []), load(BYTE_LEVEL), str(tmp_path)).collect()
        == []
    )
    assert list(tmp_path.iterdir()) == []


def test_counts_match_reference_on_sample(spark, sample, sample_rows):
    expected = reference_token_counts(
        BYTE_LEVEL, sample_rows("documents", "doc_id", "text")
    )
    assert row_multiset(queries.token_counts(spark, sample)) == row_multiset(
        (*row, row[2] > 512) for row in expected
    )
