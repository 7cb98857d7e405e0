"""Tests that chunked BPE produces the same token ids as tiktoken on the full text."""

import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings, strategies

from mintmart.llm import bpe, queries
from mintmart.llm.bpe_merges import BpeEncoder, merge
from mintmart.session import create_literal_df
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    row_multiset,
    documents,
    generate_text,
)

PIECES = strategies.text(min_size=1) | strategies.text(
    "ab .=", min_size=1, max_size=200
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(queries.tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def unsplit(vocabulary):
    return reference_encoder(bpe.Vocabulary(vocabulary.ranks, r"(?s).+"))


@pytest.fixture(scope="module")
def merger(vocabulary):
    return BpeEncoder(vocabulary.ranks)


def reference_encoder(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


def make_chunk_boundary_texts(count):
    """Generate (doc_id, text) rows in which most offsets are unsafe chunk boundaries."""
    pieces = [
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "'",
        "'ll",
        "'s",
        "'re",
        "l",
        "e",
        "word",
        "7",
        "1234",
    ]
    pieces += [
        "!",
        "é",
        "日本",
        "🙂",
        " ",
        "\x1c",
        "<|endoftext|>",
        "a" * 30,
        " " * 25,
        "9" * 40,
    ]
    weights = [1 if len(piece) > 20 else 12 for piece in pieces]
    rng = random.Random(1)
    return [(n, "".join(rng.choices(pieces, weights, k=n % 70))) for n in range(count)]


@settings(deadline=None)
@given(piece=PIECES)
def test_merge_matches_tiktoken(vocabulary, unsplit, piece):
    assert merge(piece.encode(), vocabulary.ranks) == unsplit(piece)


@settings(deadline=None)
@given(rows=strategies.lists(strategies.lists(PIECES)))
@example(rows=[[char * size for size in range(1, 140)] for char in "-a0é "])
def test_batch_encoding_matches_tiktoken(merger, unsplit, rows):
    encoded = merger.encode(pa.array(rows, pa.list_(pa.string()))).to_pylist()
    assert encoded == [
        [token for piece in row for token in unsplit(piece)] for row in rows
    ]


def test_in_vocabulary_piece_is_encoded_without_intermediate_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}
    encoded = BpeEncoder(ranks).encode(pa.array([["abc", "abcd"]]))
    assert encoded.to_pylist() == [[256, *b"abcd"]]


@pytest.mark.parametrize("chunk_chars, overlap_chars", [(3, 3), (16, 9), (40, 32)])
def test_chunk_boundaries_do_not_affect_token_ids(
    spark, vocabulary, chunk_chars, overlap_chars
):
    rows = make_chunk_boundary_texts(500) + EDGE_CASE_DOCUMENTS
    encode = reference_encoder(vocabulary)
    encoded_df = bpe.encode(
        documents(spark, rows), vocabulary, chunk_chars, overlap_chars
    )
    assert row_multiset(encoded_df) == row_multiset(
        (doc_id, encode(text or "")) for doc_id, text in rows
    )


@pytest.mark.parametrize("chunk_chars", [50, 32_768])
def test_pretokenization_matches_tiktoken_across_unicode_versions(
    spark, vocabulary, chunk_chars
):
    # A contraction is its own pre-token after a letter or digit; a symbol absorbs its apostrophe.
    code_points = [*range(0x500, 0xD800, 7), *range(0x10000, 0x40000, 23)]
    rows = [
        (n, "".join(f"{chr(code_point)}'s " for code_point in code_points[n::40]))
        for n in range(40)
    ]
    encoded_df = bpe.encode(documents(spark, rows), vocabulary, chunk_chars, 20)
    encode = reference_encoder(vocabulary)
    assert row_multiset(encoded_df) == row_multiset(
        (doc_id, encode(text)) for doc_id, text in rows
    )


def test_consistently_misaligned_chunks_are_encoded_correctly(spark, vocabulary):
    three_digit_vocab = bpe.Vocabulary(vocabulary.ranks, r"\p{N}{1,3}|\P{N}+")
    text = "x" + "1234567890" * 20
    (row,) = bpe.encode(
        documents(spark, [(1, text)]), three_digit_vocab, 12, 9
    ).collect()
    assert row.token_ids == reference_encoder(three_digit_vocab)(text)


def test_very_long_texts_round_trip(spark, vocabulary):
    texts_by_id = dict(
        enumerate(
            [
                generate_text(150_000, 1),
                generate_text(9000, 2) + "z" * 40_000 + generate_text(9000, 3),
            ]
        )
    )
    encoded_df = bpe.encode(documents(spark, texts_by_id.items()), vocabulary)
    for row in encoded_df.withColumn(
        "decoded", bpe.decode("token_ids", vocabulary)
    ).collect():
        assert row.token_ids == reference_encoder(vocabulary)(texts_by_id[row.doc_id])
        assert row.decoded == texts_by_id[row.doc_id].encode()


def test_duplicate_long_rows_are_each_fully_encoded(spark, vocabulary):
    rows = [(None, generate_text(400, 1))] * 60 + [
        (None, generate_text(400, 2)),
        (1, generate_text(400, 1)),
    ]
    encoded_df = bpe.encode(documents(spark, rows).coalesce(2), vocabulary, 500, 50)
    encode = reference_encoder(vocabulary)
    assert row_multiset(encoded_df) == row_multiset(
        (doc_id, encode(text)) for doc_id, text in rows
    )


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    id_lists = [[lead_byte_id], [], None, [lead_byte_id, None], [-1], [10**6]]
    ids_df = create_literal_df(spark, [(ids,) for ids in id_lists], "ids array<int>")
    decoded = [row[0] for row in ids_df.select(bpe.decode("ids", vocabulary)).collect()]
    assert decoded == [b"\xc3", b"", None, None, None, None]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        bpe.Vocabulary({b"a": 0})


def test_sample_digests_match_tiktoken(spark, sample, sample_rows, vocabulary):
    def build_expected_row(doc_id, text, encode=reference_encoder(vocabulary)):
        ids = encode(text)
        hash_inputs = " ".join(map(str, ids)), text
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    rows = sample_rows("documents", "doc_id", "text")
    assert row_multiset(queries.bpe_round_trip(spark, sample)) == row_multiset(
        build_expected_row(*row) for row in rows
    )
