"""Byte-level BPE: encode text to token ids in overlapping chunks, and decode ids back to bytes."""

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintmart.llm.batches import (
    BATCH_BYTES,
    rebatch_by_size,
    to_list_array,
    slice_by_size,
)
from mintmart.llm.bpe_merges import BpeEncoder, tokens_by_id
from mintmart.llm.documents import document_key, select_texts

# Matches a contraction, a run of letters, digits or symbols with its leading space, or whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# A private-use character: not a letter, digit or whitespace in any Unicode version.
_PLACEHOLDER_CHAR = "\ue000"

# Bytes of text encoded per batch. Pre-tokens and their subwords need about 50x as much memory.
_ENCODE_BATCH_BYTES = 512 << 10

# By default Spark may send a whole partition of ids to Python as one batch, copied several times.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "8m"


@dataclass(frozen=True)
class Vocabulary:
    """BPE token ranks, which double as token ids, and the pre-tokenization pattern.

    The pattern must not use capturing groups or lookbehind, or look ahead past the next pre-token.
    Characters in `unassigned` are treated as symbols, regardless of the installed Unicode tables.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN
    unassigned: str = ""

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        if regex.compile(self.pattern).groups:
            raise ValueError("the split pattern may not have capturing groups")

    @classmethod
    def load(
        cls, path: str | os.PathLike, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line.

        Pre-tokenization follows the Unicode version of the installed tiktoken, so splits match.
        """
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return cls(ranks, pattern, _find_chars_unknown_to_tiktoken())


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return `doc_id` and `token_ids` for each row, identical to encoding its text unchunked.

    Chunks start every `chunk_chars` characters, overlap the next by `overlap_chars`, and are
    pre-tokenized in separate tasks. A chunk that starts inside a pre-token is misaligned at first,
    but correct from the first boundary it shares with the previous chunk, so the two are joined
    there. The span between two such boundaries is then BPE-encoded. Text that fits in one chunk
    needs no shuffle. Special tokens are treated as ordinary text. Sets the session's Arrow batch
    byte limit unless one is already configured.

    Null or empty text yields no ids, and long text is never truncated. Rank ties merge leftmost
    first. Returns one row per input row, including null ids and duplicate rows; empty input returns
    no rows. Other columns are ignored.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("overlap_chars must be from 1 to chunk_chars")
    conf = docs.sparkSession.conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, _BATCH_SIZE))
    texts = select_texts(docs)
    encoder = BpeEncoder(vocabulary.ranks)
    pretokenizer = _PreTokenizer(vocabulary.pattern, vocabulary.unassigned)
    needs_chunking = F.length("text") > chunk_chars + overlap_chars

    short_docs = texts.filter(~needs_chunking).withColumns(
        {"begin": F.lit(0), "end": F.length("text")}
    )
    chunks = _split_into_chunks(
        texts.filter(needs_chunking), chunk_chars, overlap_chars
    )
    boundaries = _find_span_boundaries(chunks, pretokenizer, chunk_chars, overlap_chars)
    spans = _encode_spans(
        _build_spans(chunks, boundaries, overlap_chars), pretokenizer, encoder
    )
    return _encode_spans(short_docs, pretokenizer, encoder).unionByName(
        _reassemble_documents(spans)
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to raw bytes, which may be invalid UTF-8 for truncated or sampled ids.

    An empty list returns empty bytes. A null list, null id or out-of-vocabulary id returns null.
    """
    lookup = tokens_by_id(vocabulary.ranks)

    @F.arrow_udf("binary")
    def concatenate(id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        decoded = [pa.array([], pa.binary())]
        for row_slice in slice_by_size(lengths, BATCH_BYTES):
            ids = id_lists[row_slice].flatten().fill_null(-1).to_numpy()
            tokens = lookup.take(
                np.where((ids >= 0) & (ids < len(lookup)), ids, len(lookup) - 1)
            )
            decoded.append(
                pc.binary_join(to_list_array(tokens, lengths[row_slice]), b"")
            )
        return pc.if_else(id_lists.is_valid(), pa.concat_arrays(decoded), None)

    return concatenate(token_ids)


def _find_chars_unknown_to_tiktoken() -> str:
    """Return the letters and digits known to `regex` but not to tiktoken's Unicode version."""
    all_chars = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "signs", pat_str=r"[^\p{L}\p{N}]", mergeable_ranks=byte_ranks, special_tokens={}
    )
    return encoding.decode(
        encoding.encode_ordinary(regex.sub(r"[^\p{L}\p{N}]+", "", all_chars))
    )


class _PreTokenizer:
    """Regex pre-tokenizer that masks unassigned characters with a placeholder symbol."""

    def __init__(self, pattern: str, unassigned: str) -> None:
        self._pattern = regex.compile(pattern)
        self._stand_ins = dict.fromkeys(map(ord, unassigned), _PLACEHOLDER_CHAR)
        # Matching one range is much faster than matching the individual characters within it.
        min_char = min(unassigned, default=_PLACEHOLDER_CHAR)
        self._suspect = re.compile(f"[{re.escape(min_char)}-\U0010ffff]+")

    def starts(self, text: str) -> list[int]:
        return [match.start() for match in self._pattern.finditer(self._masked(text))]

    def pieces(self, text: str, begin: int, end: int) -> list[str]:
        """Return the pre-tokens between two boundaries. The pattern may look ahead past `end`."""
        masked = self._masked(text)
        if masked == text:
            pretokens = self._pattern.findall(text, begin, concurrent=False)
        else:
            pretokens = [
                text[slice(*match.span())]
                for match in self._pattern.finditer(masked, begin)
            ]
        del pretokens[len(pretokens) - len(self._pattern.findall(masked, end)) :]
        return pretokens

    def _masked(self, text: str) -> str:
        if text.isascii():
            return text
        return self._suspect.sub(
            lambda match: match[0].translate(self._stand_ins), text
        )


def _split_into_chunks(
    docs: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Split text into chunks partitioned by `document` and `start`; `copies` counts duplicates.

    Each task emits a document's text only once. Duplicates emit empty chunks that are only counted,
    so the text of a heavily duplicated row does not skew the shuffle.
    """
    keyed_docs = docs.select(document_key().alias("document"), "text")

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_keys = set()
        for batch in rebatch_by_size(batches):
            chunks = []
            for row, record in enumerate(batch.to_pylist()):
                key, text = tuple(record["document"].values()), record["text"]
                size = 0 if key in seen_keys else chunk_chars + overlap_chars
                starts = range(0, len(text) - overlap_chars, chunk_chars)
                chunks += [(row, text[start : start + size], start) for start in starts]
                seen_keys.add(key)
            row, text, start = map(pa.array, zip(*chunks))
            document = batch["document"].take(row)
            yield pa.record_batch({"document": document, "text": text, "start": start})

    schema = keyed_docs.withColumn("start", F.lit(0).cast("long")).schema
    repartitioned = keyed_docs.mapInArrow(chunk_batches, schema).repartition(
        "document", "start"
    )
    return repartitioned.groupBy("document", "start").agg(
        F.max("text").alias("text"), F.count("*").alias("copies")
    )


def _find_span_boundaries(
    chunks: DataFrame, pretokenizer: _PreTokenizer, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Assign each chunk to a span (`stretch`) and find the span's `begin` and `end` offsets.

    If a pre-token covers an entire overlap, the two chunks share no boundary. Boundaries in later
    chunks then cannot be verified, so those chunks all join the last span with a verified start.
    """

    @F.arrow_udf("array<long>")
    def find_overlap_boundaries(chunk_texts: pa.Array) -> pa.Array:
        positions = []
        for text in chunk_texts:
            # Drop the last boundary, which may be an artifact of where the chunk ends.
            starts = pretokenizer.starts(text.as_py())[:-1]
            positions.append(
                [pos for pos in starts if not overlap_chars <= pos < chunk_chars]
            )
        return pa.array(positions, pa.list_(pa.int64()))

    start = F.col("start")
    doc_window = Window.partitionBy("document").orderBy("start")
    boundaries = F.transform(find_overlap_boundaries("text"), lambda pos: pos + start)
    shared = F.array_intersect(F.lag("boundaries").over(doc_window), "boundaries")
    is_verified = F.bool_and(F.col("seam").isNotNull()).over(doc_window)
    return (
        chunks.select("document", "start", boundaries.alias("boundaries"))
        .withColumn("seam", F.when(start == 0, 0).otherwise(F.array_min(shared)))
        .withColumn("begin", F.when(is_verified, F.col("seam")))
        .select(
            "document",
            "start",
            "begin",
            F.lead("begin").over(doc_window).alias("end"),
            F.max(F.when(F.col("begin").isNotNull(), start))
            .over(doc_window)
            .alias("stretch"),
        )
    )


def _build_spans(
    chunks: DataFrame, boundaries: DataFrame, overlap_chars: int
) -> DataFrame:
    """Concatenate each span's chunks, with `begin` and `end` relative to the resulting text."""
    chars_to_skip = F.when(F.col("begin").isNull(), overlap_chars).otherwise(0)
    trimmed_chunk = F.struct("start", F.substr("text", chars_to_skip + 1).alias("text"))
    spans = (
        chunks.join(boundaries, ["document", "start"])
        .groupBy("document", "copies", "stretch")
        .agg(
            F.array_join(F.sort_array(F.collect_list(trimmed_chunk))["text"], "").alias(
                "text"
            ),
            (F.max("begin") - F.col("stretch")).alias("begin"),
            (F.max("end") - F.col("stretch")).alias("end"),
        )
    )
    return spans.withColumn("end", F.coalesce("end", F.length("text")))


def _encode_spans(
    spans: DataFrame, pretokenizer: _PreTokenizer, encoder: BpeEncoder
) -> DataFrame:
    """Encode `text` from `begin` to `end`, replacing those three columns with `token_ids`."""
    span_cols = ["text", "begin", "end"]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, limit=_ENCODE_BATCH_BYTES):
            pretokenized = map(
                pretokenizer.pieces, *(batch[name].to_pylist() for name in span_cols)
            )
            rows = [
                pa.array([pretokens], pa.list_(pa.string()))
                for pretokens in pretokenized
            ]
            token_ids = encoder.encode(pa.concat_arrays(rows))
            yield batch.drop_columns(span_cols).append_column("token_ids", token_ids)

    schema = (
        spans.drop(*span_cols)
        .withColumn("token_ids", F.lit(None).cast("array<int>"))
        .schema
    )
    return spans.mapInArrow(encode_batches, schema)


def _reassemble_documents(spans: DataFrame) -> DataFrame:
    """Concatenate each document's token ids in span order and restore duplicate rows."""
    ordered_ids = F.sort_array(F.collect_list(F.struct("stretch", "token_ids")))[
        "token_ids"
    ]
    return (
        spans.groupBy("document", "copies")
        .agg(F.flatten(ordered_ids).alias("token_ids"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select("document.doc_id", "token_ids")
    )
