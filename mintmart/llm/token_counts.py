"""Token counting with a cache keyed by text digest, so no text is tokenized twice."""

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mintmart.llm.batches import rebatch_by_size, offsets, flatten_utf8_bytes
from mintmart.llm.documents import deduplicate_by_key, select_texts
from mintmart.operators.lookup import Dimension
from mintmart.session import create_literal_df, materialized
from mintmart.sources.state import Folder

_CACHE_SCHEMA = "digest binary, n_tokens long"

# True for bytes that never end a UTF-8 whitespace character. The highest whitespace is U+3000.
_IS_NON_SPACE_END_BYTE = ~np.isin(
    np.arange(256),
    [char.encode()[-1] for char in map(chr, range(0x3001)) if char.isspace()],
)

# Limits for each task's LRU cache of per-word token counts: entries, and characters per word.
_REMEMBERED_WORDS, _REMEMBERED_CHARS = 1 << 18, 32


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a `tokenizers` `.json` file or a `sentencepiece` `.model` file."""

    content: bytes
    is_sentencepiece: bool

    @classmethod
    def load(cls, path: str | os.PathLike) -> "TokenizerFile":
        """Read the tokenizer file, which only needs to exist on the driver."""
        file = Path(path)
        if file.suffix not in (".json", ".model"):
            raise ValueError(f"{file.name} is neither a .json nor a .model tokenizer")
        return cls(file.read_bytes(), file.suffix == ".model")

    def version(self) -> str:
        """Hash the file and library version, the only inputs besides text that affect counts."""
        library = sentencepiece if self.is_sentencepiece else tokenizers
        library_version = f"{library.__name__} {library.__version__}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    def counter(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a per-text token counter with no added special tokens, truncation or padding."""
        if self.is_sentencepiece:
            model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return _text_by_text(lambda text: len(model.encode(text)))

        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        make_counter = (
            _word_by_word
            if _is_plain_byte_level(json.loads(self.content))
            else _text_by_text
        )
        return make_counter(
            lambda text: len(tokenizer.encode(text, add_special_tokens=False))
        )


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str,
    normalize: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `was_cached` per row, caching in `cache_dir`.

    The cache is keyed by tokenizer version and the SHA-256 of the normalized text. Cache misses
    are tokenized once each and appended. Each missing text is read from the row with the lowest
    id, so heavily duplicated texts do not become hot keys. Counts refer to the normalized text:
    valid UTF-8, passed through `normalize`.

    Null and empty texts have zero bytes and tokens. Long texts are not truncated. There is one
    output row per input row, including null ids and duplicates; empty input returns no rows and
    appends nothing. Cache entries appended by multiple runs are deduplicated on read. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    version = tokenizer.version()
    hashed_docs = select_texts(docs).withColumn(
        "text", F.coalesce(normalize(F.col("text")), F.lit(""))
    )
    hashed_docs = hashed_docs.withColumn("digest", F.unhex(F.sha2("text", 256)))
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    doc_digests = materialized(
        hashed_docs.select("doc_id", "digest", n_bytes), "digests"
    )

    row_counts = doc_digests.groupBy("digest", "doc_id").agg(
        F.count("*").alias("copies")
    )
    first_doc = F.min(F.struct("doc_id", "copies")).alias("first")
    distinct_digests = (
        row_counts.groupBy("digest").agg(first_doc).select("digest", "first.*")
    )
    cache_lookups = distinct_digests.join(
        read_cached_counts(spark, cache_dir, version), "digest", "left"
    )
    cache_lookups = materialized(cache_lookups, "lookups")
    is_hit = F.col("n_tokens").isNotNull()
    counts = cache_lookups.filter(is_hit).select(
        "digest", "n_tokens", is_hit.alias("was_cached")
    )

    key = F.struct("digest", "doc_id").alias("key")
    misses = cache_lookups.filter(~is_hit).select(key, "copies")
    if not misses.isEmpty():
        uncached_texts = deduplicate_by_key(
            hashed_docs.select(key, "text"), materialized(misses, "misses"), "key"
        )
        new_counts = materialized(
            _count_uncached_tokens(
                uncached_texts.select("key.digest", "text"), tokenizer
            ),
            "counts",
        )
        new_counts.write.mode("append").parquet(f"{cache_dir}/tokenizer={version}")
        counts = counts.unionByName(new_counts.withColumn("was_cached", F.lit(False)))

    doc_token_counts = Dimension(counts, ["digest"]).enrich(doc_digests, stored=True)
    return doc_token_counts.select("doc_id", "n_bytes", "n_tokens", "was_cached")


def read_cached_counts(spark: SparkSession, cache_dir: str, version: str) -> DataFrame:
    """Read the cached `n_tokens` per `digest` from `cache_dir` for one tokenizer version."""
    if not Folder(spark, cache_dir).has(f"tokenizer={version}"):
        return create_literal_df(spark, [], _CACHE_SCHEMA)
    entries = spark.read.schema(_CACHE_SCHEMA).parquet(
        f"{cache_dir}/tokenizer={version}"
    )
    return entries.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def _count_uncached_tokens(
    uncached_texts: DataFrame, tokenizer: TokenizerFile
) -> DataFrame:
    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in rebatch_by_size(batches):
            counter = counter or tokenizer.counter()
            n_tokens = counter(batch["text"])
            yield pa.record_batch({"digest": batch["digest"], "n_tokens": n_tokens})

    return uncached_texts.mapInArrow(count_batch_tokens, _CACHE_SCHEMA)


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether tokenization around spaces depends only on the byte-level split regex."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config["added_tokens"]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not any(
            token["rstrip"] or " " in token["content"] for token in added_tokens
        )
    )


def _text_by_text(count: Callable[[str], int]) -> Callable[[pa.Array], np.ndarray]:
    return lambda batch: np.fromiter(map(count, batch.to_pylist()), np.int64)


def _word_by_word(count: Callable[[str], int]) -> Callable[[pa.Array], np.ndarray]:
    """Build a counter that sums per-word token counts, so repeated words are encoded once.

    The byte-level split regex always starts a new pre-token at a space after a non-whitespace
    character, and BPE merges never cross pre-tokens. Splitting only there keeps the sums exact.
    """
    cached_count = lru_cache(_REMEMBERED_WORDS)(count)
    count_word_tokens = _text_by_text(
        lambda word: (
            cached_count(word) if len(word) <= _REMEMBERED_CHARS else count(word)
        )
    )

    def count_text_tokens(batch: pa.Array) -> np.ndarray:
        data, lengths = flatten_utf8_bytes(batch)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == ord(" ")) & _IS_NON_SPACE_END_BYTE[data[:-1]]
        is_boundary[offsets(lengths)] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        cumulative_counts = offsets(
            count_word_tokens(words.dictionary)[words.indices.to_numpy()]
        )
        return np.diff(
            cumulative_counts[np.searchsorted(word_offsets, offsets(lengths))]
        )

    return count_text_tokens
