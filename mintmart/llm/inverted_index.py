"""A positional inverted index over a corpus, with exact phrase and proximity search.

The corpus is indexed in segments of a few megabytes. Each term has one posting list per segment,
which avoids oversized rows and hot keys for even the most frequent words, and keeps all posting
lists needed for a match in the same segment.
"""

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mintmart.llm.batches import (
    rebatch_by_size,
    to_list_array,
    offsets,
    owners,
    places,
    slice_by_size,
    split_words,
)
from mintmart.llm.documents import document_key, select_texts
from mintmart.operators.sieve import BloomFilter, probe_bloom_filter
from mintmart.session import materialized

# A word is a sequence of ASCII letters, digits and any non-ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# `gaps` holds a term's delta-encoded word positions, counted from the start of the segment.
# The empty term never occurs in text, so its row stores the segment's `documents` directory.
_DIRECTORY_TERM = ""
_INDEX_SCHEMA = (
    "segment long, term string, frequency long, gaps array<int>, "
    "documents array<struct<document: struct<doc_id: long, text_hash: long>, n_words: long>>"
)
_MATCH_COLUMNS = ("segment", "row", "doc_id", "phrase_id", "start", "end")
_GROUP_KEY = ["segment", "block"]

# Approximate number of phrases and of candidate positions that a task processes at a time.
_BLOCK_PHRASES, _CANDIDATES = 200_000, 500_000

# Leading terms hashed into a phrase's rotate-XOR signature, and the bits rotated per term.
_SIGNED_TERMS, _TURN = 16, 7

# Word positions per chunk, sized so that their signatures fit in the CPU cache.
_STRIDE = 1 << 14

# The signature Bloom filter is probed at every word position, so it is large: up to 32 MiB.
_SIEVE_BITS, _SIEVE_WORDS = 256, 1 << 22

# Broadcast threshold for the distinct query terms. Larger sets use a shuffle join.
_BROADCAST_BYTES, _BYTES_PER_TERM = 32 << 20, 48


def tokenize_terms(text: Column) -> Column:
    """Tokenize text into index terms, lowercasing only A-Z."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(_WORD), 0)


class PositionalIndex:
    """The index stored at `path`. It is built once and can be searched any number of times."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._postings = spark.read.schema(_INDEX_SCHEMA).parquet(path)

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = 8 << 20
    ) -> "PositionalIndex":
        """Index every word of `docs` into the new directory `path`, without a shuffle.

        Each row is a separate document, including null ids and duplicates. Null or empty text has
        no words, and text larger than `segment_bytes` enlarges its segment rather than being split.
        Empty input produces an empty index. Other columns are ignored.
        """

        def index_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_segment = TaskContext.get().partitionId() << 32
            for segment, batch in enumerate(
                rebatch_by_size(batches, limit=segment_bytes), first_segment
            ):
                yield _build_segment_index(batch, segment)

        texts_df = select_texts(docs).select(document_key().alias("document"), "text")
        texts_df.mapInArrow(index_segments, _INDEX_SCHEMA).write.parquet(
            path, compression="zstd"
        )
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return the `segment`, `row`, `document` key and `n_words` of each indexed document."""
        directories_df = self._postings.filter(F.col("term") == _DIRECTORY_TERM)
        entries_df = directories_df.select(
            "segment", F.posexplode("documents").alias("row", "entry")
        )
        return entries_df.select("segment", F.col("row").cast("long"), "entry.*")

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of each `phrase_id`'s `terms`, in order and within one document.

        `slop` is the total number of intervening words allowed; 0 finds exact phrases. Only the
        shortest match is returned for each position of the first term. Phrases with no terms, or
        with a null or empty term, never match. Returns `segment`, `row`, `doc_id`, `phrase_id`,
        and the zero-based word positions `start` (inclusive) and `end` (exclusive).

        Exact phrases are routed only to segments that contain their signature, so the cost scales
        with index size plus phrase count plus match count. With `slop`, a phrase is routed to
        every segment that contains its rarest term.
        """
        has_terms = (F.size("terms") > 0) & F.forall(
            "terms", lambda term: F.length(term) > 0
        )
        phrases = phrases.select(F.col("phrase_id").cast("long"), "terms").filter(
            has_terms
        )
        probes_df, postings_df = (
            self._by_rarest_term(phrases) if slop else self._by_signature(phrases)
        )

        def match_group(group_phrases: pa.Table, group_postings: pa.Table) -> pa.Table:
            return _matches(group_phrases, group_postings, slop)

        queries_df = probes_df.select(
            *(F.col(key).alias(key) for key in _GROUP_KEY), "phrase_id", "terms"
        )
        cogrouped = queries_df.groupBy(_GROUP_KEY).cogroup(
            postings_df.groupBy(_GROUP_KEY)
        )
        return cogrouped.applyInArrow(
            match_group, ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
        )

    def _by_signature(self, phrases: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return phrase-segment pairs joined on signature, and the query terms' posting lists.

        Most words occur in most segments, so filtering on a single term would prune few of them. A
        signature match is almost always a true match, so all phrases share a single block.
        """
        signatures_df = phrases.select(
            "*", F.lit(0).alias("block"), _phrase_signature().alias("signature")
        )
        signatures_df = materialized(signatures_df, "phrases")
        lengths = signatures_df.agg(
            F.collect_set(F.size(F.slice("terms", 1, _SIGNED_TERMS)))
        ).first()[0]
        bloom_filter = BloomFilter(
            signatures_df, F.col("signature"), _SIEVE_BITS, _SIEVE_WORDS
        )
        bloom_words_bc = phrases.sparkSession.sparkContext.broadcast(
            bloom_filter.words()
        )

        def filter_signatures(group_postings: pa.Table) -> pa.Table:
            return _compute_segment_signatures(
                group_postings, lengths, bloom_words_bc.value
            )

        # Bloom filtering and posting list intersection reuse the same shuffle.
        postings_df = self._postings_for(signatures_df).withColumn(
            "hash", F.xxhash64("term")
        )
        postings_df = postings_df.repartition(*_GROUP_KEY)
        candidates_df = postings_df.groupBy(_GROUP_KEY).applyInArrow(
            filter_signatures, "segment long, signature long"
        )
        return candidates_df.join(signatures_df.hint("merge"), "signature"), postings_df

    def _by_rarest_term(self, phrases: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return phrase-segment pairs joined on the rarest term, and each block's posting lists."""
        n_blocks = max(1, math.ceil(phrases.count() / _BLOCK_PHRASES))
        phrases = phrases.withColumn(
            "block", F.pmod(F.xxhash64("terms"), F.lit(n_blocks))
        )
        phrase_terms_df = phrases.withColumn("term", F.explode("terms"))
        postings_df = self._postings_for(phrases)

        frequencies_df = postings_df.groupBy("block", "term").agg(
            F.sum("frequency").alias("frequency")
        )
        rarest_terms_df = (
            phrase_terms_df.join(
                materialized(frequencies_df, "frequencies"), ["block", "term"], "left"
            )
            .groupBy("block", "phrase_id", "terms")
            .agg(F.min(F.struct("frequency", "term"))["term"].alias("term"))
        )
        probes_df = postings_df.select("block", "term", "segment").join(
            materialized(rarest_terms_df, "anchors"), ["block", "term"]
        )
        return probes_df, postings_df

    def _postings_for(self, phrases: DataFrame) -> DataFrame:
        """Return the posting lists and segment directories needed by each `block` of phrases."""
        terms = F.explode(F.array_append("terms", _DIRECTORY_TERM)).alias("term")
        terms_df = materialized(phrases.select("block", terms).distinct(), "terms")
        estimated_bytes = (
            terms_df.agg(F.sum(F.octet_length("term") + _BYTES_PER_TERM)).first()[0]
            or 0
        )
        can_broadcast = estimated_bytes <= _BROADCAST_BYTES
        return self._postings.join(
            F.broadcast(terms_df) if can_broadcast else terms_df, "term"
        )


def _build_segment_index(batch: pa.RecordBatch, segment: int) -> pa.RecordBatch:
    """Build a segment's index rows: its document directory, then one posting list per term."""
    words, n_words = split_words(batch["text"], _SEPARATORS)
    encoded = words.dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    frequencies = np.bincount(term_ids + 1, minlength=1)
    positions = np.sort(term_ids << 32 | np.arange(len(words))).astype(np.int32)
    gaps = np.diff(positions, prepend=np.int32(0))
    list_starts = offsets(frequencies)[1:-1]
    gaps[list_starts] = positions[list_starts]

    entries = pa.StructArray.from_arrays(
        [batch["document"], n_words], ["document", "n_words"]
    )
    return pa.record_batch(
        {
            "segment": np.full(len(frequencies), segment),
            "term": pa.concat_arrays([pa.array([_DIRECTORY_TERM]), encoded.dictionary]),
            "frequency": frequencies,
            "gaps": to_list_array(gaps, frequencies),
            "documents": to_list_array(
                entries, np.where(frequencies == 0, len(entries), 0)
            ),
        }
    )


class _PostingLists:
    """Posting lists from one segment, as a sorted array of packed (term id, position) keys."""

    def __init__(self, rows: pa.Table) -> None:
        self.frequencies = rows["frequency"].to_numpy()
        self._firsts = offsets(self.frequencies)
        term_ids = owners(self.frequencies)
        cumulative_gaps = offsets(pc.list_flatten(rows["gaps"]).to_numpy())
        positions = cumulative_gaps[1:] - cumulative_gaps[self._firsts[term_ids]]
        self._keys = np.append(term_ids << 32 | positions, len(rows) << 32)

    def positions(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of `term_ids`."""
        lengths = self.frequencies[term_ids]
        return (
            self._keys[np.repeat(self._firsts[term_ids], lengths) + places(lengths)]
            & 0xFFFFFFFF
        )

    def wait(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each position's distance to its term's next occurrence; over 2**31 if none."""
        keys = term_ids << 32 | positions
        return self._keys[np.searchsorted(self._keys, keys)] - keys


def _phrase_signature() -> Column:
    """Compute the hash signature of the phrase in the `terms` column."""

    def combine_hash(acc: Column, term: Column) -> Column:
        rotated = F.shiftleft(acc, _TURN).bitwiseOR(
            F.shiftrightunsigned(acc, 64 - _TURN)
        )
        return rotated.bitwiseXOR(F.xxhash64(term))

    return F.aggregate(
        F.slice("terms", 1, _SIGNED_TERMS), F.lit(0).cast("long"), combine_hash
    )


def _compute_segment_signatures(
    postings: pa.Table, lengths: list[int], bloom_words: np.ndarray
) -> pa.Table:
    """Return a segment's n-gram signatures that pass the Bloom filter, for each n in `lengths`."""
    posting_lists = _PostingLists(postings)
    positions = posting_lists.positions(np.arange(len(postings)))
    hashes = np.zeros(positions.max(initial=-1) + 1, np.uint64)
    term_hashes = postings["hash"].to_numpy().view(np.uint64)
    hashes[positions] = np.repeat(term_hashes, posting_lists.frequencies)

    candidates = [hashes[:0]]
    max_length = max(lengths, default=0)
    for start in range(0, len(hashes), _STRIDE):
        ngram_hashes = np.zeros(_STRIDE, np.uint64)
        for offset in range(max_length):
            next_hashes = hashes[start + offset :][:_STRIDE]
            ngram_hashes = (ngram_hashes << _TURN | ngram_hashes >> 64 - _TURN)[
                : len(next_hashes)
            ] ^ next_hashes
            if offset + 1 in lengths:
                candidates.append(probe_bloom_filter(ngram_hashes, bloom_words))
    signatures = np.unique(np.concatenate(candidates)).view(np.int64)
    segment = np.full(len(signatures), postings["segment"][0].as_py())
    return pa.table({"segment": segment, "signature": signatures})


def _matches(phrases: pa.Table, postings: pa.Table, slop: int) -> pa.Table:
    """Find the matches of `phrases` in one segment, given their terms' posting lists."""
    if not len(phrases):
        return pa.table({name: pa.array([], pa.int64()) for name in _MATCH_COLUMNS})
    posting_lists = _PostingLists(postings)
    flat_term_ids = pc.index_in(
        pc.list_flatten(phrases["terms"]), postings["term"].combine_chunks()
    )
    flat_term_ids = flat_term_ids.fill_null(-1).to_numpy().astype(np.int64)
    lengths = pc.list_value_length(phrases["terms"]).to_numpy()

    matches = [np.empty((3, 0), np.int64)]
    for length in np.unique(lengths):
        phrase_rows = np.flatnonzero(lengths == length)
        term_ids = flat_term_ids[
            offsets(lengths)[phrase_rows, None] + np.arange(length)
        ]
        has_all_terms = (term_ids >= 0).all(axis=1)
        phrase_rows = phrase_rows[has_all_terms]
        term_ids = term_ids[has_all_terms]
        candidate_counts = posting_lists.frequencies[term_ids].min(axis=1) * (slop + 1)
        for chunk in slice_by_size(candidate_counts, _CANDIDATES):
            phrase_idx, start, end = _intersect_postings(
                posting_lists, term_ids[chunk], slop
            )
            matches.append(np.stack([phrase_rows[chunk][phrase_idx], start, end]))
    phrase_idx, start, end = np.concatenate(matches, axis=1)

    directory = pc.list_flatten(postings["documents"]).combine_chunks()
    doc_offsets = offsets(directory.field("n_words").to_numpy())
    row = np.searchsorted(doc_offsets, start, side="right") - 1
    columns = (
        np.full(len(row), postings["segment"][0].as_py()),
        row,
        directory.field("document").field("doc_id").take(row),
        phrases["phrase_id"].take(phrase_idx),
        start - doc_offsets[row],
        end - doc_offsets[row],
    )
    return pa.table(dict(zip(_MATCH_COLUMNS, columns))).filter(
        end <= doc_offsets[row + 1]
    )


def _intersect_postings(
    postings: _PostingLists, term_ids: np.ndarray, slop: int
) -> tuple[np.ndarray, ...]:
    """Return the phrase index, start and end of each match, given one phrase per `term_ids` row.

    Candidate starts are the rarest term's positions minus its offset in the phrase. The other terms
    filter them in ascending frequency order, so long lists are only probed for the few remaining.
    """
    frequency_order = np.argsort(postings.frequencies[term_ids], axis=1, kind="stable")
    rarest_terms = term_ids[np.arange(len(term_ids)), frequency_order[:, 0]]
    phrase_idx = owners(postings.frequencies[rarest_terms])
    starts = (postings.positions(rarest_terms) - frequency_order[phrase_idx, 0])[
        :, None
    ] - np.arange(slop + 1)
    phrase_idx, start = np.divmod(
        np.unique((phrase_idx[:, None] << 32 | starts)[starts >= 0]), 1 << 32
    )

    for offset in frequency_order.T[1:]:
        within_slop = (
            postings.wait(
                term_ids[phrase_idx, offset[phrase_idx]], start + offset[phrase_idx]
            )
            <= slop
        )
        phrase_idx = phrase_idx[within_slop]
        start = start[within_slop]

    # Terms that are each within `slop` of their expected position may still be out of order.
    end = start
    for offset, term in enumerate(term_ids.T):
        end = end + postings.wait(term[phrase_idx], end) + 1
        is_match = end - start <= offset + 1 + (slop if offset else 0)
        phrase_idx = phrase_idx[is_match]
        start = start[is_match]
        end = end[is_match]
    return phrase_idx, start, end
