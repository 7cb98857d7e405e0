"""Run the corpus operators with production settings against a directory of input tables."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintmart.llm import bpe, embedding_dedup, language_model, quality, simhash
from mintmart.llm.decontamination import find_contamination
from mintmart.llm.documents import in_fold, read_corpus_table
from mintmart.llm.html_extraction import extract_main_text
from mintmart.llm.inverted_index import PositionalIndex
from mintmart.llm.licenses import scan_licenses
from mintmart.llm.sharding import shuffle_into_shards
from mintmart.llm.token_counts import TokenizerFile, count_tokens
from mintmart.session import new_scratch_path

BENCHMARK_WINDOW_WORDS = 10
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
MIN_COSINE = 0.93
TOKEN_LIMIT = 512
SHARDS = 16

# The holdout set excluded from each model's training data, as (fold, number of folds).
QUALITY_HOLDOUT = (2, 4)
LANGUAGE_MODEL_HOLDOUT = (2, 7)


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to `filename` in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files"
        )
    return Path(directory, filename)


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's `token_ids`, token count, and SHA-256 of the ids and the decoded text."""
    vocabulary = bpe.Vocabulary.load(
        tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    token_ids = F.col("token_ids")
    return bpe.encode(docs, vocabulary).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(token_ids.cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode(token_ids, vocabulary), 256).alias("decoded_sha256"),
        token_ids,
    )


def train_quality_model(features_df: DataFrame, sf_dir: str) -> quality.QualityModel:
    """Train the quality classifier on `features_df`, excluding the holdout labels."""
    labels = read_corpus_table(features_df.sparkSession, sf_dir, "labels")
    return quality.train(features_df, labels.filter(~in_fold(*QUALITY_HOLDOUT)))


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests to verify a lossless round trip."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return encode_with_digests(docs, tokenizer_dir).drop("token_ids")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matched items."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    index = PositionalIndex.build(docs, new_scratch_path(spark, "index"))
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return find_contamination(index, benchmark, BENCHMARK_WINDOW_WORDS).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's best license match, its Dice coefficient and all detected licenses."""
    return scan_licenses(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "license",
        "dice",
        F.size("licenses").cast("long").alias("n_licenses"),
        F.array_join(F.col("licenses.license"), ",").alias("licenses"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    features_df = quality.measure(read_corpus_table(spark, sf_dir, "documents"))
    score = train_quality_model(features_df, sf_dir).score(F.col("features"))
    return features_df.withColumn("score", score).select(
        "doc_id",
        in_fold(*QUALITY_HOLDOUT).alias("held_out"),
        "score",
        (F.col("score") >= quality.MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return simhash.near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE).select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, starting from a new, empty cache."""
    tokenizer = TokenizerFile.load(tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    docs = read_corpus_table(spark, sf_dir, "documents")
    return count_tokens(docs, tokenizer, new_scratch_path(spark, "token-cache")).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot by uniform shuffle, balancing shards by row count."""
    docs = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return shuffle_into_shards(docs, SHARDS).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label and the representative to keep."""
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    return embedding_dedup.find_near_duplicates(embeddings, MIN_COSINE)


def extract_page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_corpus_table(spark, sf_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on non-holdout documents."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    is_held_out = in_fold(*LANGUAGE_MODEL_HOLDOUT)
    model = language_model.train(docs.filter(~is_held_out))
    return language_model.score(
        docs.filter(is_held_out), model, with_training=True
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
