"""From raw documents to token ids: filter by quality, deduplicate, decontaminate, encode.

Each stage takes the session, the output of the previous stage, and the input table directory.
The first three only filter rows and preserve the input schema. All stages process texts of any
length without truncation, and return an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from mintmart.llm import quality, queries
from mintmart.llm.decontamination import drop_contaminated
from mintmart.llm.documents import read_corpus_table
from mintmart.llm.simhash import drop_near_duplicates
from mintmart.session import build_session, materialized


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on `documents` and `labels`.

    Null and empty texts are dropped. Only the text is scored, so ids may be null and duplicate rows
    get the same result. If the labels lack good or bad examples, all non-empty texts are kept.
    """
    features_df = quality.measure(read_corpus_table(spark, sf_dir, "documents"))
    return quality.drop_low_quality(
        docs, queries.train_quality_model(features_df, sf_dir)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id from each group of SimHash near duplicates.

    Null and empty texts form one group, null ids sort last, and identical rows are deduplicated.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with the `benchmark` table.

    Null and empty texts are kept. Ids may be null, and duplicate rows get the same result.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, queries.BENCHMARK_WINDOW_WORDS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id` and `token_ids`, with digests of the tokens and decoded text.

    Null and empty texts produce no tokens. Rows with null ids and duplicate rows are preserved.
    """
    return queries.encode_with_digests(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` table, materializing each result in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line, or under spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "inputs", help="a folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
