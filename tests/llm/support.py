"""Small synthetic test corpora and pure-Python reference implementations."""

import random
from collections import Counter
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintmart.session import create_literal_df

# Names of the operators' intermediate and output columns, plus one that needs quoting.
CLASHING_NAMES = (
    "document Document_ features score quality node root row segment start end size count word "
    "term digest key ticket copy places group blocks labels mark token_ids n_tokens license a.b"
).split()

# Nulls in each column, empty and whitespace-only text, and a duplicate row, ID and text.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (None, "A text without any id at all."),
    (None, None),
    (9004, "This row is there twice, word for word."),
    (9004, "This row is there twice, word for word."),
    (9005, "One of two texts under the same id."),
    (9005, "ÀÉÎ Straße İstanbul 日本語 🙂 no break \x00 nul"),
    (-7, "This row is there twice, word for word."),
    (9006, "x"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns to test for name collisions."""
    return with_clashing_columns(
        create_literal_df(spark, rows, "doc_id long, text string")
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES))


def generate_text(num_words: int, seed: int, vocab_size: int = 400) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "su", "tor", "val", "é", "ri", "dan"]
    vocab = [
        "".join(syllables[int(digit)] for digit in str(n)) for n in range(vocab_size)
    ]
    sampled_words = rng.choices(
        vocab, [1 / (rank + 3) for rank in range(vocab_size)], k=num_words
    )
    sentences = [
        " ".join(sampled_words[start : start + 11]).capitalize()
        for start in range(0, num_words, 11)
    ]
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def row_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset for order-independent comparison, converting lists to tuples."""

    def to_hashable(value: object) -> Hashable:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def reference_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node in `range(num_nodes)`."""
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components


def min_non_null(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
