"""Extract the main text of web pages using a minimum cut between content and boilerplate.

A linear classifier scores each block of a page with the log-odds of being content, which become its
source or sink capacity. Adjacent blocks and DOM siblings are connected by edges whose capacity is
the penalty for labelling them differently. The minimum cut is the lowest-cost labelling of the
whole page: a short line between two paragraphs is kept, while a sentence in a list of links is
dropped.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from mintmart.functions.computed import with_column_once
from mintmart.llm.batches import rebatch_by_size
from mintmart.llm.documents import sanitize_text
from mintmart.llm.html_blocks import BLOCK_SCHEMA, PROSE_TAGS, extract_blocks
from mintmart.llm.min_cut import min_cut_source_mask

_BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Boilerplate notice pattern. A match lowers the score of a block outside the marked main content.
_NOTICE = r"(?i)©|\b(cookies?|all rights reserved|subscribe|sign (in|up)|privacy policy|advert\w*)\b"

# A content mark is only used if its blocks hold more than this fraction of the page's plain text.
_MIN_MARKED_SHARE = 0.1

# Capacities are log-odds scaled by this factor and rounded to integers, so flows sum exactly.
_RESOLUTION = 100


@dataclass(frozen=True)
class BlockWeights:
    """Block classifier coefficients, in log-odds of content per unit of each feature."""

    bias: float = -4.0
    length: float = 1.0
    ends_sentence: float = 0.5
    is_prose: float = 1.0
    is_title: float = 2.0
    in_main_part: float = 5.5
    beside_marked_part: float = -3.0
    is_notice: float = -3.0
    link_share: float = -5.0
    is_furniture: float = -25.0


def extract_main_text(
    pages: DataFrame,
    weights: BlockWeights = BlockWeights(),
    adjacency: float = 1.5,
    kinship: float = 0.5,
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` of each row's `html`, one block per line.

    The penalty for labelling adjacent blocks differently is `adjacency` / (1 + their DOM distance);
    consecutive siblings incur an additional `kinship` penalty. Character references are decoded,
    whitespace is collapsed to a single space, and `<br>` ends a block. No shuffle is required.

    Null, empty and boilerplate-only pages yield an empty string. Long and malformed pages are
    parsed in full. Ties are labelled as boilerplate. Returns one row per input row, including null
    ids and duplicates; empty input yields no rows. Other columns are ignored.
    """
    if min(adjacency, kinship) < 0:
        raise ValueError("adjacency and kinship may not be negative")
    segmented_df = _segment_pages(pages, "page_id", F.col("url").cast("string"))

    def encode_node(block: Column) -> Column:
        features = _build_block_features(block, F.col("mark"))
        log_odds = sum(
            features[name].cast("double") * w for name, w in asdict(weights).items()
        )
        capacities = log_odds, adjacency / (1 + block["distance"]), F.lit(kinship)
        int_capacities = [
            F.rint(capacity * _RESOLUTION).cast("int") for capacity in capacities
        ]
        return F.array(*int_capacities, block["sibling"])

    labels = F.arrow_udf(_label_blocks_by_min_cut, "array<boolean>")(
        F.flatten(F.transform("blocks", encode_node))
    )
    content = F.filter(F.col("blocks.text"), lambda _, index: F.col("labels")[index])
    return segmented_df.withColumn("labels", labels).select(
        "page_id", "url", F.array_join(content, "\n").alias("text")
    )


def build_labelled_blocks(pages: DataFrame) -> DataFrame:
    """Return the features of each `html` block, labelled `is_content` if it is a line of `text`.

    Pages with a null `text` are unlabelled and are filtered out.
    """
    segmented_df = _segment_pages(
        pages.where(F.col("text").isNotNull()), sanitize_text().alias("text")
    )
    # Label the blocks before exploding them to avoid copying the whole page into every row.
    segmented_df = with_column_once(
        segmented_df, "lines", F.array_distinct(F.split("text", "\n"))
    )

    def label_block(block: Column) -> Column:
        features = _build_block_features(block, F.col("mark")).items()
        is_content = F.array_contains("lines", block["text"]).alias("is_content")
        return F.struct(
            *(value.cast("double").alias(name) for name, value in features), is_content
        )

    return segmented_df.select(F.inline(F.transform("blocks", label_block)))


def _segment_pages(pages: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return `passthrough_cols` with each page's parsed `blocks` and selected content `mark`."""
    blocks_type = ArrayType(StructType.fromDDL(BLOCK_SCHEMA))
    arrow_type = to_arrow_type(blocks_type)

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "html"):
            blocks = [
                extract_blocks(page.removeprefix(_BOM))
                for page in batch["html"].to_pylist()
            ]
            yield batch.drop_columns("html").append_column(
                "blocks", pa.array(blocks, arrow_type)
            )

    html_df = pages.select(*passthrough_cols, sanitize_text("html").alias("html"))
    schema = (
        html_df.drop("html").withColumn("blocks", F.lit(None).cast(blocks_type)).schema
    )
    return with_column_once(
        html_df.mapInArrow(segment_batches, schema),
        "mark",
        _select_content_mark(F.col("blocks")),
    )


def _select_content_mark(blocks: Column) -> Column:
    """Return the highest mark that covers enough plain text to rule out a teaser, or 0 if none."""

    def sum_plain_text_bytes(min_mark: int) -> Column:
        def add_block_bytes(acc: Column, block: Column) -> Column:
            plain_share = 1 - F.greatest(block["link_share"], block["furniture_share"])
            is_included = (block["mark"] >= min_mark).cast("int")
            return acc + F.octet_length(block["text"]) * plain_share * is_included

        return F.aggregate(blocks, F.lit(0.0), add_block_bytes)

    threshold = sum_plain_text_bytes(0) * _MIN_MARKED_SHARE
    return (
        F.when(sum_plain_text_bytes(2) > threshold, 2)
        .when(sum_plain_text_bytes(1) > threshold, 1)
        .otherwise(0)
    )


def _build_block_features(block: Column, mark: Column) -> dict[str, Column]:
    """Build one feature per `BlockWeights` field, given the page's selected content `mark`."""
    text = block["text"]
    is_marked = (mark > 0) & (block["mark"] >= mark)
    return {
        "bias": F.lit(1),
        "length": F.least(F.log2(1 + F.octet_length(text) / 20), F.lit(4)),
        "ends_sentence": F.right(text, F.lit(1)).isin(*'.!?…。"”'),
        "is_prose": block["tag"].isin(*sorted(PROSE_TAGS)),
        "is_title": block["tag"] == "h1",
        "in_main_part": is_marked | ((mark == 0) & block["in_core"]),
        "beside_marked_part": (mark > 0) & ~is_marked,
        "is_notice": ~is_marked & text.rlike(_NOTICE),
        "link_share": block["link_share"],
        "is_furniture": block["furniture_share"] > 0.5,
    }


def _label_blocks_by_min_cut(pages: pa.Array) -> pa.Array:
    """Label each page's blocks from a flat array of 3 capacities and a sibling index per block."""
    labels = []
    for page in pages:
        terminals, adjacency_costs, sibling_costs, siblings = (
            page.values.to_numpy().reshape(-1, 4).T.tolist()
        )
        edges = [
            (node - 1, node, adjacency_costs[node]) for node in range(1, len(terminals))
        ]
        edges += [
            (prev, node, sibling_costs[node])
            for node, prev in enumerate(siblings)
            if prev >= 0
        ]
        labels.append(min_cut_source_mask(terminals, edges))
    return pa.array(labels, pa.list_(pa.bool_()))
