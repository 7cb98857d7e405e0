"""Find and remove training documents that contain benchmark text."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintmart.functions.computed import with_column_once
from mintmart.llm.documents import document_key, unique_column_name, sanitize_text
from mintmart.llm.inverted_index import PositionalIndex, tokenize_terms
from mintmart.session import materialized, new_scratch_path

_ROW_KEY = ["segment", "row"]


def find_contamination(
    index: PositionalIndex, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Find the passages of each indexed document that match `benchmark` (`item_id`, `text`).

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter.
    Each window is run as a phrase query, allowing up to `slop` intervening words. Returns `doc_id`,
    `document` (the document key), `n_words`, `n_hit` (matched word count), `passages` (the matches
    merged into word ranges) and `item_ids` (sorted strings).

    Null and empty texts have no words and never match. Long texts are not truncated. Returns one
    row per indexed row, including null ids and duplicate rows. Words in overlapping matches and
    duplicate item ids are counted once; an item with a null id can match but is not listed. An
    empty benchmark matches nothing. Other columns are ignored.
    """
    windows = materialized(_build_benchmark_windows(benchmark, window_words), "windows")
    matches = index.search(windows, slop).join(
        windows.select("phrase_id", "owners"), "phrase_id"
    )

    doc_window = Window.partitionBy(_ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    id_list_hashes = F.collect_set("owners").alias("owners")
    passages = (
        matches.withColumn("is_apart", F.col("start") > prev_max_end)
        .withColumn("passage", F.count_if("is_apart").over(doc_window))
        .groupBy(*_ROW_KEY, "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), id_list_hashes)
    )
    hits = passages.groupBy(_ROW_KEY).agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.collect_list(F.struct("start", "end")).alias("passages"),
        _union_arrays("owners"),
    )
    hits = materialized(hits, "hits")
    # Avoid a broadcast join: the lists are larger in memory than their size on disk suggests.
    id_lists = (
        windows.select("owners", "item_ids").dropDuplicates(["owners"]).hint("merge")
    )
    items = (
        hits.select(*_ROW_KEY, F.explode("owners").alias("owners"))
        .join(id_lists, "owners")
        .groupBy(_ROW_KEY)
        .agg(_union_arrays("item_ids"))
    )
    report = (
        index.documents().join(hits, _ROW_KEY, "left").join(items, _ROW_KEY, "left")
    )
    return report.select(
        "document.doc_id",
        "document",
        "n_words",
        F.zeroifnull("n_hit").alias("n_hit"),
        F.sort_array(F.coalesce("passages", F.array())).alias("passages"),
        F.sort_array(F.coalesce("item_ids", F.array())).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_contamination`, preserving all columns.

    Rows with no words are kept. Duplicate rows are either all kept or all dropped.
    """
    index = PositionalIndex.build(docs, new_scratch_path(docs.sparkSession, "index"))
    key = unique_column_name(docs, "document")
    report = find_contamination(index, benchmark, window_words, slop)
    contaminated = materialized(
        report.filter(F.col("n_hit") > 0).select("document").toDF(key), "hit"
    )
    return (
        docs.withColumn(key, document_key())
        .join(contaminated, key, "left_anti")
        .drop(key)
    )


def _union_arrays(column: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(column))).alias(column)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Build one phrase query per distinct window, with the ids of the items that contain it.

    `owners` is a hash of the id list. Matches carry the hash instead of the list, which can be long
    and is usually the same for every window in a passage.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    items = with_column_once(items, "words", tokenize_terms(sanitize_text())).filter(
        F.size("words") > 0
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.lit(1), F.size("words") - window_words + 1)
    )
    windows = F.transform(starts, lambda start: F.slice("words", start, window_words))
    return (
        items.select("item_id", F.explode(windows).alias("terms"))
        .groupBy("terms")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        .withColumn("owners", F.unhex(F.sha2(F.to_json("item_ids"), 256)))
        .withColumn("phrase_id", F.monotonically_increasing_id())
    )
