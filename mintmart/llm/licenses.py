"""Detect licences by the Dice coefficient over word bigrams, using only DataFrame operations."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mintmart.functions.computed import with_column_once
from mintmart.llm.documents import document_key, select_texts
from mintmart.llm.license_templates import LicenseTemplate, default_templates
from mintmart.session import materialized

# Templates are broadcast, so cap their total size. The full SPDX list uses a third of this limit.
_MAX_TEMPLATE_CHARS = 16 << 20

# Matches a copyright notice up to the end of its line. Notices vary between copies of a licence.
_COPYRIGHT = (
    r"(?m)(?:copyright *(?:\(c\)|©|\d{4})|© *\d{4}).{0,100}?(?=all rights reserved|$)"
)
_WORD = r"[\p{L}\p{N}]+"
_SPELLINGS = {"licence": "license", "https:": "http:", " & ": " and "}

# Composite key that identifies one text variant of a document.
_VARIANT_KEY = ("document", "reading")

# Prevents floating-point error from pushing an integer size bound off by one.
_TOLERANCE = 1e-9

# Bucket size in bigrams for the window overlap self-join, to avoid comparing all pairs per document.
_BLOCK = 256


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_dice: float = 0.8,
) -> DataFrame:
    """Find the licences whose template matches a passage of each document with at least `min_dice`.

    Passages are the full text, its paragraphs, its lines, and a template-length excerpt wherever a
    template's first two words occur. Case, punctuation, line breaks and copyright notices are
    ignored. Bigram sets of sizes `a` and `b` score at most `2 min(a, b) / (a + b)`, so a passage is
    only joined to templates whose size allows reaching `min_dice`. Only the best template is kept
    per passage. A text with copyright lines is scanned both with and without them.

    Each template is also compared with every sliding window of its length, so matching does not
    depend on any one word being intact. Licences resemble each other, so a window is suppressed
    when a better match overlaps more than half of it.

    Returns `doc_id` and `licenses`, an array of each matched `license` with its `dice` score and
    `shared` bigram count. It is sorted by `shared` descending, then `dice` descending, then name.
    The top match is also returned in the `license` and `dice` columns.

    Null, empty and unmatched texts get an empty array and a null licence. Long texts are not
    truncated. There is one output row per input row, including null ids and duplicate rows;
    empty input gives empty output. Other columns are ignored.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    templates_df = _prepare_templates(
        docs.sparkSession, default_templates() if templates is None else templates
    )
    texts_df = select_texts(docs).select(document_key().alias("document"), "text")
    variants_df = _build_text_variants(texts_df)

    template_size = F.size("wanted")
    min_ratio = min_dice / (2 - min_dice)
    allowed_sizes = F.sequence(
        F.ceil(template_size * min_ratio - _TOLERANCE),
        F.floor(template_size / min_ratio + _TOLERANCE),
    )
    sizes_df = templates_df.select("template", F.explode(allowed_sizes).alias("size"))
    candidates_df = (
        _extract_passages(variants_df, templates_df)
        .join(F.broadcast(sizes_df), "size")
        .join(
            F.broadcast(templates_df.select("template", "license", "wanted")),
            "template",
        )
    )
    scored_df = with_column_once(
        candidates_df, "shared", F.size(F.array_intersect("found", "wanted"))
    )
    scored_df = scored_df.withColumn(
        "dice", 2 * F.col("shared") / (F.col("size") + template_size)
    )

    match = F.struct("license", "dice", "shared").alias("match")
    dice_sort_key = F.struct(-F.col("dice"), -F.col("shared"), match)
    shared_sort_key = F.struct(-F.col("match.shared"), -F.col("match.dice"), "match")
    windows_df = _suppress_overlapping_windows(
        _find_matching_windows(
            _find_candidate_regions(variants_df, templates_df, min_ratio),
            templates_df,
            min_dice,
        )
    )
    matches_df = (
        scored_df.filter(F.col("dice") >= min_dice)
        .groupBy(*_VARIANT_KEY, "passage", "start")
        .agg(F.min(dice_sort_key)["match"].alias("match"))
        .select("document", "match")
        .unionByName(windows_df.select("document", match))
        .groupBy("document", "match.license")
        .agg(F.min(shared_sort_key).alias("ranked"))
        .groupBy("document")
        .agg(F.sort_array(F.collect_list("ranked"))["match"].alias("licenses"))
    )
    top_match = F.get("licenses", 0)
    return texts_df.join(matches_df, "document", "left").select(
        "document.doc_id",
        top_match["license"].alias("license"),
        top_match["dice"].alias("dice"),
        F.coalesce("licenses", F.array()).alias("licenses"),
    )


def _build_text_variants(df: DataFrame) -> DataFrame:
    """Normalise `text` into variants without and with copyright lines, indexed by `reading`.

    Both are needed because a copyright notice has no terminator and a licence may share its line.
    """
    df = with_column_once(df, "text", F.lower("text"))
    variants = F.array_distinct(
        F.array(F.regexp_replace("text", _COPYRIGHT, ""), "text")
    )
    other_cols = [name for name in df.columns if name != "text"]
    df = with_column_once(df, "text", variants)
    df, text = df.select(
        *other_cols, F.posexplode("text").alias("reading", "text")
    ), F.col("text")
    for spelling, canonical in _SPELLINGS.items():
        text = F.replace(text, F.lit(spelling), F.lit(canonical))
    return with_column_once(df, "text", text)


def _with_bigrams(df: DataFrame) -> DataFrame:
    """Replace normalised `text` with 64-bit hashes of its word `bigrams`; drop rows with none."""
    df = with_column_once(df, "words", F.regexp_extract_all("text", F.lit(_WORD), 0))
    n_bigrams = F.size("words") - 1
    first_words = F.slice("words", 1, n_bigrams)
    second_words = F.slice("words", 2, n_bigrams)
    bigrams = F.zip_with(
        first_words, second_words, lambda first, second: F.xxhash64(first, second)
    )
    return with_column_once(df.filter(n_bigrams > 0), "bigrams", bigrams).drop(
        "text", "words"
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Compute each template's bigram set (`wanted`), `opening` bigram and `length` in bigrams."""
    if not 0 < sum(len(text) for _, text in templates) <= _MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"templates must hold from 1 to {_MAX_TEMPLATE_CHARS} characters"
        )
    names, texts = (F.lit(list(column)) for column in zip(*templates))
    entries = F.arrays_zip(names.alias("license"), texts.alias("text"))
    df = spark.range(1).select(F.posexplode(entries).alias("template", "entry"))
    df = _build_text_variants(df.select("template", "entry.license", "entry.text"))
    templates_df = _with_bigrams(df).select(
        (F.col("template") + len(templates) * F.col("reading")).alias("template"),
        "license",
        F.array_distinct("bigrams").alias("wanted"),
        F.col("bigrams")[0].alias("opening"),
        F.size("bigrams").alias("length"),
    )
    return materialized(templates_df, "templates")


def _extract_passages(df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return each passage's distinct bigrams (`found`) and their count (`size`).

    Passage 0 is the full text. Its excerpts share that index and are distinguished by `start`.
    """
    lengths_by_opening = defaultdict(set)
    for opening, length in templates_df.select("opening", "length").collect():
        lengths_by_opening[opening].add(length)
    lengths_map = F.map_from_arrays(
        F.lit(list(lengths_by_opening)).cast("array<long>"),
        F.lit([sorted(lengths) for lengths in lengths_by_opening.values()]).cast(
            "array<array<int>>"
        ),
    )

    def build_span(start: Column, length: Column) -> Column:
        return F.struct(start.alias("start"), length.alias("length"))

    def build_excerpt_spans(bigram: Column, pos: Column) -> Column:
        spans = F.transform(
            lengths_map[bigram], lambda length: build_span(pos + 1, length)
        )
        return F.when(bigram.isin(*lengths_by_opening), spans)

    passages = F.concat(
        F.array("text"), F.split("text", r"\n\s*\n"), F.split("text", "\n")
    )
    df = df.select(
        *_VARIANT_KEY, F.posexplode(F.array_distinct(passages)).alias("passage", "text")
    )
    full_span = F.array(build_span(F.lit(1), F.size("bigrams")))
    excerpt_spans = F.flatten(
        F.array_compact(F.transform("bigrams", build_excerpt_spans))
    )
    spans = F.when(F.col("passage") == 0, F.concat(full_span, excerpt_spans)).otherwise(
        full_span
    )
    df = with_column_once(_with_bigrams(df), "spans", spans)
    df = df.select(*_VARIANT_KEY, "passage", "bigrams", F.inline("spans"))
    distinct_bigrams = F.array_distinct(
        F.slice("bigrams", F.col("start"), F.col("length"))
    )
    return with_column_once(df, "found", distinct_bigrams).select(
        *_VARIANT_KEY,
        "passage",
        "start",
        "found",
        F.size("found").cast("long").alias("size"),
    )


def _find_candidate_regions(
    df: DataFrame, templates_df: DataFrame, min_ratio: float
) -> DataFrame:
    """Return the slices of `bigrams`, with offset `origin`, that cover all matches of a `template`.

    Uses prefix filtering: a match shares at least `min_ratio` of the template's bigrams. Its rarest
    bigrams, one more than a match may miss, serve as anchors, so every matching window contains one.
    """
    bigrams_by_template = dict(templates_df.select("template", "wanted").collect())
    bigram_counts = Counter(
        bigram
        for template_bigrams in bigrams_by_template.values()
        for bigram in template_bigrams
    )
    anchors = []
    for template_id in range(max(bigrams_by_template, default=0) + 1):
        sorted_bigrams = sorted(
            bigrams_by_template.get(template_id, [0]),
            key=lambda bigram: (bigram_counts[bigram], bigram),
        )
        anchors.append(
            sorted_bigrams[
                : len(sorted_bigrams)
                - math.ceil(len(sorted_bigrams) * min_ratio - _TOLERANCE)
                + 1
            ]
        )

    # Parsing thousands of literals as SQL is much faster than building them individually.
    def to_sql_literals(bigrams: Iterable[int]) -> str:
        return ", ".join(f"{bigram}L" for bigram in sorted(bigrams))

    anchors_by_template = F.array(
        *(
            F.expr(f"array({to_sql_literals(template_anchors)})")
            for template_anchors in anchors
        )
    )
    anchor_position_sql = (
        f"if(bigram in ({to_sql_literals(set().union(*anchors))}), place, null)"
    )
    anchor_positions = F.array_compact(
        F.expr(f"transform(bigrams, (bigram, place) -> {anchor_position_sql})")
    )
    bigrams, hits, length = F.col("bigrams"), F.col("hits"), F.col("length")
    df = with_column_once(_with_bigrams(df), "marks", anchor_positions).filter(
        F.size("marks") > 0
    )
    present_anchors = F.array_distinct(F.transform("marks", lambda pos: bigrams[pos]))
    candidate_templates = F.transform(
        anchors_by_template,
        lambda template_anchors, i: F.when(
            F.arrays_overlap("present", template_anchors), i
        ),
    )
    df = with_column_once(
        with_column_once(df, "present", present_anchors),
        "hinted",
        F.array_compact(candidate_templates),
    )
    df = df.select(
        *_VARIANT_KEY, "bigrams", "marks", F.explode("hinted").alias("template")
    )
    templates_df = templates_df.withColumn(
        "anchors", anchors_by_template[F.col("template")]
    )
    df = df.join(F.broadcast(templates_df), "template")
    template_hits = F.filter(
        "marks", lambda pos: F.array_contains("anchors", bigrams[pos])
    )

    def find_boundary_hits(direction: int) -> Column:
        def is_boundary(pos: Column, index: Column) -> Column:
            return F.coalesce(
                F.abs(F.get(hits, index + direction) - pos) >= length, F.lit(True)
            )

        return F.filter(hits, is_boundary)

    def build_region(first_hit: Column, last_hit: Column) -> Column:
        origin = F.greatest(first_hit - length + 1, F.lit(0))
        region_bigrams = F.slice(bigrams, origin + 1, last_hit + length - origin)
        return F.struct(origin.alias("origin"), region_bigrams.alias("bigrams"))

    def can_match(region: Column) -> Column:
        n_shared = F.size(F.array_intersect(region["bigrams"], "wanted"))
        return n_shared >= F.size("wanted") * min_ratio - _TOLERANCE

    regions = F.filter(
        F.zip_with(find_boundary_hits(-1), find_boundary_hits(1), build_region),
        can_match,
    )
    df = with_column_once(
        with_column_once(df, "hits", template_hits), "regions", regions
    )
    length = F.least(length, F.size(bigrams)).alias("length")
    return df.select(*_VARIANT_KEY, "template", length, F.inline("regions"))


def _find_matching_windows(
    regions_df: DataFrame, templates_df: DataFrame, min_dice: float
) -> DataFrame:
    """Return the `start` and `length` of each sliding window that matches its region's template.

    A bigram is counted in windows that contain it but not its previous occurrence. These have
    consecutive starts, so running sums give the distinct and shared counts of all windows at once.
    """
    region_key = [*_VARIANT_KEY, "template", "length", "origin", "last"]
    pos = F.col("at")
    length = F.col("length")
    delta = F.col("change")
    template_bigrams_df = templates_df.select(
        "template", F.explode("wanted").alias("bigram"), F.lit(1).alias("hit")
    )
    previous_pos = F.lag(pos, 1, -1).over(
        Window.partitionBy(*region_key, "bigram").orderBy(pos)
    )
    first_start = F.greatest(F.col("previous"), pos - length) + 1
    deltas = F.stack(F.lit(2), first_start, F.lit(1), pos + 1, F.lit(-1)).alias(
        "start", "change"
    )
    cumulative_window = Window.partitionBy(*region_key).orderBy("start")
    counts_df = (
        regions_df.withColumn("last", F.size("bigrams") - length)
        .groupBy(*region_key)
        .agg(F.first("bigrams").alias("bigrams"))
        .select(*region_key, F.posexplode("bigrams").alias("at", "bigram"))
        .withColumn("previous", previous_pos)
        .join(F.broadcast(template_bigrams_df), ["template", "bigram"], "left")
        .select(*region_key, "hit", deltas)
        .filter(F.col("start") <= F.col("last"))
        .groupBy(*region_key, "start")
        .agg(
            F.sum(delta).alias("size"),
            F.sum(delta * F.zeroifnull("hit")).alias("shared"),
        )
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window).cast("int")
                for name in ("size", "shared")
            }
        )
    )
    sizes_df = templates_df.select(
        "template", "license", F.size("wanted").alias("n_wanted")
    )
    dice = (2 * F.col("shared") / (F.col("size") + F.col("n_wanted"))).alias("dice")
    start = (F.col("origin") + F.col("start")).alias("start")
    return (
        counts_df.join(F.broadcast(sizes_df), "template")
        .select(*_VARIANT_KEY, start, length, "license", dice, "shared")
        .filter(F.col("dice") >= min_dice)
    )


def _suppress_overlapping_windows(windows_df: DataFrame) -> DataFrame:
    """Drop windows more than half covered by a better match, which must contain their midpoint."""
    start, length = F.col("start"), F.col("length")
    sort_key = F.struct(
        (-F.col("dice")).alias("dice"),
        (-F.col("shared")).alias("shared"),
        "license",
        start,
    )
    windows_df = materialized(windows_df, "windows").withColumns(
        {"end": start + length, "fit": sort_key}
    )
    blocks = F.explode(
        F.sequence(F.floor(start / _BLOCK), F.floor(F.col("end") / _BLOCK))
    )
    other_window = F.struct("start", "end", "fit").alias("rival")
    other_windows_df = windows_df.select(
        *_VARIANT_KEY, other_window, blocks.alias("block")
    ).alias("rivals")
    windows_df = windows_df.withColumn(
        "middle", F.floor((start + length / 2) / _BLOCK)
    ).alias("own")
    join_conditions = [
        *(F.col(f"own.{name}") == F.col(f"rivals.{name}") for name in _VARIANT_KEY),
        F.col("middle") == F.col("block"),
        F.col("rival.fit") < F.col("fit"),
        2 * (F.least("end", "rival.end") - F.greatest("start", "rival.start")) > length,
    ]
    return windows_df.join(other_windows_df, join_conditions, "left_anti")
