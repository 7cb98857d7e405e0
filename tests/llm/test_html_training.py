"""Tests that fitted block weights generalize to held-out pages. All pages are synthetic."""

import pytest
from pyspark.sql import functions as F

from mintmart.llm.html_extraction import BlockWeights, extract_main_text
from mintmart.llm.html_training import fit_block_weights
from mintmart.session import create_literal_df
from tests.llm.support import generate_text, with_clashing_columns


def make_link_heavy_page(page_id):
    """Build a page whose article is mostly links, followed by boilerplate in a plain div."""
    lines = [
        " ".join(generate_text(8 + (page_id + n) % 9, page_id * 9 + n).split())
        for n in range(8)
    ]
    title, *entries, boilerplate = lines
    links = "".join(f'<p><a href="/to">{entry}</a></p>' for entry in entries)
    markup = f'<div><a href="/">Home</a></div><h1>{title}</h1>{links}<div>{boilerplate}</div>'
    return page_id, None, markup, "\n".join([title, *entries])


def pages(spark, rows):
    schema = "page_id long, url string, html string, text string"
    return with_clashing_columns(create_literal_df(spark, rows, schema))


def test_fitted_weights_generalize_to_held_out_pages_of_same_site(spark):
    site_pages = [make_link_heavy_page(page_id) for page_id in range(80)]
    is_held_out = F.col("page_id") >= 60

    def count_correct(weights):
        extracted = extract_main_text(
            pages(spark, site_pages).filter(is_held_out), weights
        ).collect()
        return sum(row.text == site_pages[row.page_id][-1] for row in extracted)

    fitted_weights = fit_block_weights(pages(spark, site_pages).filter(~is_held_out))
    assert (count_correct(BlockWeights()), count_correct(fitted_weights)) == (0, 20)
    assert fitted_weights.is_furniture == pytest.approx(BlockWeights().is_furniture)


def test_pages_without_blocks_or_labels_yield_default_weights(spark):
    edge_case_rows = [
        (1, None, None, "Text"),
        (None, None, "", ""),
        (2, None, "<p>Unlabelled.", None),
    ] * 2
    assert fit_block_weights(pages(spark, edge_case_rows)) == BlockWeights()
    assert fit_block_weights(pages(spark, [])) == BlockWeights()


def test_long_page_with_empty_target_text_is_all_boilerplate(spark):
    page_df = pages(
        spark, [(1, None, "<article>" + "<p>Nothing to see here." * 20_000, "")]
    )
    assert extract_main_text(page_df, fit_block_weights(page_df)).first().text == ""
