"""Test models for holdout accuracy, data leakage, and handling of unusual or missing data."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from smeltery.models import recommendations
from smeltery.models.categories import product_category_suggestions
from smeltery.models.forecast import category_demand_forecast
from smeltery.models.recommendations import product_recommendations
from smeltery.models.repeat_purchase import repeat_purchase_scores
from smeltery.models.segments import customer_segments
from smeltery.plain_sql import statement
from smeltery.schemas import CATEGORIES, CUSTOMERS, PRODUCTS, SALES
from tests.dirty_data import generate_dirty_tables
from tests.support import bag, write_extract

CUTOFF = date(2024, 4, 1)


@pytest.fixture(scope="module")
def sample(sample_data) -> str:
    return str(sample_data / "sf0.01")


def write_purchase_extract(data_dir, purchases: dict[int, range]) -> str:
    """Write an extract from a map of customer ID to purchased product numbers."""
    day = date(2023, 1, 8)
    products = set().union(*purchases.values())
    tables = {
        CUSTOMERS: [(customer_id, *[None] * 6) for customer_id in purchases],
        PRODUCTS: [(n, f"AA-AA-{n}", *[None] * 5) for n in products],
        SALES: [
            ("SO", str(n), c, day, day, day, 1, 1, 1)
            for c in purchases
            for n in purchases[c]
        ],
    }
    return write_extract(data_dir, tables)


def test_segmentation_handles_fewer_customers_than_segments(spark, tmp_path):
    data_dir = write_purchase_extract(tmp_path, {1: range(1), 2: range(1), 3: range(9)})
    segments = {
        row.customer_id: row.segment
        for row in customer_segments(spark, data_dir).collect()
    }
    assert segments[1] == segments[2] != segments[3]


def test_recommends_remaining_products_when_most_are_already_purchased(spark, tmp_path):
    purchases = {1: range(2497), 2: range(2500), 3: range(5)}
    recommended = defaultdict(set)
    for row in product_recommendations(
        spark, write_purchase_extract(tmp_path, purchases)
    ).collect():
        recommended[row.customer_id].add(int(row.product_number))
    assert recommended[1] == {2497, 2498, 2499} and not recommended[2]
    assert len(recommended[3] - set(purchases[3])) == 10


def test_recommendations_on_skewed_data_are_independent_of_chunk_size(
    spark, spark_at_scale, monkeypatch, tmp_path
):
    data_dir = write_purchase_extract(
        tmp_path,
        {0: range(2000)} | {n: range(n * 99, n * 99 + 150) for n in range(1, 22)},
    )
    baseline = bag(product_recommendations(spark, data_dir))
    monkeypatch.setattr(recommendations, "PIECE", 7)
    assert (
        bag(product_recommendations(spark_at_scale, data_dir)) == baseline
        and len(baseline) == 220
    )


def test_category_suggestions_meet_accuracy_threshold(spark, sample):
    labeled_pdf = (
        product_category_suggestions(spark, sample).where("known").toArrow().to_pandas()
    )
    assert (labeled_pdf.suggested_category_id == labeled_pdf.category_id).mean() >= 0.7


def test_category_suggestions_have_no_label_leakage(spark, tmp_path):
    names = {f"AA-AA-T{n}": f"Brand{n} TENT" for n in range(20)}
    names |= {f"BB-BB-S{n}": f"Brand{n} Écran" for n in range(10)}
    names |= {
        "CC-CC-MISFILED": "unique words only",
        "ZZ-ZZ-LOST": "  écran ",
        "AA-AA-BLANK": " ",
    }
    tables = {
        PRODUCTS: [(None, key, name, *[None] * 4) for key, name in names.items()] * 2,
        CATEGORIES: [
            (id, None, None, None) for id in ("AA_AA", "AA_AA", "BB_BB", "CC_CC", None)
        ],
    }
    rows = product_category_suggestions(
        spark, write_extract(tmp_path, tables)
    ).collect()
    suggestions = {
        row.product_number: (row.known, row.suggested_category_id) for row in rows
    }
    assert len(rows) == len(names) - 1
    assert suggestions["MISFILED"] == (True, "AA_AA") and suggestions["LOST"] == (
        False,
        "BB_BB",
    )


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (repeat_purchase_scores, ["bought_again"]),
        (product_recommendations, []),
        (category_demand_forecast, ["actual_units"]),
    ],
)
def test_sales_after_cutoff_do_not_affect_predictions(spark, tmp_path, model, outcome):
    def predict(subdir: str, tables: dict) -> pd.DataFrame:
        result_df = model(spark, write_extract(tmp_path / subdir, tables), CUTOFF).drop(
            *outcome
        )
        return (
            result_df.toArrow()
            .to_pandas()
            .sort_values(result_df.columns[:2], ignore_index=True)
        )

    tables = generate_dirty_tables(seed=5)
    past_sales = [
        row for row in tables[SALES] if row[4] and row[4] < CUTOFF + timedelta(7)
    ]
    with_future_pdf = predict("with", tables)
    assert len(with_future_pdf) and with_future_pdf.notna().all(axis=None)
    pd.testing.assert_frame_equal(
        with_future_pdf, predict("without", tables | {SALES: past_sales})
    )


@pytest.mark.parametrize(
    "model",
    [
        customer_segments,
        repeat_purchase_scores,
        product_recommendations,
        category_demand_forecast,
        product_category_suggestions,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_extract, model):
    assert model(spark, empty_extract).collect() == []
