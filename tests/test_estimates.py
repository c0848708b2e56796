"""Tests that compare sketch estimates and samples with exact results."""

import math
from collections import Counter

import pytest

from starmart.plans.bronze.order_sample import sample_orders
from starmart.plans.buyers.activity import active_buyers
from starmart.plans.sales.products import PRICE_PERCENTILES, price_percentiles
from starmart.sources.parquet import read_table
from tests.compare import rows, run_spec
from tests.marketplace import read_extracts, get_dataset_dir, write_extracts


@pytest.fixture(params=["odd", "sf0.01"])
def data_dir(request, odd_dir) -> str:
    return odd_dir if request.param == "odd" else get_dataset_dir(request.param)


def test_buyer_estimates_are_within_five_percent(spark, data_dir, tmp_path):
    estimates = {
        row[:2]: row[2:] for row in rows(active_buyers(spark, data_dir, str(tmp_path)))
    }
    for exact in run_spec(data_dir, "exact_active_buyers").to_pylist():
        order_count, buyer_count = estimates.pop(
            (exact["grain"], exact["period_start"])
        )
        assert order_count == exact["order_count"]
        assert buyer_count == pytest.approx(exact["buyers"], rel=0.05, abs=2)
    assert not estimates
    sketches = read_table(spark, str(tmp_path), "daily_buyer_sketches").collect()
    assert len({row.day for row in sketches}) == len(sketches)


def test_price_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    items = run_spec(data_dir, "categorised_items").to_pandas().dropna(subset="price")
    estimates = {
        row.product_category: row
        for row in price_percentiles(spark, data_dir).collect()
    }
    for category, prices in items.groupby("product_category").price:
        estimate = estimates.pop(category)
        assert estimate.unit_count == len(prices)
        for name, quantile in PRICE_PERCENTILES.items():
            assert estimate[name] in prices.values
            assert (prices < estimate[name]).mean() <= quantile + 0.005
            assert (prices <= estimate[name]).mean() >= quantile - 0.005
    assert not estimates


def test_samples_ten_percent_of_orders_with_all_related_rows(spark, data_dir, tmp_path):
    extracts = read_extracts(data_dir)
    table_names = ("raw_orders", "raw_order_items", "raw_payments", "raw_reviews")
    counts = {
        name: Counter(row["order_id"] for row in extracts[name]) for name in table_names
    }
    sampled = {
        key: actual
        for key, *actual in rows(sample_orders(spark, data_dir, str(tmp_path)))
    }

    order_ids = counts["raw_orders"].keys() - {None}
    assert sampled.keys() <= order_ids
    assert abs(len(sampled) - len(order_ids) / 10) <= 1 + 1.5 * math.sqrt(
        len(order_ids)
    )
    assert sampled == {
        key: [counts[name][key] for name in table_names] for key in sampled
    }
    for name in table_names:
        expected = [
            tuple(row.values()) for row in extracts[name] if row["order_id"] in sampled
        ]
        assert Counter(rows(read_table(spark, str(tmp_path), name))) == Counter(
            expected
        )


def test_sample_membership_is_independent_of_other_orders(spark, small_dir, tmp_path):
    subset = read_extracts(small_dir)["raw_orders"][::-2]
    sampled_ids = {row[0] for row in rows(sample_orders(spark, small_dir))}
    subset_sample = rows(
        sample_orders(spark, write_extracts(tmp_path, raw_orders=subset))
    )
    assert {row[0] for row in subset_sample} == sampled_ids & {
        row["order_id"] for row in subset
    }
