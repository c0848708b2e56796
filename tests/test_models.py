"""Tests for model quality on holdout purchases and for scoring edge-case rows."""

from collections import Counter
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from starmart.models import DEFAULT_SPLIT
from starmart.models.anomalies import order_anomalies
from starmart.models.clustering import cluster
from starmart.models.demand import forecast_demand
from starmart.models.orders import (
    predict_freight,
    predict_late_delivery,
    predict_low_review,
)
from starmart.models.recommendations import (
    BUYER_KEY,
    PRIOR_PRODUCTS,
    recommend_products,
)
from starmart.models.segments import buyer_segments, delivery_zones
from tests.compare import assert_tables_equal, rows, run_spec
from tests.marketplace import read_extracts, get_dataset_dir, write_extracts

SCALE_FACTORS = ["sf0.01", "sf0.1"]


def table(data_dir: str, name: str) -> pd.DataFrame:
    return run_spec(data_dir, name).to_pandas()


def read_holdout_orders(data_dir: str) -> pd.DataFrame:
    orders = table(data_dir, "current_orders").set_index("order_id")
    return orders[orders.order_purchase_timestamp >= DEFAULT_SPLIT]


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


@pytest.fixture(params=["odd", *SCALE_FACTORS])
def data_dir(request, odd_dir) -> str:
    return odd_dir if request.param == "odd" else get_dataset_dir(request.param)


@pytest.fixture
def has_signal(data_dir, odd_dir) -> bool:
    """Return False for the edge-case extracts, which are random and have no predictive signal."""
    return data_dir != odd_dir


def test_predict_late_delivery(spark, data_dir, has_signal):
    predictions = predict_late_delivery(spark, data_dir).toPandas()
    labels = read_holdout_orders(data_dir).delivery_delay.dropna() > 0
    assert sorted(zip(predictions.order_id, predictions.is_late)) == sorted(
        labels.items()
    )
    assert predictions.late_probability.between(0, 1).all()
    if has_signal:
        assert roc_auc(predictions.is_late, predictions.late_probability) >= 0.70


def test_predict_freight(spark, data_dir, has_signal):
    predictions = predict_freight(spark, data_dir).toPandas()
    items = table(data_dir, "sales_wide").query("freight_value >= 0")
    holdout = items[items.purchased_at >= DEFAULT_SPLIT]
    charges = [
        Counter(zip(df.order_id, df.freight_value)) for df in (predictions, holdout)
    ]
    assert charges[0] == charges[1]
    assert predictions.predicted_freight.between(0, np.inf, inclusive="left").all()
    if has_signal:
        train_median = items[items.purchased_at < DEFAULT_SPLIT].freight_value.median()
        mae = (predictions.predicted_freight - predictions.freight_value).abs().mean()
        assert mae <= 0.7 * (train_median - predictions.freight_value).abs().mean()


def test_freight_model_is_robust_to_training_outliers(spark, small_dir, tmp_path):
    sales = table(small_dir, "sales_wide")
    train_ids = set(sales[sales.purchased_at < DEFAULT_SPLIT].order_id)
    extracts = read_extracts(small_dir)
    items = [
        item for item in extracts["raw_order_items"] if item["order_id"] in train_ids
    ]
    for item, outlier in zip(items[::9], ("1e999", "1e300", "99999")):
        item["freight_value"] = outlier
    folders = (small_dir, write_extracts(tmp_path, **extracts))
    predictions = (predict_freight(spark, folder).toPandas() for folder in folders)
    clean_mae, outlier_mae = (
        (df.predicted_freight - df.freight_value).abs().mean() for df in predictions
    )
    assert outlier_mae < 1.05 * clean_mae


@pytest.mark.parametrize(
    "predict, extract, outcome",
    [
        (predict_freight, "raw_order_items", {"freight_value": "999"}),
        (predict_low_review, "raw_reviews", {"review_score": "1"}),
        (
            predict_late_delivery,
            "raw_orders",
            {"order_delivered_customer_date": "2030-01-01", "order_status": "lost"},
        ),
    ],
)
def test_holdout_labels_do_not_leak(
    spark, small_dir, tmp_path, predict, extract, outcome
):
    holdout_ids = set(read_holdout_orders(small_dir).index)
    extracts = read_extracts(small_dir)
    extracts[extract] = [
        r | outcome if r["order_id"] in holdout_ids else r for r in extracts[extract]
    ]
    before, after = (
        {(row[0], round(row[-1], 5)) for row in predict(spark, folder).collect()}
        for folder in (small_dir, write_extracts(tmp_path, **extracts))
    )
    assert before <= after


@pytest.mark.parametrize(
    "predict", [predict_late_delivery, predict_low_review, predict_freight]
)
def test_predictions_default_to_zero_without_training_data(spark, odd_dir, predict):
    assert {
        row[-1] for row in predict(spark, odd_dir, split="2000-01-01").collect()
    } == {0.0}


def test_delivery_zones_are_compact_and_converged(spark, data_dir, has_signal):
    zones = delivery_zones(spark, data_dir).toPandas()
    geocoded = table(data_dir, "dim_customers").query(
        "abs(latitude) <= 90 & abs(longitude) <= 180"
    )
    assert dict(zip(zones.zip_code, zones.customer_count)) == Counter(geocoded.zip_code)
    assert set(zones.zone_id) == set(range(1, 13))

    points = zones[["latitude", "longitude"]].values
    weights = zones.customer_count.values
    centroids = zones[["zone_latitude", "zone_longitude"]].values
    for members in zones.groupby("zone_id").indices.values():
        mean = np.average(points[members], axis=0, weights=weights[members])
        assert np.allclose(centroids[members], mean)
    inertia = weights @ np.square(points - centroids).sum(axis=1)
    min_sq_dist = (
        np.square(points[:, None] - np.unique(centroids, axis=0))
        .sum(axis=2)
        .min(axis=1)
    )
    assert weights @ min_sq_dist >= 0.99 * inertia
    if has_signal:
        global_centroid = np.average(points, axis=0, weights=weights)
        assert inertia <= 0.15 * (
            weights @ np.square(points - global_centroid).sum(axis=1)
        )


def test_buyer_segments_explain_most_variance(spark, data_dir, has_signal):
    segments = buyer_segments(spark, data_dir).toArrow()
    rfm = segments.drop_columns("segment_id")
    assert_tables_equal(rfm, run_spec(data_dir, "buyer_rfm").select(rfm.column_names))
    buyers = segments.to_pandas()
    assert set(buyers.segment_id) == {1, 2, 3, 4, 5}
    if has_signal:
        log_features = np.log1p(
            buyers[["recency_days", "frequency", "monetary"]].clip(lower=0)
        )
        z_scores = (log_features - log_features.mean()) / log_features.std()
        residuals = z_scores - z_scores.groupby(buyers.segment_id).transform("mean")
        assert (
            np.square(residuals.values).sum() <= 0.4 * np.square(z_scores.values).sum()
        )


@pytest.mark.parametrize(
    "values", [[0.1], [0.1, 0.2, 50.0], [0.1, 0.1 + 1e-9, 0.2, 0.3, 1e6]]
)
def test_up_to_k_distinct_points_get_separate_clusters(spark, values):
    points = spark.createDataFrame([(x,) for x in values + values[:1] * 50], "x double")
    assignments = rows(cluster(points, ["x"], 5).select("x", "cluster").distinct())
    assert sorted(cluster_id for _, cluster_id in assignments) == list(
        range(1, len(values) + 1)
    )


@pytest.mark.usefixtures("many_tasks")
def test_recommendations_match_brute_force_scoring(spark, odd_dir):
    sales = table(odd_dir, "sales_wide").dropna(subset=BUYER_KEY)
    train = sales[sales.purchased_at < DEFAULT_SPLIT].drop_duplicates(
        [BUYER_KEY, "product_id"]
    )
    product_buyers = Counter(zip(train.product_id, train.product_category))
    category_buyers = Counter(train.product_category)
    recs = (
        recommend_products(spark, odd_dir, count=25).toPandas().sort_values("rank_no")
    )

    for buyer, purchases in train.groupby(BUYER_KEY):
        category_counts = Counter(purchases.product_category)
        scores = {
            product: buyer_count
            * (
                category_counts[category] / category_buyers[category]
                + PRIOR_PRODUCTS / len(train)
            )
            / (len(purchases) + PRIOR_PRODUCTS)
            for (product, category), buyer_count in product_buyers.items()
            if product not in purchases.product_id.values
        }
        actual, top_scores = (
            recs[recs[BUYER_KEY] == buyer],
            sorted(scores.values(), reverse=True)[:25],
        )
        assert actual.product_id.is_unique and list(actual.rank_no) == list(
            range(1, len(top_scores) + 1)
        )
        assert list(actual.score) == pytest.approx(top_scores)
        assert [scores[product] for product in actual.product_id] == pytest.approx(
            top_scores
        )


@pytest.mark.parametrize("scale", SCALE_FACTORS)
def test_recommendations_beat_popularity_baseline(spark, scale):
    sales = table(get_dataset_dir(scale), "sales_wide").dropna(
        subset=[BUYER_KEY, "purchased_at"]
    )
    train, holdout = (
        split_df.groupby(BUYER_KEY).product_id.agg(set).to_dict()
        for _, split_df in sales.groupby(sales.purchased_at >= DEFAULT_SPLIT)
    )
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recs = recommend_products(spark, get_dataset_dir(scale)).toPandas()
    recs_by_buyer = recs.groupby(BUYER_KEY).product_id.agg(set)
    assert (
        set(recs_by_buyer.index) == train.keys()
        and (recs_by_buyer.map(len) == 10).all()
    )

    hits = baseline_hits = 0
    for buyer in train.keys() & holdout.keys():
        baseline_recs = [
            p for p in best_sellers[: 10 + len(train[buyer])] if p not in train[buyer]
        ]
        hits += bool(holdout[buyer] & recs_by_buyer[buyer])
        baseline_hits += bool(holdout[buyer].intersection(baseline_recs[:10]))
    assert hits > baseline_hits


def test_demand_forecast_beats_recent_mean_baseline(spark, data_dir, has_signal):
    forecast = forecast_demand(spark, data_dir).toPandas()
    sales = table(data_dir, "sales_wide").dropna(subset="purchased_at")
    train = sales[sales.purchased_at < "2024-12-04"]
    demand = Counter(zip(sales.product_category, sales.purchased_at.dt.date))
    days = pd.date_range("2024-12-04", "2024-12-31").date
    expected = [
        (c, day, demand[c, day]) for c in set(train.product_category) for day in days
    ]
    assert sorted(forecast.iloc[:, :3].itertuples(index=False)) == sorted(expected)
    assert forecast.forecast_units.between(0, np.inf, inclusive="left").all()
    if has_signal:
        recent_units = Counter(
            train[train.purchased_at >= "2024-11-06"].product_category
        )
        recent_mean = forecast.product_category.map(recent_units) / 28
        error = (forecast.forecast_units - forecast.actual_units).abs().sum()
        assert error < (recent_mean - forecast.actual_units).abs().sum()


def test_demand_forecast_uses_full_sales_history(spark, tmp_path):
    days = [str(day) for day in pd.date_range("2023-01-01", "2024-12-03").date]
    sales = [(day, "old" if day < "2023-11" else "new") for day in days] * 10
    bronze_dir = write_extracts(
        tmp_path,
        raw_orders=[
            dict(order_id=d, customer_id="c", order_purchase_timestamp=d) for d in days
        ],
        raw_order_items=[
            dict(order_id=day, product_id=p, seller_id="s") for day, p in sales
        ],
        raw_products=[
            dict(product_id=p, product_category_name=p) for p in ("old", "new")
        ],
    )
    means = dict(
        rows(forecast_demand(spark, bronze_dir).groupBy(1).avg("forecast_units"))
    )
    assert 2 < means["old"] < means["new"] < 8


def test_injected_anomaly_gets_highest_score(spark, tmp_path):
    ids = [f"o{n}" for n in range(200)]
    order = {"customer_id": "c", "order_purchase_timestamp": str(datetime(2024, 1, 1))}
    item = {"product_id": "p", "seller_id": "s", "freight_value": "0"}
    bronze_dir = write_extracts(
        tmp_path,
        raw_orders=[{"order_id": key, **order} for key in ids],
        raw_order_items=[
            {"order_id": k, "price": str(50 + n), **item} for n, k in enumerate(ids)
        ],
        raw_payments=[
            {
                "order_id": key,
                "payment_value": str((50 + n) * (100 if key == "o99" else 1)),
            }
            for n, key in enumerate(ids)
        ],
    )
    top = (
        order_anomalies(spark, bronze_dir)
        .sort("anomaly_score", ascending=False)
        .first()
    )
    assert (top.order_id, top.main_reason, top.reason_value) == (
        "o99",
        "overpaid_percent",
        9900,
    )


def test_all_edge_case_orders_get_anomaly_scores(spark, odd_dir):
    scored_df = order_anomalies(spark, odd_dir).toPandas()
    assert sorted(scored_df.order_id) == sorted(
        table(odd_dir, "current_orders").order_id
    )
    assert scored_df.anomaly_score.between(0, np.inf, inclusive="left").all()
