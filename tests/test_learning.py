"""Test ML models against brute-force references where an exact solution exists, and on held-out orders otherwise."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from marketmill.learning import (
    attribution,
    clustering,
    forecast,
    medians,
    order_models,
    recommendations,
)
from marketmill.plans.models import Models
from marketmill.queries import learning
from marketmill.sources.scratch import create_literal_df, materialize
from tests.compare import assert_same_rows, fetch_duckdb_rows
from tests.rows import collect_as_dict

SCORING_FILTER = "purchased_at >= DATE '2018-05-01'"
TRAINING_FILTER = "purchased_at < DATE '2018-05-01'"


def log_loss(labels, probabilities):
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


def to_column_arrays(rows):
    return [np.array(column) for column in zip(*rows)]


def test_late_delivery_risk_ranks_late_orders_higher(spark, data_dir):
    rows = learning.late_delivery_risk(spark, data_dir).collect()
    expected_labels = fetch_duckdb_rows(
        data_dir, f"SELECT order_id, is_late FROM arrived_orders WHERE {SCORING_FILTER}"
    )
    assert_same_rows([row[:2] for row in rows], expected_labels)
    _, is_late, risk = to_column_arrays(rows)
    ((base_rate,),) = fetch_duckdb_rows(
        data_dir,
        f"SELECT avg(is_late::INTEGER) FROM arrived_orders WHERE {TRAINING_FILTER}",
    )
    assert 0 < risk.min() and risk.max() < 1
    assert (risk[is_late][:, None] > risk[~is_late]).mean() >= 0.65
    assert log_loss(is_late, risk) < log_loss(is_late, base_rate)


def test_delivery_promise_meets_coverage_and_beats_constant_baseline(spark, data_dir):
    rows = learning.delivery_promise_model(spark, data_dir).collect()
    deliveries_sql = "FROM arrived_orders WHERE actual_delivery_days >= 0"
    expected_labels = fetch_duckdb_rows(
        data_dir,
        f"SELECT order_id, actual_delivery_days {deliveries_sql} AND {SCORING_FILTER}",
    )
    assert_same_rows([row[:2] for row in rows], expected_labels)
    _, actual_days, promised_days = to_column_arrays(rows)
    ((baseline_days,),) = fetch_duckdb_rows(
        data_dir,
        f"SELECT quantile_disc(actual_delivery_days, 0.9) {deliveries_sql} AND {TRAINING_FILTER}",
    )

    def quantile_loss(prediction):
        return np.where(
            actual_days > prediction,
            9 * (actual_days - prediction),
            prediction - actual_days,
        ).sum()

    assert 0.85 <= (actual_days <= promised_days).mean() <= 0.97
    assert quantile_loss(promised_days) < quantile_loss(baseline_days)


def test_low_review_risk_beats_base_rate_and_is_calibrated(spark, data_dir):
    rows = learning.low_review_risk(spark, data_dir).collect()
    reviewed_sql = "FROM arrived_orders WHERE review_score BETWEEN 1 AND 5"
    expected_labels = fetch_duckdb_rows(
        data_dir,
        f"SELECT order_id, review_score < 3 {reviewed_sql} AND {SCORING_FILTER}",
    )
    assert_same_rows([row[:2] for row in rows], expected_labels)
    _, is_low_review, risk = to_column_arrays(rows)
    ((base_rate,),) = fetch_duckdb_rows(
        data_dir,
        f"SELECT avg((review_score < 3)::INTEGER) {reviewed_sql} AND {TRAINING_FILTER}",
    )
    assert log_loss(is_low_review, risk) < log_loss(is_low_review, base_rate)
    assert risk.mean() == pytest.approx(is_low_review.mean(), abs=0.05)


def test_scoring_uses_only_purchase_time_features_and_handles_missing_data(
    spark, awkward_dir
):
    models = Models.from_folder(spark, awkward_dir)
    basket_df = order_models.with_basket(
        models.fact_orders, models.order_lines, models.dim_products
    )
    orders_df = materialize(
        order_models.with_route(basket_df, models.dim_sellers, models.dim_customers)
    )
    feature_cols = "purchased_at estimated_delivery_days seller_id seller_state customer_state distance_km weight_g"
    for training_filter in (
        "is_late IS NOT NULL AND customer_state = 'SP'",
        "is_late",
        "false",
    ):
        scored_df = order_models.fit_late_delivery_risk(
            orders_df.filter(training_filter)
        ).score(orders_df.select(feature_cols.split()), "risk")
        assert scored_df.filter("risk > 0 AND risk < 1").count() == orders_df.count()


def brute_force_ridge(shipments):
    shipment_features = [
        {("seller", seller), ("state", state)} for seller, state, _ in shipments
    ]
    features = sorted(set().union(*shipment_features))
    design = np.array(
        [
            [feature in active_features for feature in features]
            for active_features in shipment_features
        ],
        float,
    )
    days = np.array([days for _, _, days in shipments])
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(features)), design.T @ (days - days.mean())
    )
    return {
        feature: (n, pytest.approx(days.mean() + effect, abs=0.002))
        for feature, n, effect in zip(features, design.sum(0), effects)
    }


def test_attribution_matches_closed_form_ridge_solution(spark, data_dir):
    shipments_sql = """
        SELECT seller_id, customer_state, actual_delivery_days
        FROM (SELECT DISTINCT order_id, seller_id FROM fact_order_items) JOIN arrived_orders USING (order_id)
        WHERE seller_id IS NOT NULL AND customer_state IS NOT NULL AND actual_delivery_days IS NOT NULL
    """
    rows = learning.delivery_days_attribution(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in rows} == brute_force_ridge(
        fetch_duckdb_rows(data_dir, shipments_sql)
    )


def test_attribution_handles_nearly_collinear_sellers_and_states(spark):
    shipments = (
        [("a", "N", 30)] * 900 + [("b", "S", 5)] * 800 + [("a", "S", 9), ("c", "W", -2)]
    )
    shipments_df = create_literal_df(
        spark,
        shipments,
        "seller_id string, customer_state string, actual_delivery_days int",
    )
    rows = attribution.delivery_days_attribution(shipments_df).collect()
    assert {row[:2]: row[2:] for row in rows} == brute_force_ridge(shipments)


def compute_inertia_and_centroids(points, labels, weights):
    centroids = {
        label: np.average(points[labels == label], 0, weights[labels == label])
        for label in set(labels)
    }
    assigned_centroids = np.array([centroids[label] for label in labels])
    return weights @ ((points - assigned_centroids) ** 2).sum(1), assigned_centroids


def test_regional_hubs_converge_to_demand_weighted_centroids(spark, data_dir):
    rows = learning.regional_hubs(spark, data_dir).collect()
    demand_sql = "SELECT zip_code_prefix, count(*), lat, lng FROM live_orders JOIN dim_customers USING (customer_id)"
    assert_same_rows(
        [row[:4] for row in rows],
        fetch_duckdb_rows(data_dir, f"{demand_sql} WHERE lat IS NOT NULL GROUP BY ALL"),
    )
    _, order_counts, lat, lng, hub_ids, hub_lat, hub_lng = to_column_arrays(rows)
    points = np.c_[lat, lng]
    hubs = np.c_[hub_lat, hub_lng]
    inertia, centroids = compute_inertia_and_centroids(points, hub_ids, order_counts)
    distances = np.linalg.norm(points[:, None] - np.unique(hubs, axis=0), axis=2)
    assert set(hub_ids) == set(range(1, 9))
    assert np.linalg.norm(hubs - centroids, axis=1).max() < 0.05
    assert np.linalg.norm(points - hubs, axis=1) == pytest.approx(distances.min(1))
    assert (
        inertia
        <= compute_inertia_and_centroids(points, hub_ids * 0, order_counts)[0] / 4
    )


def test_customer_clusters_have_lower_inertia_than_segments(spark, data_dir):
    assignments = collect_as_dict(
        learning.customer_clusters(spark, data_dir), "customer_unique_id"
    )
    customers_sql = """
        SELECT customer_unique_id, customer_segment, recency_days, ln(order_count), ln(1 + greatest(lifetime_value, 0))
        FROM customer_metrics WHERE customer_unique_id IS NOT NULL AND recency_days IS NOT NULL
    """
    customers, segments, *features = to_column_arrays(
        fetch_duckdb_rows(data_dir, customers_sql)
    )
    assert dict(zip(customers, segments)) == {
        customer: row.customer_segment for customer, row in assignments.items()
    }
    points = np.column_stack(
        [(feature - feature.mean()) / feature.std() for feature in features]
    )
    labels = np.array([assignments[customer].cluster for customer in customers])
    weights = np.ones(len(customers))
    inertia, centroids = compute_inertia_and_centroids(points, labels, weights)
    min_distances = np.linalg.norm(
        points[:, None] - np.unique(centroids, axis=0), axis=2
    ).min(1)
    assert set(labels) == {1, 2, 3, 4, 5}
    assert inertia <= 0.9 * compute_inertia_and_centroids(points, segments, weights)[0]
    assert (
        np.isclose(np.linalg.norm(points - centroids, axis=1), min_distances).mean()
        >= 0.95
    )


@pytest.mark.parametrize("places", [0, 1, 3, 6])
def test_fits_one_centroid_per_distinct_point_up_to_k(spark, places):
    values = [0.1 * 10.0**-exponent for exponent in range(places)]
    points_df = create_literal_df(
        spark, [(x, 1.0) for x in values + values[:1] * 500], "x double, weight double"
    )
    centroids = clustering.fit_centroids(points_df, ["x"], 6, tolerance=1e-12)
    assert [x for (x,) in centroids] == pytest.approx(sorted(values))


def test_fit_centroids_handles_two_points(spark):
    points_df = create_literal_df(
        spark, [(-1, 0, 1, 1), (1, 0, -1, 1)], "x int, y int, z int, weight int"
    )
    assert clustering.fit_centroids(points_df, ["x", "y", "z"], 5, tolerance=0.01) == [
        (-1, 0, 1),
        (1, 0, -1),
    ]


def test_refine_centroids_adds_centroids_up_to_k(spark):
    points_df = create_literal_df(
        spark, [(0, 3), (4, 1), (50, 1), (52, 1), (90, 1)], "x int, weight int"
    )
    assert clustering.refine_centroids(points_df, ["x"], [(0.0,)], 3, tolerance=0) == [
        (1,),
        (51,),
        (90,),
    ]


def test_solvers_raise_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(clustering, "MAX_ITERATIONS", 1)
    monkeypatch.setattr(attribution, "MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="settled"):
        clustering.refine_centroids(
            create_literal_df(spark, [(0, 1), (9, 1)], "x int, weight int"),
            ["x"],
            [(0.0,)],
            2,
            tolerance=0,
        )
    schema = "seller_id string, customer_state string, actual_delivery_days int"
    with pytest.raises(RuntimeError, match="settled"):
        attribution.delivery_days_attribution(
            create_literal_df(spark, [("a", "N", 30), ("a", "S", 5)], schema)
        )


def find_min_mean_distance(points):
    """Minimise mean distance by coarse-to-fine grid search. The objective is convex, so refining the best cell suffices."""
    centre = points.mean()
    radius = np.abs(points - points.mean()).max()
    offsets = np.linspace(-1, 1, 9)
    for _ in range(30):
        grid = np.append(
            centre + radius * (offsets[:, None] + 1j * offsets), points[:50]
        )
        mean_distances = np.abs(grid[:, None] - points).mean(1)
        centre = grid[mean_distances.argmin()]
        radius = radius * 0.6
    return mean_distances.min()


def assert_are_geometric_medians(rows, samples, tolerance=0.01):
    points_by_prefix = defaultdict(list)
    for prefix, lat, lng in samples:
        points_by_prefix[prefix].append(complex(lat, lng))
    points_by_prefix.pop(None)
    assert {row.zip_code_prefix: row.sample_count for row in rows} == {
        key: len(points) for key, points in points_by_prefix.items()
    }
    for row in rows:
        points = np.array(points_by_prefix[row.zip_code_prefix])
        assert row.mean_distance == pytest.approx(
            np.abs(points - complex(row.lat, row.lng)).mean(), rel=1e-9, abs=0
        )
        assert row.mean_distance <= (1 + tolerance) * find_min_mean_distance(points)


def test_zip_centres_are_geometric_medians_on_sample_data(spark, data_dir):
    samples = fetch_duckdb_rows(
        data_dir, "SELECT zip_code_prefix, lat, lng FROM points_in_country"
    )
    assert_are_geometric_medians(
        learning.robust_zip_centres(spark, data_dir).collect(), samples
    )


@pytest.mark.parametrize(
    "first_step", [0.1, 3.0], ids=["usual grid", "too coarse a grid"]
)
def test_geometric_medians_handle_edge_case_geometries(spark, monkeypatch, first_step):
    monkeypatch.setattr(medians, "GRID_STEPS", (first_step, *medians.GRID_STEPS[1:]))
    rng = np.random.default_rng(4)
    geometries = {
        None: [1j],
        "coincident": [-23.1 - 46.7j] * 3,
        "nearly even": [0] * 51 + [1 + 1j] * 49,
        "triangle": [0, 1, 1j],
        "strays": [
            *(rng.normal(0, 0.001, 200) + 1j * rng.normal(0, 0.001, 200)),
            30,
            30j,
        ],
        "arc": np.exp(1j * rng.uniform(0, 4, 500)),
    }
    samples = [
        (name, complex(point).real, complex(point).imag)
        for name, points in geometries.items()
        for point in points
    ]
    points_df = create_literal_df(
        spark, samples, "zip_code_prefix string, lat double, lng double"
    )
    assert_are_geometric_medians(
        medians.geometric_medians(points_df).collect(), samples
    )


def test_forecast_beats_naive_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    weekly_units_sql = """
        SELECT category, date_trunc('week', purchase_date)::DATE, count(*)
        FROM live_lines JOIN dim_products USING (product_id) WHERE purchase_date IS NOT NULL GROUP BY ALL
    """
    units = Counter(
        {
            (category, week): n
            for category, week, n in fetch_duckdb_rows(data_dir, weekly_units_sql)
        }
    )
    forecast_start = date(2018, 7, 30)
    expected_keys = {
        (category, forecast_start + timedelta(weeks=n))
        for category, week in units
        if week < forecast_start
        for n in range(4)
    }
    rows = learning.category_demand_forecast(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows], [(*key, units[key]) for key in expected_keys]
    )
    assert min(row.forecast_units for row in rows) >= 0
    naive_error = sum(
        abs(row.actual_units - units[row.category, forecast_start - timedelta(weeks=1)])
        for row in rows
    )
    assert sum(abs(row.actual_units - row.forecast_units) for row in rows) < naive_error


def test_forecast_extrapolates_trend_without_data_leakage(spark):
    forecast_start = date(2018, 7, 30)
    products_df = create_literal_df(
        spark, [("p", "art")], "product_id string, category string"
    )
    history = [
        ("p", "delivered", forecast_start - timedelta(weeks=lag))
        for lag in range(1, 60)
        for _ in range(200 - 3 * lag)
    ]

    def predict(rows):
        lines_df = create_literal_df(
            spark, rows, "product_id string, order_status string, purchase_date date"
        )
        return collect_as_dict(
            forecast.category_demand_forecast(lines_df, products_df, forecast_start),
            "week_start",
            "forecast_units",
        )

    predicted = predict(history)
    assert predicted == pytest.approx(
        {forecast_start + timedelta(weeks=n): 200 + 3 * n for n in range(4)}, abs=1
    )
    assert predict(
        history + [("p", "delivered", forecast_start)] * 999
    ) == pytest.approx(predicted)


def test_forecast_adapts_to_level_shift_in_one_category(spark):
    forecast_start = date(2018, 7, 30)
    rng = random.Random(3)
    weekly_units = {
        "rising": [100] * 4 + [2] * 56,
        "steady": [rng.randrange(100, 500) for _ in range(60)],
    }
    history = [
        (category, "delivered", forecast_start - timedelta(weeks=lag))
        for category, units_newest_first in weekly_units.items()
        for lag, units in enumerate(units_newest_first, start=1)
        for _ in range(units)
    ]
    lines_df = create_literal_df(
        spark, history, "product_id string, order_status string, purchase_date date"
    )
    products_df = create_literal_df(
        spark, zip(weekly_units, weekly_units), "product_id string, category string"
    )
    rising_rows = (
        forecast.category_demand_forecast(lines_df, products_df, forecast_start)
        .filter("category = 'rising'")
        .collect()
    )
    assert [row.forecast_units for row in rising_rows] == pytest.approx(
        [100] * 4, abs=5
    )


def make_purchases_with_preferences(n_customers):
    """Generate purchases where each customer prefers one category and lower-numbered products are more popular."""
    rng = random.Random(8)
    purchases = []
    for customer_index in range(n_customers):
        preferred_category = rng.randrange(8)
        categories = [
            preferred_category if rng.random() < 0.8 else rng.randrange(8)
            for _ in range(4 if customer_index else 300)
        ]
        purchases += [
            (f"u{customer_index}", f"p{n}-{int(rng.expovariate(0.2))}", f"c{n}")
            for n in categories
        ]
    return list(dict.fromkeys(purchases))


def collect_recommendations(spark, purchases, customers, **options):
    purchases_df = create_literal_df(
        spark,
        purchases,
        "customer_unique_id string, product_id string, category string",
    )
    audience_df = create_literal_df(
        spark, [(customer,) for customer in customers], "customer_unique_id string"
    )
    return recommendations.recommend(purchases_df, audience_df, **options).collect()


def test_recommendations_match_brute_force_scoring(spark):
    purchases = make_purchases_with_preferences(60)
    customers = ["u0", "u1", "u2", "u3", "newcomer"]
    item_counts = Counter(row[1:] for row in purchases)
    category_counts = Counter(row[2] for row in purchases)
    expected = []
    for customer in customers:
        purchased_items = [row[1:] for row in purchases if row[0] == customer]
        category_affinity = Counter(category for _, category in purchased_items)
        scores = {
            item: n
            * (
                category_affinity[item[1]] / category_counts[item[1]]
                + 4 / len(purchases)
            )
            / (len(purchased_items) + 4)
            for item, n in item_counts.items()
            if item not in purchased_items
        }
        top_items = sorted(scores, key=lambda item: (-scores[item], item))[:5]
        expected += [
            (customer, rank, *item, scores[item])
            for rank, item in enumerate(top_items, start=1)
        ]
    assert_same_rows(
        collect_recommendations(spark, purchases, [*customers, None], crowd_weight=4.0),
        expected,
    )


def test_recommendations_beat_popularity_baseline_on_held_out_purchases(spark):
    purchases = make_purchases_with_preferences(300)
    held_out = {row[0]: row for row in purchases}
    training_rows = [row for row in purchases if row != held_out[row[0]]]

    def count_hits(**options):
        recs = collect_recommendations(spark, training_rows, held_out, **options)
        return sum(
            held_out[rec.customer_unique_id][1] == rec.product_id for rec in recs
        )

    assert count_hits() > 2 * count_hits(crowd_weight=1e9)


def test_recommends_five_unpurchased_products_per_gold_customer(spark, data_dir):
    recs = learning.gold_recommendations(spark, data_dir).collect()
    gold_customers = fetch_duckdb_rows(
        data_dir,
        "SELECT customer_unique_id FROM customer_metrics WHERE customer_segment = 'gold'",
    )
    purchases_sql = "SELECT customer_unique_id, product_id FROM fact_order_items JOIN stg_customers USING (customer_id)"
    assert_same_rows(
        [row[:2] for row in recs],
        [
            (customer, rank)
            for (customer,) in gold_customers
            if customer
            for rank in range(1, 6)
        ],
    )
    assert not {(row.customer_unique_id, row.product_id) for row in recs} & set(
        fetch_duckdb_rows(data_dir, purchases_sql)
    )
