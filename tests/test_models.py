"""Tests for the models: holdout accuracy, data leakage past the training cutoff, and edge cases."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.analytics.sales.lines import daily_category_units
from shoplake.functions.times import timestamp_ntz_literal
from shoplake.models import queries, recommendations
from shoplake.models.clusters import RFM_MEASURES, rfm_clusters
from shoplake.models.demand import category_demand_forecast, forecast_series
from shoplake.models.propensity import session_purchase_propensity
from shoplake.models.recommendations import product_recommendations
from shoplake.models.repeat_orders import repeat_order_prediction
from shoplake.models.uplift import promotion_uplift_model
from shoplake.operators.versions import current_rows
from shoplake.periods import FORECAST_START, LAST_MONTH_START, TRAINING_CUTOFF
from shoplake.session import create_local_dataframe
from shoplake.sources.raw import read_table, read_tables
from tests.support import (
    assert_same_rows,
    at,
    to_multiset,
    data_dir,
    collect_by_key,
    make_raw_table,
    run_duckdb_sql,
)


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def compute_roc_auc(scores_pdf, label_col):
    num_positive = scores_pdf[label_col].sum()
    rank_sum = scores_pdf.probability.rank()[scores_pdf[label_col]].sum()
    return (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * (len(scores_pdf) - num_positive)
    )


def test_propensity_ranks_holdout_sessions_without_label_leakage(spark, folder):
    scores_df = queries.session_purchase_propensity(spark, folder)
    expected_sql = """SELECT session_id, count(*) FILTER (action = 'purchase') > 0 AS purchased FROM clickstream
                  WHERE session_id IS NOT NULL AND timestamp IS NOT NULL
                  GROUP BY session_id HAVING min(timestamp) >= TIMESTAMP '2026-05-01'"""
    assert_same_rows(
        scores_df.drop("probability").toArrow(), run_duckdb_sql(folder, expected_sql)
    )
    scores_pdf = scores_df.toPandas()
    assert scores_pdf.probability.between(0, 1).all()
    assert compute_roc_auc(scores_pdf, "purchased") >= 0.62
    assert scores_pdf.probability.mean() == pytest.approx(
        scores_pdf.purchased.mean(), abs=0.05
    )

    events = read_table(spark, folder, "clickstream").join(
        scores_df.drop("probability"), "session_id", "left"
    )
    masked_df = events.withColumn(
        "action", F.when(F.col("purchased").isNull(), F.col("action"))
    ).drop("purchased")
    masked_scores = collect_by_key(
        session_purchase_propensity(masked_df, TRAINING_CUTOFF),
        "session_id",
        "probability",
    )
    assert masked_scores == pytest.approx(
        collect_by_key(scores_df, "session_id", "probability"), abs=1e-6
    )


def test_propensity_scores_sessions_without_training_data(spark):
    events = make_raw_table(
        spark, "clickstream", [{"session_id": "new", "timestamp": at(days=1)}]
    )
    assert to_multiset(session_purchase_propensity(events, at().date())) == {
        ("new", False, 0.5): 1
    }


def test_repeat_orders_are_predicted_without_target_month_leakage(spark, folder):
    scores_df = queries.repeat_order_prediction(spark, folder)
    expected_sql = """SELECT user_id, count(*) FILTER (order_date < TIMESTAMP '2026-06-01') AS prior_orders,
                          count(*) FILTER (date_trunc('month', order_date) = DATE '2026-06-01') > 0 AS ordered_again
                   FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders
                         ORDER BY updated_at DESC NULLS LAST, arrived_at DESC)
                   WHERE user_id IS NOT NULL GROUP BY user_id HAVING prior_orders > 0"""
    assert_same_rows(
        scores_df.drop("probability").toArrow(), run_duckdb_sql(folder, expected_sql)
    )
    scores_pdf = scores_df.toPandas()
    assert scores_pdf.probability.between(0, 1).all()
    assert compute_roc_auc(scores_pdf, "ordered_again") >= 0.75
    assert scores_pdf.probability.mean() == pytest.approx(
        scores_pdf.ordered_again.mean(), abs=0.05
    )

    orders = current_rows(read_table(spark, folder, "shop_orders"), "order_id")
    pre_cutoff_scores_df = repeat_order_prediction(
        orders.where(F.col("order_date") < timestamp_ntz_literal(LAST_MONTH_START)),
        LAST_MONTH_START,
    )
    assert collect_by_key(
        pre_cutoff_scores_df, "user_id", "probability"
    ) == pytest.approx(collect_by_key(scores_df, "user_id", "probability"), abs=1e-6)


def test_clusters_are_compact_and_converged(spark, folder):
    customers = queries.rfm_clusters(spark, folder).toPandas()
    features = np.log1p(
        customers[list(RFM_MEASURES)].astype(float).clip(lower=0).to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = customers.cluster_no.to_numpy() - 1
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [features[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.4 * (features**2).sum()
    )
    assert list(centroids[:, 2]) == sorted(centroids[:, 2], reverse=True)


@pytest.mark.parametrize(
    "amounts", [["5"], ["-5", "7"], ["1", "9000", "9000.01", "9000.02"]]
)
def test_up_to_k_distinct_points_get_separate_clusters(spark, amounts):
    rows = [
        {
            "order_id": n,
            "user_id": n,
            "order_date": at(),
            "total_amount": Decimal(amount),
        }
        for n, amount in enumerate(amounts[:2] * 200 + amounts)
    ]
    assignments = set(
        to_multiset(
            rfm_clusters(make_raw_table(spark, "shop_orders", rows), date(2026, 7, 1)),
            "monetary",
            "cluster_no",
        )
    )
    assert assignments == {
        (Decimal(amount), cluster)
        for cluster, amount in enumerate(reversed(amounts), start=1)
    }


def test_recommendations_exclude_seen_products_and_beat_popularity_baseline(
    spark, folder
):
    interactions_sql = """SELECT DISTINCT timestamp >= TIMESTAMP '2026-05-01', user_id, product_id FROM clickstream
                      WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND timestamp IS NOT NULL
                        AND action IN ('view', 'add_to_cart', 'purchase')"""
    train = defaultdict(set)
    holdout = defaultdict(set)
    for is_holdout, user, product in (
        row.values() for row in run_duckdb_sql(folder, interactions_sql).to_pylist()
    ):
        (holdout if is_holdout else train)[user].add(product)
    popularity = Counter(product for products in train.values() for product in products)
    eligible_products = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )[10:]

    recs_by_user = (
        queries.product_recommendations(spark, folder)
        .toPandas()
        .sort_values("place")
        .groupby("user_id")
    )
    assert recs_by_user.groups.keys() == train.keys()
    hits = baseline_hits = 0
    for user, recs_pdf in recs_by_user:
        candidates = [
            product for product in eligible_products if product not in train[user]
        ]
        assert list(recs_pdf.place) == list(range(1, min(5, len(candidates)) + 1))
        assert recs_pdf.product_id.is_unique and set(recs_pdf.product_id) <= set(
            candidates
        )
        assert recs_pdf.score.is_monotonic_decreasing
        hits += bool(holdout[user] & set(recs_pdf.product_id))
        baseline_hits += bool(holdout[user] & set(candidates[:5]))
    assert hits > 1.2 * baseline_hits


@pytest.mark.usefixtures("large_scale")
def test_recommends_all_unseen_products_when_fewer_than_k_remain(spark):
    seen = [(1, product) for product in range(60) if product not in (0, 31, 59)]
    seen += [(100 + product, product) for product in range(60)]
    rows = [
        {"user_id": user, "product_id": product, "timestamp": at(), "action": "view"}
        for user, product in seen
    ]
    recs_df = product_recommendations(
        make_raw_table(spark, "clickstream", rows), date(2026, 7, 1)
    )
    assert collect_by_key(recs_df.where("user_id = 1"), "place", "product_id") == {
        1: 0,
        2: 31,
        3: 59,
    }
    assert to_multiset(recs_df, "user_id") == {(1,): 3} | {
        (100 + product,): 5 for product in range(60)
    }


def test_forecast_beats_seasonal_naive_baseline(spark, folder):
    sales = daily_category_units(
        *read_tables(spark, folder, "shop_orders", "order_items", "products")
    )
    units = Counter(
        {
            (category, day): sold
            for category, day, sold in sales.collect()
            if category is not None
        }
    )
    forecast = queries.category_demand_forecast(spark, folder).toPandas()
    keys = list(zip(forecast.category_id, forecast.sale_date, strict=True))
    categories = {category for category, day in units if day < FORECAST_START}
    assert sorted(keys) == [
        (c, FORECAST_START + timedelta(n))
        for c in sorted(categories)
        for n in range(28)
    ]
    assert list(forecast.actual_units) == [units[key] for key in keys]

    baseline = [
        units[c, FORECAST_START + timedelta((day - FORECAST_START).days % 7 - 7)]
        for c, day in keys
    ]
    assert (forecast.forecast_units >= 0).all()
    assert np.linalg.norm(
        forecast.forecast_units - forecast.actual_units
    ) < 0.8 * np.linalg.norm(baseline - forecast.actual_units)
    assert forecast.forecast_units.sum() == pytest.approx(
        forecast.actual_units.sum(), rel=0.2
    )


def test_rows_after_cutoff_do_not_affect_forecast_or_recommendations(spark):
    table_names = ("shop_orders", "order_items", "products", "clickstream")
    orders, order_items, products, events = read_tables(
        spark, data_dir("sf0.001"), *table_names
    )
    orders = current_rows(orders, "order_id")
    forecasts = (
        category_demand_forecast(input_df, order_items, products, FORECAST_START)
        .drop("actual_units")
        .toArrow()
        for input_df in (
            orders,
            orders.where(F.col("order_date") < timestamp_ntz_literal(FORECAST_START)),
        )
    )
    assert_same_rows(*forecasts)
    recs = (
        product_recommendations(input_df, TRAINING_CUTOFF).toArrow()
        for input_df in (
            events,
            events.where(F.col("timestamp") < timestamp_ntz_literal(TRAINING_CUTOFF)),
        )
    )
    assert_same_rows(*recs)


def test_forecast_series_captures_weekly_seasonality(spark):
    def run_forecast(history, horizon_days):
        sales = create_local_dataframe(
            spark, enumerate(history[::-1].tolist(), start=1), "age int, units double"
        )
        return forecast_series(sales, horizon_days)[0]

    weekly_pattern = np.array([5.0, 4, 4, 5, 6, 9, 8])
    assert run_forecast(np.tile(weekly_pattern, 20)[3:], 14) == pytest.approx(
        np.tile(weekly_pattern, 2), rel=0.05
    )
    assert run_forecast(np.array([3.0]), 2) == pytest.approx([3, 3])
    assert (run_forecast(np.linspace(100, 0, 60), 28) >= 0).all()


def test_forecast_uses_full_three_year_history(spark):
    ages = range(1, 1096)
    orders = [{"order_id": age, "order_date": at(days=-age)} for age in ages]
    order_items = [
        {
            "order_item_id": age,
            "order_id": age,
            "product_id": 1 + (age > 1000),
            "quantity": 10,
        }
        for age in ages
    ]
    products = [{"product_id": n, "category_id": n} for n in (1, 2)]
    tables = (
        make_raw_table(spark, "shop_orders", orders),
        make_raw_table(spark, "order_items", order_items),
        make_raw_table(spark, "products", products),
    )
    forecast = collect_by_key(
        category_demand_forecast(*tables, at().date(), days=1),
        "category_id",
        "forecast_units",
    )
    assert forecast[1] == pytest.approx(10, rel=0.001) and 0 < forecast[2] < 0.001


def test_all_200_equally_likely_transitions_can_be_recommended(spark):
    # Products with IDs >= 1000 are more popular than products 1-200, but have no transitions from product 0.
    paths = {user: [0, user] for user in range(1, 201)} | {
        user: [1000 + user % 50] for user in range(2000, 2150)
    }
    rows = [
        {
            "user_id": user,
            "product_id": product,
            "timestamp": at(minutes=minute),
            "action": "view",
        }
        for user, path in (paths | {9999: [0]}).items()
        for minute, product in enumerate(path)
    ]
    recs_df = product_recommendations(
        make_raw_table(spark, "clickstream", rows + rows[-1:] * 50),
        date(2026, 7, 1),
        250,
        0,
    )
    scores = collect_by_key(recs_df.where("user_id = 9999"), "product_id", "score")
    assert all(
        scores[product] > np.log(52) * (0.24 / 205 + 0.3 / (51 + product))
        for product in range(1, 201)
    )


def test_recommends_unseen_product_ranked_below_many_seen_neighbors(spark):
    paths = {user: [0, user] for user in range(1, 31)} | {
        99: [0] * 9 + list(range(1, 30))
    }
    paths |= {user: [500] for user in range(100, 103)}
    rows = [
        {
            "user_id": user,
            "product_id": product,
            "timestamp": at(minutes=minute),
            "action": "purchase",
        }
        for user, path in paths.items()
        for minute, product in enumerate(path)
    ]
    recs_df = product_recommendations(
        make_raw_table(spark, "clickstream", rows), date(2026, 7, 1), k=2, skip_top=0
    )
    scores = collect_by_key(recs_df.where("user_id = 99"), "product_id", "score")
    assert (
        scores.keys() == {500, 30}
        and scores[30] > np.log(28) * (0.24 / 36 + 0.3 / 32) > 1 / 32
    )


def test_low_affinity_candidates_are_pruned_before_ranking(spark, monkeypatch):
    # Each user moves from product 0 to a different product, so all 100 affinities score below the popularity fallback.
    rows = [
        {
            "user_id": user,
            "product_id": product,
            "timestamp": at(minutes=minute),
            "action": "view",
        }
        for user in range(1, 101)
        for minute, product in enumerate([0, user])
    ]
    candidate_counts = []
    original_best_unknown = recommendations._best_unknown

    def count_candidates(candidates_df, seen_df, k):
        candidate_counts.append(candidates_df.count())
        return original_best_unknown(candidates_df, seen_df, k)

    monkeypatch.setattr(recommendations, "_best_unknown", count_candidates)
    recs_df = product_recommendations(
        make_raw_table(spark, "clickstream", rows), date(2026, 7, 1), skip_top=1
    )
    assert to_multiset(recs_df, "user_id", "place", "product_id") == {
        (user, rank, rank + (rank >= user)): 1
        for user in range(1, 101)
        for rank in range(1, 6)
    }
    assert sum(candidate_counts) < 15 * 100


def test_uplift_controls_for_seasonality_trend_and_overlapping_promotions(spark):
    rng = random.Random(6)
    start_date = at().date()
    num_days = 84
    promotions = {
        1: (1, range(28, 42)),
        2: (None, range(35, 56)),
        3: (2, range(75, 77)),
    }
    orders, order_items, redemptions = [], [], []
    for day, user, product in (
        (d, u, p) for d in range(num_days) for u in (1, None) for p in (1, 2, 3)
    ):
        # Only the first promotion has an effect: it doubles demand, and only for the registered customer.
        has_uplift = user == 1 and product == 1 and day in promotions[1][1]
        demand = (
            100
            * 1.005**day
            * (1.5 if day % 7 >= 5 else 1)
            * (2 if has_uplift else 1)
            * rng.uniform(0.97, 1.03)
        )
        order_id = len(orders)
        orders.append(
            {"order_id": order_id, "user_id": user, "order_date": at(days=day)}
        )
        item = {
            "order_id": order_id,
            "product_id": product,
            "quantity": 1,
            "unit_price": Decimal(10),
        }
        order_items += [
            item | {"order_item_id": 1000 * order_id + n} for n in range(round(demand))
        ]
        if has_uplift:
            redemptions.append((order_id, 1, Decimal(100), at()))

    promotion_rows = [
        (
            promotion_id,
            category,
            start_date + timedelta(active_days[0]),
            start_date + timedelta(active_days[-1]),
        )
        for promotion_id, (category, active_days) in promotions.items()
    ]
    uplift_df = promotion_uplift_model(
        create_local_dataframe(
            spark,
            promotion_rows,
            "promotion_id long, category_id long, start_date date, end_date date",
        ),
        create_local_dataframe(
            spark,
            redemptions,
            "order_id long, promotion_id long, discount_amount decimal, updated_at timestamp_ntz",
        ),
        make_raw_table(spark, "shop_orders", orders),
        make_raw_table(spark, "order_items", order_items),
        make_raw_table(
            spark,
            "products",
            [
                {"product_id": n, "category_id": n, "cost_price": Decimal(6)}
                for n in (1, 2, 3)
            ],
        ),
        create_local_dataframe(
            spark,
            [(1, date(2020, 1, 1), at())],
            "user_id long, signup_date date, updated_at timestamp_ntz",
        ),
    )
    effects = {
        (row.promotion_id, row.customer_kind): row for row in uplift_df.collect()
    }
    treatment_effect = effects.pop((1, "veteran"))
    assert treatment_effect.demand_lift_pct == pytest.approx(100, abs=8)
    assert treatment_effect.extra_profit == pytest.approx(
        treatment_effect.lines / 2 * 4 - 14 * 100, rel=0.08
    )
    assert [row.demand_lift_pct for row in effects.values()] == pytest.approx(
        [0] * 5, abs=5
    )


@pytest.mark.parametrize(
    "model",
    [
        queries.session_purchase_propensity,
        queries.repeat_order_prediction,
        queries.rfm_clusters,
        queries.category_demand_forecast,
        queries.promotion_uplift_model,
    ],
)
def test_null_inputs_do_not_produce_null_outputs(spark, hostile_dir, model):
    result_pdf = model(spark, hostile_dir).toPandas()
    assert len(result_pdf) and result_pdf.notna().all(axis=None)
