"""Tests for the business reports against hand-computed expected results."""

from datetime import date
from decimal import Decimal
from unittest.mock import Mock

import pytest

from shoplake.analytics.reports import conversion, margins, queries, segments, touches
from shoplake.operators import ordered
from shoplake.operators.cleaning import clean_products
from tests.support import (
    at,
    at_minute,
    to_multiset,
    data_dir,
    collect_by_key,
    make_raw_table,
    get_physical_plan,
)


def make_clean_products(spark, *prices_and_costs):
    rows = [
        {"product_id": n, "base_price": price, "cost_price": cost and Decimal(cost)}
        for n, (price, cost) in enumerate(prices_and_costs, start=1)
    ]
    return clean_products(make_raw_table(spark, "products", rows))


def build_conversion_report(spark, actions_by_product, product_categories):
    events = [
        {"product_id": product, "action": a}
        for product, actions in actions_by_product.items()
        for a in actions
    ]
    products = [
        {"product_id": product, "category_id": category}
        for product, category in product_categories
    ]
    return conversion.conversion_by_category(
        make_raw_table(spark, "clickstream", events),
        make_raw_table(spark, "products", products),
    )


def make_user_journey(spark, *touchpoints):
    """Build one user's events from (minute, channel) pairs, using each pair's index as its product ID."""
    rows = [
        {
            "user_id": 1,
            "product_id": n,
            "timestamp": at_minute(minute),
            "channel_id": channel,
        }
        for n, (minute, channel) in enumerate(touchpoints)
    ]
    return make_raw_table(spark, "clickstream", rows)


def test_conversion_counts_events_and_may_be_null_or_above_100(spark):
    actions = {
        1: ["view"] * 3 + ["purchase"],
        2: ["view", "purchase", "purchase"],
        3: ["purchase"],
        4: ["View", "purchase ", None],
        99: ["view"],
        None: ["view"],
    }
    report = build_conversion_report(
        spark, actions, [(1, 1), (2, 2), (3, None), (4, 4), (5, 5), (None, 6)]
    )
    assert set(to_multiset(report)) == {
        (1, 3, 1, 33.33),
        (2, 1, 2, 200.0),
        (None, 0, 1, None),
        (4, 0, 0, None),
    }


def test_duplicate_product_rows_multiply_event_counts(spark):
    report = build_conversion_report(
        spark, {1: ["view", "view", "purchase"]}, [(1, 7), (1, 7), (1, 8)]
    )
    assert collect_by_key(report, "category_id", "views", "purchases") == {
        7: (4, 2),
        8: (2, 1),
    }


def test_tied_categories_are_ranked_by_id_with_nulls_last(spark):
    categories = [None, 6, 5, 4, 3, 2]
    actions = dict.fromkeys(range(6), ["view", "purchase"]) | {6: ["purchase"]}
    top_categories = conversion.top_converting_categories(
        build_conversion_report(spark, actions, enumerate([*categories, 1]))
    )
    assert collect_by_key(top_categories, "place", "category_id") == {
        1: 2,
        2: 3,
        3: 4,
        4: 5,
        5: 6,
    }


def test_purchase_with_null_session_counts_toward_value_but_not_frequency(spark):
    sessions = {1: ["s"] * 4, 2: ["s", "t", "u", None]}
    rows = [
        {"user_id": user, "action": "purchase", "session_id": s}
        for user in sessions
        for s in sessions[user]
    ]
    report = segments.purchase_segments(
        make_raw_table(spark, "clickstream", [*rows, {"user_id": 3, "action": "view"}])
    )
    assert set(to_multiset(report)) == {(1, 4, 400, "VIP"), (2, 3, 400, "Standard")}


def test_rfm_segment_thresholds_are_exclusive(spark):
    customers = {
        1: (6, Decimal("1000.01")),
        2: (6, Decimal(1000)),
        3: (5, Decimal(9000)),
        4: (2, Decimal(9000)),
        None: (6, None),
    }
    rows = [
        {
            "order_id": n,
            "user_id": user,
            "order_date": at(days=n, hours=23),
            "total_amount": None if n else total,
        }
        for user, (num_orders, total) in customers.items()
        for n in range(num_orders)
    ]
    report = segments.rfm_segments(
        make_raw_table(spark, "shop_orders", rows), as_of=date(2026, 3, 6)
    )
    assert collect_by_key(report, "user_id", "recency", "customer_segment") == {
        1: (-1, "VIP"),
        2: (-1, "Loyal"),
        3: (0, "Loyal"),
        4: (3, "Standard"),
        None: (-1, "Loyal"),
    }


def test_price_of_500_or_null_is_classified_as_normal(spark):
    products = make_clean_products(
        spark, ("499.99", "400"), ("499.995", "300"), ("ask us", "1")
    )
    assert collect_by_key(
        margins.promotion_impact(products), "is_promo", "avg_profit"
    ) == {"Discounted": 99.99, "Normal": 200}


def test_inventory_status_uses_rounded_dsi(spark):
    products = make_clean_products(
        spark,
        ("100.40", "73"),
        ("100.60", "73"),
        ("10", "0"),
        ("10", None),
        ("-1", "2"),
    )
    report = margins.inventory_health(products)
    assert collect_by_key(report, "product_id", "dsi", "status") == {
        1: (100, "Healthy"),
        2: (101, "Slow-moving"),
        3: (None, "Healthy"),
        4: (None, "Healthy"),
        5: (-37, "Healthy"),
    }
    assert collect_by_key(
        margins.slowest_products(report, k=4), "place", "product_id"
    ) == {1: 2, 2: 1, 3: 5, 4: 3}


def test_attribution_lists_every_channel_unless_final_is_set(spark):
    events = make_user_journey(spark, (0, None), (1, 2), (2, 1), (3, 3), (4, 1))
    assert to_multiset(touches.touch_attribution(events)) == {
        (1, 2, 2): 1,
        (1, 2, 1): 1,
        (1, 2, 3): 1,
    }
    assert to_multiset(touches.touch_attribution(events, final=True)) == {(1, 2, 1): 1}


@pytest.mark.parametrize(("tiebreak", "first"), [((), 1), (("product_id",), 2)])
def test_simultaneous_touches_are_ordered_by_tiebreak_then_channel(
    spark, tiebreak, first
):
    events = make_user_journey(spark, (0, 2), (0, 1))
    attributed_df = touches.running_last_touch(
        touches.first_touch(events, tiebreak), tiebreak
    )
    expected = {(1, first, 1): 1, (1, first, 2): 1}
    assert (
        to_multiset(touches.touch_attribution(events, tiebreak))
        == to_multiset(touches.distinct_touches(attributed_df))
        == expected
    )


def test_event_attribution_ignores_future_touches(spark):
    events = make_user_journey(
        spark, (None, None), (0, None), (5, 4), (5, None), (5, 6), (6, None), (9, 1)
    )
    assert collect_by_key(
        touches.event_touches(events), "product_id", "first_touch", "last_touch"
    ) == dict(
        enumerate([(None, None), (None, None), (4, 4), (4, 6), (4, 6), (4, 6), (4, 1)])
    )


def test_touch_with_null_timestamp_sorts_first(spark):
    events = make_user_journey(spark, (None, None), (None, 9), (0, 1))
    assert collect_by_key(
        touches.event_touches(events), "product_id", "first_touch", "last_touch"
    ) == dict(enumerate([(9, 9), (9, 9), (9, 1)]))


def test_reports_use_column_pruning_and_predicate_pushdown(spark):
    plan = get_physical_plan(queries.conversion_by_category(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<user_id:bigint,product_id:bigint,action:string>" in plan
    assert "ReadSchema: struct<product_id:bigint,category_id:bigint>" in plan
    assert "EqualTo(action,purchase)" in get_physical_plan(
        queries.purchase_segments(spark, data_dir("sf0.001"))
    )


@pytest.mark.usefixtures("large_scale")
def test_hot_key_attribution_profiles_skew_once_and_scans_twice(
    spark, hostile_dir, monkeypatch
):
    monkeypatch.setattr(
        ordered, "find_hot_levels", profiler_spy := Mock(wraps=ordered.find_hot_levels)
    )
    plan = get_physical_plan(queries.event_touches(spark, hostile_dir))
    assert (profiler_spy.call_count, plan.count("FileScan"), plan.count("Join")) == (
        1,
        2,
        0,
    )
    assert (
        get_physical_plan(queries.distinct_touches(spark, hostile_dir)).count(
            "FileScan"
        )
        == 1
    )
