"""Boundary tests for the analytics queries, with hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from shoplake.analytics.customers.households import linked_user_groups
from shoplake.analytics.customers.retention import rolling_active_users
from shoplake.analytics.customers.rfm import rfm_quintile_scores
from shoplake.analytics.marketing.attribution import (
    multi_touch_credit,
    order_touch_attribution,
)
from shoplake.analytics.quality.clients import burst_traffic_users
from shoplake.analytics.sales.baskets import products_bought_together
from shoplake.analytics.sales.prices import product_price_history
from shoplake.analytics.sales.revenue import product_abc_classes
from shoplake.analytics.stock.history import daily_warehouse_stock
from shoplake.analytics.traffic.carts import cart_abandonment
from shoplake.analytics.traffic.conversion import conversion_at_event_time
from shoplake.analytics.traffic.sessions import session_funnel
from shoplake.session import create_local_dataframe
from tests.support import at, to_multiset, collect_by_key, make_raw_table

ADD_TO_CART = "add_to_cart"


def make_table_from_tuples(spark, table, columns, rows, **constants):
    return make_raw_table(
        spark,
        table,
        [dict(zip(columns.split(), row, strict=True)) | constants for row in rows],
    )


def test_cart_conversion_window_is_24_hours_with_inclusive_bounds(spark):
    purchases = {
        1: at(hours=5),
        2: at(hours=29),
        3: at(hours=29, microseconds=1),
        4: at(hours=5, microseconds=-1),
    }
    rows = [(product, ADD_TO_CART, at(hours=5)) for product in purchases] * 2
    rows += [
        (product, "purchase", timestamp) for product, timestamp in purchases.items()
    ]
    report = cart_abandonment(
        make_table_from_tuples(
            spark, "clickstream", "product_id action timestamp", rows, user_id=1
        )
    )
    assert collect_by_key(report, "product_id", "carts", "abandoned") == {
        1: (1, 0),
        2: (1, 0),
        3: (1, 1),
        4: (1, 1),
    }


def test_funnel_steps_count_only_in_order(spark):
    sessions = {
        1: [("view", 0), (ADD_TO_CART, 0), ("purchase", 0)],
        2: [(ADD_TO_CART, 0), ("view", 1), ("purchase", 2), (ADD_TO_CART, 3)],
        3: [(ADD_TO_CART, 0), ("view", 1), ("purchase", 2)],
        None: [(ADD_TO_CART, 0), ("purchase", 1)],
    }
    rows = [
        (str(key), key, action, at(minutes=minute))
        for key, steps in sessions.items()
        for action, minute in steps
    ]
    funnel = session_funnel(
        make_table_from_tuples(
            spark, "clickstream", "session_id channel_id action timestamp", rows
        )
    )
    step_counts = collect_by_key(funnel, "channel_id", "viewed", "carted", "purchased")
    assert step_counts == {1: (1, 1, 1), 2: (1, 1, 0), 3: (1, 0, 0), None: (0, 0, 0)}


def test_burst_window_spans_hour_boundary_and_excludes_lower_bound(spark):
    rows = [
        (at(seconds=second),) for second in (-40, -39.5, -1, 20, 20, 200, 200, 200, 200)
    ]
    report = burst_traffic_users(
        make_table_from_tuples(spark, "clickstream", "timestamp", rows, user_id=1),
        min_events=4,
    )
    assert to_multiset(report) == {(1, 9, 4, at(seconds=20), True): 1}


def test_order_attribution_lookback_is_30_days_with_inclusive_bounds(spark):
    touches = [
        (at(microseconds=-1), 9),
        (at(), 4),
        (at(), 3),
        (at(), 3),
        (at(days=30), 5),
        (at(days=30), 6),
    ]
    touches.append((at(days=30, microseconds=1), 8))
    orders = [
        (1, 1, at(days=30)),
        (2, 1, at(days=90)),
        (3, None, at(days=30)),
        (4, 1, None),
    ]
    report = order_touch_attribution(
        make_table_from_tuples(
            spark, "shop_orders", "order_id user_id order_date", orders
        ),
        make_table_from_tuples(
            spark, "clickstream", "timestamp channel_id", touches, user_id=1
        ),
    )
    actual = collect_by_key(report, "order_id", "touches", "first_touch", "last_touch")
    assert actual == {1: (4, 3, 6)} | dict.fromkeys([2, 3, 4], (0, None, None))


def test_time_decay_credit_has_seven_day_half_life(spark):
    rows = [
        (at(days=-31), 3, "view"),
        (at(days=-7), 1, "view"),
        (at(), 2, "purchase"),
        (at(days=1), 3, "view"),
    ]
    credit = multi_touch_credit(
        make_table_from_tuples(
            spark, "clickstream", "timestamp channel_id action", rows * 2, user_id=1
        )
    )
    assert collect_by_key(credit, "channel_id", "touches", "linear_credit") == {
        1: (1, 0.5),
        2: (1, 0.5),
    }
    assert collect_by_key(credit, "channel_id", "decay_credit") == pytest.approx(
        {1: 1 / 3, 2: 2 / 3}
    )


def test_rolling_active_user_windows_include_days_without_events(spark):
    rows = [
        (1, at()),
        (2, at(days=6)),
        (2, at(days=7)),
        (3, at(days=27)),
        (3, at(days=28)),
    ]
    report = rolling_active_users(
        make_table_from_tuples(spark, "clickstream", "user_id timestamp", rows)
    )
    expected = {
        0: (1, 1, 1, 1),
        6: (1, 1, 2, 2),
        7: (0, 1, 1, 2),
        27: (1, 1, 1, 3),
        28: (0, 1, 1, 2),
    }
    assert to_multiset(report) == {
        (at(days=day).date(), *counts): 1 for day, counts in expected.items()
    }


def test_rfm_ties_get_equal_scores(spark):
    amounts = [None, 10, 10, 10, 50]
    rows = [
        (n, n, at(days=n), amount and Decimal(amount))
        for n, amount in enumerate(amounts)
    ]
    orders = make_table_from_tuples(
        spark, "shop_orders", "order_id user_id order_date total_amount", rows
    )
    scores = collect_by_key(
        rfm_quintile_scores(orders, date(2026, 7, 1)),
        "user_id",
        "r_score",
        "f_score",
        "m_score",
    )
    assert scores == {
        0: (1, 1, 1),
        1: (2, 1, 2),
        2: (3, 1, 2),
        3: (4, 1, 2),
        4: (5, 1, 5),
    }


def test_users_are_linked_only_by_same_type_identifiers_shared_by_few_users(spark):
    rows = [(user, None, "office") for user in range(11)] + [
        (user, None, "home") for user in range(10, 20)
    ]
    rows += [(19, "shared", None), (30, "shared", None), (40, "home", None)]
    groups = linked_user_groups(
        make_table_from_tuples(spark, "clickstream", "user_id session_id ip", rows)
    )
    expected = {user: (user, 1) for user in (*range(10), 40)} | dict.fromkeys(
        [*range(10, 20), 30], (10, 11)
    )
    assert collect_by_key(groups, "user_id", "group_id", "group_size") == expected


def test_abc_thresholds_are_compared_exactly(spark):
    rows = [
        (n, n, Decimal(price)) for n, price in enumerate(["0.80", "0.15", "0.05", "-3"])
    ]
    order_items = make_table_from_tuples(
        spark, "order_items", "order_item_id product_id unit_price", rows, quantity=1
    )
    classes = collect_by_key(
        product_abc_classes(order_items), "product_id", "place", "abc_class"
    )
    assert classes == {0: (1, "A"), 1: (2, "B"), 2: (3, "C")}


def test_lift_deduplicates_products_per_basket_and_counts_all_baskets(spark):
    baskets = {1: [7, 7, 8], 2: [7, 8, 9], 3: [9], 4: [7]}
    order_product_pairs = [
        (order, product) for order, products in baskets.items() for product in products
    ]
    rows = [(n, *pair) for n, pair in enumerate(order_product_pairs)]
    order_items = make_table_from_tuples(
        spark, "order_items", "order_item_id order_id product_id", rows, quantity=1
    )
    assert to_multiset(products_bought_together(order_items)) == {
        (7, 8, 2, 3, 2, 2 * 4 / 6): 1
    }


def test_price_history_merges_consecutive_unchanged_versions(spark):
    rows = [
        (at(days=day), price)
        for day, price in enumerate([None, "ask us", "5", " 5.001", "6", "5"])
    ]
    history = product_price_history(
        make_table_from_tuples(
            spark, "products", "updated_at base_price", rows, product_id=1
        )
    )
    assert collect_by_key(history, "period_no", "price", "valid_from", "valid_to") == {
        1: (None, at(), at(days=2)),
        2: (5, at(days=2), at(days=4)),
        3: (6, at(days=4), at(days=5)),
        4: (5, at(days=5), None),
    }


@pytest.mark.parametrize("edits", [3, 300])
def test_as_of_join_matches_effective_version_regardless_of_version_count(spark, edits):
    versions = [(at(hours=n), n % 2, str(n)) for n in range(edits)]
    purchases = [
        (at(hours=n, microseconds=offset),) for n in range(edits) for offset in (-1, 0)
    ]
    report = conversion_at_event_time(
        make_table_from_tuples(
            spark,
            "clickstream",
            "timestamp",
            purchases,
            user_id=1,
            product_id=1,
            action="purchase",
        ),
        make_table_from_tuples(
            spark,
            "products",
            "updated_at category_id base_price",
            versions,
            product_id=1,
        ),
    )
    prices = [*range(edits), *range(edits - 1)]
    prices_by_category = {
        category: [price for price in prices if price % 2 == category]
        for category in (0, 1)
    }
    expected = {
        category: (len(amounts), sum(amounts))
        for category, amounts in prices_by_category.items()
    }
    assert (
        collect_by_key(report, "category_id", "purchases", "purchase_value") == expected
    )


def test_daily_stock_forward_fills_counts_including_those_before_start_date(spark):
    stock_counts = [(1, at(days=-90), 9), (1, at(days=-9), 4), (1, at(days=2), None)]
    stock_counts += [(2, at(days=1), 7), (2, at(days=1.5), -2)]
    stock = daily_warehouse_stock(
        make_table_from_tuples(
            spark,
            "inventory",
            "product_id updated_at quantity",
            stock_counts,
            warehouse_id=1,
        ),
        create_local_dataframe(spark, [(1,)], "warehouse_id bigint"),
        at().date(),
        at(days=2).date(),
    )
    assert [row[2:] for row in sorted(stock.collect())] == [
        (1, 4, 0),
        (2, 4, 1),
        (2, 4, 1),
    ]
