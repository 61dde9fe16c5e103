"""Test catalog queries against hand-computed results on small inputs covering ties, nulls and boundaries."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoplake.catalog import get_all_queries
from shoplake.schemas import to_ddl
from tests.support import TABLE_SCHEMAS, START_TIME, at, to_multiset

START_DATE = START_TIME.date()
MARCH, APRIL = date(2026, 3, 1), date(2026, 4, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on tables given as space-separated column names followed by rows.

    Omitted tables are empty. Omitted columns are null, except arrived_at, which defaults to START_TIME.
    """

    def run_query(query_name, *columns, **tables):
        for table, column_types in TABLE_SCHEMAS.items():
            header, *rows = tables.get(table, [""])
            records = [
                {"arrived_at": START_TIME} | dict(zip(header.split(), row, strict=True))
                for row in rows
            ]
            schema = to_arrow_schema(StructType.fromDDL(to_ddl(column_types)))
            pq.write_table(
                pa.Table.from_pylist(records, schema), tmp_path / f"{table}.parquet"
            )
        return to_multiset(
            get_all_queries()[query_name](spark, str(tmp_path)), *columns
        )

    return run_query


def rows(*expected):
    return Counter(expected)


def day(offset):
    return at(days=offset).date()


def test_enrichment_keeps_events_with_unmatched_product_or_channel(run):
    assert run(
        "events_with_products",
        *("product_id", "category_name", "channel_name", "price", "profit"),
        clickstream=[
            "user_id product_id channel_id",
            (1, 1, 1),
            (1, 1, 1),
            (1, 2, 9),
            (1, 9, None),
            (None, 1, 1),
        ],
        products=[
            "product_id category_id base_price cost_price updated_at",
            *[
                (1, 9, "1", 1, None),
                (1, 5, " 9.995 ", 4, at()),
                (2, 9, "ask us", 1, at()),
            ],
        ],
        categories=["category_id category_name", (5, "Toys")],
        marketing_channels=["channel_id channel_name", (1, "Mail")],
    ) == rows(
        *[(1, "Toys", "Mail", 10, 6)] * 2,
        (2, None, None, None, None),
        (9, None, None, None, None),
    )


def test_conversion_cube_distinguishes_null_values_from_subtotals(run):
    events = [
        "user_id device action",
        (1, None, "view"),
        (1, "tv", "purchase"),
        (2, "tv", "View"),
        (None, "x", "view"),
    ]
    actual = run(
        "conversion_cube",
        "rolled_up",
        "device",
        "users",
        "views",
        "conversion_rate",
        clickstream=events,
    )
    by_device = [
        (level, *values)
        for level in range(4)
        for values in ((None, 1, 1, 0.0), ("tv", 2, 0, None))
    ]
    assert actual == rows(
        *by_device, *((level, None, 2, 1, 100.0) for level in range(4, 8))
    )


def test_touch_matrix_stops_at_first_purchase_and_breaks_ties_by_min_and_max_channel(
    run,
):
    tied = [
        (1, at(), 2, "view"),
        (1, at(), 3, "view"),
        (1, at(hours=2), 4, "purchase"),
        (1, at(hours=2), 5, "view"),
    ]
    ignored = [
        (1, None, 1, "view"),
        (1, at(hours=3), 6, "purchase"),
        (3, at(), 1, "Purchase"),
    ]
    events = [
        "user_id timestamp channel_id action",
        *tied,
        *ignored,
        (2, at(), None, "purchase"),
    ]
    assert run("first_last_touch_matrix", clickstream=events) == rows(
        (2, 5, 1, 2.0), (None, None, 1, None)
    )


def test_campaign_performance_normalizes_campaigns_and_referrer_hosts(run):
    events = [
        "campaign referrer session_id action",
        (" Sale ", "HTTPS://www.Shop.example:80/a", "s", "view"),
        ("sale", "shop.example?x", "s", "purchase"),
        ("SALE", " www.shop.example#top", None, "view"),
        (" ", "http://", "t", "purchase"),
    ]
    expected = rows(
        ("sale", "shop.example", 1, 1, 2, 1, 50.0), (None, None, 1, 1, 0, 1, None)
    )
    assert run("campaign_performance", clickstream=events) == expected


def test_revenue_is_attributed_to_first_touch_channel(run):
    assert run(
        "channel_return_on_spend",
        marketing_channels=["channel_id cost_per_visit", (1, 2), (2, 0), (3, None)],
        clickstream=[
            "user_id timestamp channel_id session_id",
            *[
                (1, at(), 2, "a"),
                (1, at(), 1, "a"),
                (2, None, 9, "b"),
                (2, at(), 1, "b"),
                (3, at(), 2, None),
            ],
        ],
        shop_orders=[
            "order_id user_id total_amount",
            (1, 1, 10),
            (1, 1, 10),
            (2, 1, None),
            (3, 2, 99),
            (4, 3, 7),
        ],
    ) == rows(
        (1, None, 2, 4, 1, 10, 2.5),
        (2, None, 1, 0, 1, 7, None),
        (3, None, 0, None, 0, 0, None),
    )


def test_rfm_segments_use_exclusive_thresholds_and_midnight_cutoffs(run):
    april = datetime(2026, 4, 1)
    july = datetime(2026, 7, 1)
    history = (
        [(1, at(), 200)] * 5
        + [(1, at(), None), (1, april, 1)]
        + [(2, at(), 5)] * 2
        + [(2, april, None)]
    )
    history += [(3, april, 8), (3, july, 8), (4, july, 8), (None, at(), 8)]
    orders = [
        "order_id user_id order_date total_amount",
        *((n, *order) for n, order in enumerate(history)),
    ]
    expected = rows(
        ("Loyal", "VIP", 1, 1), ("Standard", "Loyal", 1, 0), ("None", "Standard", 1, 8)
    )
    assert run("rfm_segment_migration", shop_orders=orders) == expected


def test_cohort_retention_uses_calendar_months_and_includes_users_without_orders(run):
    assert run(
        "cohort_retention",
        shop_users=[
            "user_id signup_date",
            (1, date(2026, 3, 31)),
            (2, MARCH),
            (3, None),
        ],
        shop_orders=[
            "order_id user_id order_date total_amount",
            *[
                (1, 1, at(days=-2), 9),
                (2, 1, at(), 3),
                (3, 1, at(), 4),
                (4, 1, at(days=30), None),
                (5, 3, at(), 9),
            ],
        ],
    ) == rows((MARCH, 0, 2, 1, 7, 50.0), (MARCH, 1, 2, 1, 0, 50.0))


def test_customer_profile_defaults_to_zero_and_breaks_category_ties_by_lowest_id(run):
    views = [(1, product_id, "view", None, None) for product_id in (1, 2, 3, 3)]
    assert run(
        "customer_profile",
        shop_users=[
            "user_id region updated_at",
            (1, "old", None),
            (1, "new", at()),
            (2, None, at()),
        ],
        shop_orders=[
            "order_id user_id order_date total_amount",
            (1, 1, at(), 5),
            (2, 1, None, None),
            (3, 9, at(), 5),
        ],
        clickstream=[
            "user_id product_id action session_id timestamp",
            *views,
            (1, 1, "purchase", "s", at(days=1)),
        ],
        products=["product_id category_id", (1, 8), (2, 7), (3, None)],
    ) == rows(
        (1, "new", None, 2, 5, at(), 5, 1, at(days=1), 7),
        (2, None, None, 0, 0, None, 0, 0, None, None),
    )


def test_daily_revenue_fills_date_gaps_and_uses_seven_day_rolling_window(run):
    assert run(
        "daily_category_revenue",
        shop_orders=["order_id order_date", (1, at()), (2, at(days=7)), (3, None)],
        order_items=[
            "order_item_id order_id product_id quantity unit_price",
            *[
                (1, 1, 9, 2, 5),
                (2, 1, None, 1, 1),
                (3, 2, 9, -1, 4),
                (4, 2, 9, 3, None),
                (5, 3, 9, 1, 1),
            ],
        ],
    ) == rows(
        (None, START_DATE, 1, 3, 11, 11),
        *((None, day(n), 0, 0, 0, 11) for n in range(1, 7)),
        (None, day(7), 1, -1, -4, -4),
    )


def test_top_products_breaks_profit_ties_by_id_and_excludes_null_costs(run):
    assert run(
        "top_products_per_category",
        *("place", "product_id", "profit"),
        products=["product_id cost_price", (0, None), *((n, 1) for n in range(1, 7))],
        order_items=[
            "order_item_id product_id quantity unit_price",
            *((n, n, 2, 3 + n // 6) for n in range(7)),
        ],
    ) == rows((1, 6, 6), (2, 1, 4), (3, 2, 4), (4, 3, 4), (5, 4, 4))


def test_order_is_fully_attributed_to_each_of_its_promotions(run):
    assert run(
        "promotion_order_profit",
        shop_orders=["order_id", (1,), (2,), (3,)],
        order_items=[
            "order_item_id order_id product_id quantity unit_price",
            (1, 1, 1, 2, 10),
            (2, 2, 9, 1, 5),
        ],
        order_promotions=[
            "order_id promotion_id discount_amount",
            (1, 1, 1),
            (1, 2, 2),
            (9, 1, 50),
        ],
        products=["product_id cost_price", (1, 4)],
        promotions=["promotion_id promo_code", (1, "A")],
    ) == rows(
        (1, "A", 1, 20, 8, 3, 9.0),
        (2, None, 1, 20, 8, 3, 9.0),
        (None, None, 2, 5, 0, 0, 2.5),
    )


def test_sales_lift_compares_inclusive_date_ranges(run):
    units_by_day = {-3: 100, -2: 1, -1: 3, 0: 2, 1: 4, 2: 100}
    assert run(
        "promotion_sales_lift",
        promotions=[
            "promotion_id category_id start_date end_date",
            *[
                (1, None, START_DATE, day(1)),
                (2, 5, START_DATE, START_DATE),
                (3, None, START_DATE, day(-1)),
                (4, None, date(2026, 6, 30), None),
            ],
        ],
        shop_orders=[
            "order_id order_date",
            *((n, at(days=n, hours=23)) for n in units_by_day),
        ],
        order_items=[
            "order_item_id order_id quantity",
            *((n, n, units) for n, units in units_by_day.items()),
            (9, 0, -1),
        ],
    ) == rows((1, 2, 6, 4, 50.0), (2, 1, 0, 0, None), (4, 1, 0, 0, None))


def test_fulfillment_times_use_earliest_version_with_each_status(run):
    versions = [
        (1, "shipped", 2),
        (1, "shipped", 4),
        (1, "Delivered", 10),
        (1, "returned", 20),
        (2, "Delivered ", 30),
    ]
    orders = [
        "order_id order_status updated_at order_date",
        *((n, s, at(hours=h), at()) for n, s, h in versions),
    ]
    actual = run(
        "order_fulfillment", shop_orders=[*orders, (3, "cancelled", at(), None)]
    )
    assert actual == rows((MARCH, 2, 1, 1, 0, 2.0, 20.0))


def test_stock_with_exactly_100_days_on_hand_is_healthy(run):
    assert run(
        "stock_days_on_hand",
        products=["product_id cost_price", (1, 2), (2, None), (3, 2)],
        inventory=[
            "product_id warehouse_id quantity",
            (1, 1, 10),
            (1, 2, -4),
            (2, 1, 1),
        ],
        shop_orders=[
            "order_id order_date",
            (1, datetime(2026, 4, 2)),
            (2, datetime(2026, 4, 1, 23, 59)),
        ],
        order_items=[
            "order_item_id order_id product_id quantity",
            (1, 1, 1, 9),
            (2, 1, 1, -1),
            (3, 2, 2, 50),
        ],
    ) == rows(
        (1, 10, 20, 9, 100.0, "Healthy"),
        (2, 1, None, 0, None, "Slow-moving"),
        (3, 0, 0, 0, None, "Out of stock"),
    )


def test_low_stock_alert_fires_at_reorder_level_and_breaks_source_warehouse_ties_by_lowest_id(
    run,
):
    stock_levels = [
        (1, 1, 5, 5),
        (1, 3, 9, 5),
        (1, 2, 4, 0),
        (1, 4, None, 5),
        (2, 9, -2, 1),
    ]
    assert run(
        "low_stock_alerts",
        inventory=["product_id warehouse_id quantity reorder_level", *stock_levels],
        warehouses=["warehouse_id warehouse_name", (1, "Dock")],
    ) == rows((1, 1, "Dock", 5, 5, 0, 2, 4), (2, 9, None, -2, 1, 3, None, None))


def test_row_at_high_watermark_is_reported_as_missed(run):
    later_rows = [
        (updated_at, at(days=2)) for updated_at in (at(), at(microseconds=1), None)
    ]
    assert run(
        "missed_rows_audit",
        products=["updated_at arrived_at", (at(), at(hours=23)), *later_rows],
    ) == rows(
        ("products", START_DATE, datetime(1900, 1, 1), 1, 1, 0, 0),
        ("products", day(2), at(), 3, 1, 1, 1),
    )


def test_orphan_references_counts_rows_and_distinct_ids(run):
    events = ["user_id", (1,), (None,), (8,), (8,), (9,)]
    actual = run(
        "orphan_references", clickstream=events, shop_users=["user_id", (1,), (1,)]
    )
    assert {row for row in actual if row[1]} == {
        ("clickstream.user_id", 5, 1, 3, 2),
        ("clickstream.product_id", 5, 5, 0, 0),
        ("clickstream.channel_id", 5, 5, 0, 0),
    }


def test_reconciliation_reports_first_applicable_finding(run):
    assert run(
        "order_total_reconciliation",
        shop_orders=[
            "order_id total_amount",
            (1, 9),
            (2, Decimal("10.01")),
            (3, None),
            (4, None),
        ],
        order_items=[
            "order_item_id order_id quantity unit_price",
            *((n, n, 2, 5) for n in (1, 2, 3, 5)),
        ],
        order_promotions=[
            "order_id promotion_id discount_amount",
            (1, 1, 1),
            (1, 2, None),
            (6, 1, 1),
        ],
    ) == rows(
        (2, "mismatch", Decimal("10.01"), 10, 0, Decimal("0.01")),
        (3, "no_total", None, 10, 0, None),
        (4, "no_lines", None, 0, 0, None),
        (5, "no_order", None, 10, 0, None),
    )


def test_promotion_period_includes_full_start_and_end_dates(run):
    order_dates = at(seconds=-1), at(), at(days=2, seconds=-1), at(days=2), None
    assert run(
        "promotion_misuse_audit",
        promotions=["promotion_id start_date end_date", (1, START_DATE, day(1))],
        shop_orders=["order_id order_date", *enumerate(order_dates)],
        order_promotions=[
            "order_id promotion_id discount_amount",
            *((n, 1, 3) for n in range(6)),
            (1, 7, None),
        ],
    ) == rows(
        (1, "before_start", 1, 3),
        (1, "after_end", 1, 3),
        (1, "no_order_date", 2, 6),
        (7, "unknown_promotion", 1, 0),
    )


def test_duplicate_accounts_treats_earliest_non_null_signup_as_original(run):
    # The email addresses are synthetic.
    accounts = [
        (1, "a@x.example", None),
        (3, " A@x.example", START_DATE),
        (2, "a@X.example ", START_DATE),
        (4, " ", START_DATE),
    ]
    actual = run(
        "duplicate_accounts", shop_users=["user_id email signup_date", *accounts]
    )
    assert actual == rows(
        *((user_id, "a@x.example", 2, 3, user_id != 2) for user_id in (1, 2, 3))
    )


def test_repeated_header_is_not_counted_as_resent_record(run):
    files = {
        "a": ["head", "x", "x", "head"],
        "b": ["head", "y", "head", " "],
        "c": ["head", "x", "z"],
    }
    lines = [
        (name, n, line)
        for name, content in files.items()
        for n, line in enumerate(content, start=1)
    ]
    assert run(
        "resent_landing_files", landing_lines=["file_path line_no line_text", *lines]
    ) == rows(("c", 2, 1, 50.0))


def test_column_profile_counts_code_points_and_treats_signed_zeros_as_equal(run):
    nan = float("nan")
    events = [
        "url lat",
        ("", 0.0),
        ("\U0001f6d2\U0001f6d2", -0.0),
        ("a", nan),
        ("A", nan),
        (None, None),
    ]
    actual = run("clickstream_column_profile", clickstream=events)
    assert actual.total() == 20
    assert (
        rows(
            (MARCH, "url", 5, 1, 4, 2),
            (MARCH, "lat", 5, 1, 2, None),
            (MARCH, "os", 5, 5, 0, None),
        )
        <= actual
    )


def test_top_error_code_breaks_ties_by_smallest_code(run):
    errors = [
        ("Nuvo", "e1: x", "s"),
        ("Nuvo", "E2", "s"),
        ("Nuvo", None, "t"),
        ("Nuvo", None, None),
        (None, None, "u"),
    ]
    expected = rows(
        ("Nuvo", None, 4, 2, 50.0, 1, "E2"), (None, None, 1, 0, 0.0, 0, None)
    )
    assert (
        run("client_error_rates", clickstream=["os error session_id", *errors])
        == expected
    )


def test_sales_fact_allocates_full_order_discount_and_uses_point_in_time_costs(run):
    lines = [
        (1, 1, 1, 5),
        (2, 1, 1, 5),
        (3, 1, -1, 5),
        (4, 1, 1, 5),
        (5, 2, None, 5),
        (6, 2, 0, 5),
        (7, 9, 1, 5),
    ]
    actual = run(
        "gold_sales_fact",
        *("order_item_id", "cost_price", "discount"),
        shop_orders=["order_id order_date", (1, at()), (2, at(seconds=-1))],
        order_items=[
            "order_item_id order_id quantity unit_price product_id",
            *((*line, 1) for line in lines),
        ],
        order_promotions=[
            "order_id promotion_id discount_amount",
            (1, 1, 1),
            (2, 1, Decimal("-0.01")),
        ],
        products=[
            "product_id cost_price updated_at",
            (1, 2, at()),
            (1, 3, at(seconds=1)),
            (1, 4, None),
        ],
    )
    expected = [
        (1, 2, 33),
        (2, 2, 34),
        (3, 2, 0),
        (4, 2, 33),
        (5, None, -1),
        (6, None, 0),
    ]
    assert actual == rows(
        *(
            (item_id, cost, Decimal(discount_cents) / 100)
            for item_id, cost, discount_cents in expected
        )
    )


def test_stockout_ends_when_any_warehouse_restocks(run):
    stock_levels = [
        (1, 0, 0),
        (2, 1, -1),
        (2, 2, 5),
        (2, 3, 0),
        (1, 3, 1),
        (1, 4, None),
        (1, 5, 0),
    ]
    events = [
        (0, "view", 1),
        (0, "view", 1),
        (1, "purchase", None),
        (2, "view", 2),
        (1, "View", 3),
    ]
    assert run(
        "stockout_demand",
        inventory=[
            "product_id warehouse_id updated_at quantity",
            *((1, w, at(days=d), q) for w, d, q in stock_levels),
        ],
        clickstream=[
            "product_id timestamp action user_id",
            *((1, at(days=d), a, u) for d, a, u in events),
        ],
    ) == rows((1, at(), at(days=2), 2, 0, 1, 1), (1, at(days=5), None, 0, 0, 0, 0))


def test_erasure_includes_guest_events_in_dormant_user_sessions_and_skips_unknown_users(
    run,
):
    cutoff = datetime(2026, 4, 1)
    events = [
        (1, "s", at()),
        (None, "s", cutoff),
        (None, "S", at()),
        (None, None, at()),
        (9, "s", at()),
    ]
    assert run(
        "dormant_account_erasure",
        shop_users=[
            "user_id signup_date",
            (1, START_DATE),
            (1, None),
            (2, APRIL),
            (2, START_DATE),
            (3, START_DATE),
            (4, START_DATE),
        ],
        shop_orders=["order_id user_id order_date", (1, 1, at()), (2, 3, cutoff)],
        clickstream=["user_id session_id timestamp", *events, (4, None, cutoff)],
    ) == rows(
        *((layer, "shop_users", 6, 4, 0, 3) for layer in ("bronze", "silver")),
        *((layer, "shop_orders", 2, 2, 1, 1) for layer in ("bronze", "silver")),
        ("bronze", "clickstream", 6, 4, 2, 2),
        ("silver", "clickstream", 3, 2, 0, 2),
    )
