"""Registry of event stream jobs and the lake tables that they maintain."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shoplake.sources.lake import Lake, table_scan
from shoplake.streaming import carts, counts, routing, sessions, users

EVENT_JOBS: dict[str, Callable[[DataFrame, Lake], DataStreamWriter]] = {
    "conversion": lambda events, lake: counts.track_category_conversion(
        events, table_scan(lake.silver("products")), lake.gold("hourly_conversion")
    ),
    "trending": lambda events, lake: counts.track_product_views(
        events, lake.gold("product_views")
    ),
    "dedup": lambda events, lake: routing.deduplicate_events(
        events, lake.silver("distinct_events")
    ),
    "routing": lambda events, lake: routing.route_by_delay(
        events, lake.silver("routed_events")
    ),
    "sessions": lambda events, lake: sessions.track_sessions(
        events, lake.silver("user_sessions")
    ),
    "touches": lambda events, lake: users.track_touches(
        events, lake.gold("user_touches")
    ),
    "vip": lambda events, lake: users.emit_vip_alerts(
        events, lake.silver("buyers"), lake.gold("vip_alerts")
    ),
    "carts": lambda events, lake: carts.match_carts_to_purchases(
        events, lake.silver("checkout_steps"), lake.gold("cart_matches")
    ),
}
