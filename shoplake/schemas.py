"""The shop's data model: event schemas, table names and key columns."""

# Clickstream event fields, in the column order of the landed CSV files.
EVENT_FIELDS = {
    "timestamp": "timestamp_ntz",
    "user_id": "bigint",
    "product_id": "bigint",
    "action": "string",
    "channel_id": "bigint",
    "session_id": "string",
    "ip": "string",
    "device": "string",
    "os": "string",
    "browser": "string",
    "region": "string",
    "referrer": "string",
    "stay_duration": "int",
    "is_login": "boolean",
    "res": "string",
    "url": "string",
    "campaign": "string",
    "lat": "float",
    "long": "float",
    "error": "string",
}

# The subset of event fields in the session log files, in column order.
SESSION_LOG_FIELDS = {
    name: EVENT_FIELDS[name]
    for name in (
        "session_id",
        "user_id",
        "product_id",
        "action",
        "timestamp",
        "channel_id",
    )
}

# Alternative header names sent by trackers, mapped to their canonical field names.
HEADER_ALIASES = {
    "ip_address": "ip",
    "device_type": "device",
    "referrer_url": "referrer",
    "is_logged_in": "is_login",
    "screen_res": "res",
    "error_msg": "error",
}

# Values of the `action` field. Comparisons require an exact match.
VIEW = "view"
ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"

EVENTS_TABLE = "clickstream"

# Primary key columns of each database table, which identify a row across its versions.
TABLE_KEYS = {
    "products": ("product_id",),
    "shop_orders": ("order_id",),
    "shop_users": ("user_id",),
    "categories": ("category_id",),
    "order_items": ("order_item_id",),
    "promotions": ("promotion_id",),
    "order_promotions": ("order_id", "promotion_id"),
    "warehouses": ("warehouse_id",),
    "inventory": ("product_id", "warehouse_id"),
    "marketing_channels": ("channel_id",),
}
DATABASE_TABLES = tuple(TABLE_KEYS)

# When a row was updated in the source system, and when that version became available to read.
UPDATED_AT = "updated_at"
ARRIVED_AT = "arrived_at"

PRICE = "decimal(10,2)"
AMOUNT_TOTAL = "decimal(20,2)"
LINE_TOTAL = "decimal(30,2)"


def to_ddl(fields: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())
