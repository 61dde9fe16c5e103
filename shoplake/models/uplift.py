"""Estimate the incremental profit of each promotion by customer segment.

Comparing orders with and without a promo code would suffer from selection bias. Instead, a Poisson regression models
daily order lines per category and customer segment from a fixed effect for that pair, the weekday, the segment's
trend, and the promotions active that day. Days and categories without a promotion act as controls, overlapping
promotions get separate effects, and a ridge penalty shrinks effects with little data towards zero.
The model counts order lines instead of units, so that one mistyped quantity can't distort the fit.
The estimate is causal provided that promotions aren't timed to coincide with other surges in demand.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.analytics.sales.promotions import promotion_periods
from shoplake.functions.literals import number_array
from shoplake.functions.measures import label_by_rules, coalesce_zero, sum_columns
from shoplake.operators import versions
from shoplake.operators.skew import skew_join
from shoplake.operators.unions import union_all
from shoplake.schemas import LINE_TOTAL
from shoplake.session import create_local_dataframe
from shoplake.sources.scratch import materialize_with_metrics, materialize

# Maximum account age in days, as of the order date, for each customer segment. Unlike with spend-based segments,
# a promotion can't move a customer from one segment to another.
TENURE_DAYS = {"new": 90, "established": 365}
CUSTOMER_SEGMENTS = (*TENURE_DAYS, "veteran", "unknown")

# Ridge penalty strength, expressed as a pseudo-count of order lines with zero effect.
PRIOR_LINES = 10.0
TOLERANCE = 1e-8
# Logistic regression of order lines against many synthetic negatives approximates Poisson regression (Fithian and
# Hastie, 2013). MLlib fits the former for any number of sparse features, but limits the latter to 4096.
NON_SALES_PER_LINE = 50

# A `scope` is either a category that has had its own promotion, or all remaining categories combined.
_CELL_KEYS = ["customer_kind", "scope", "day"]


def promotion_uplift_model(
    promotions: DataFrame,
    order_promotions: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    users: DataFrame,
) -> DataFrame:
    """Estimate the demand lift and its monetary value for each promotion and `customer_kind`.

    `extra_margin` is the gross margin during the promotion that is attributable to the lift.
    `extra_profit` subtracts all discounts granted, including those to customers who would have bought anyway.
    The model covers every day with at least one order.
    """
    segmented_orders = materialize(
        _segment_orders(orders, users).filter(F.col("day").isNotNull())
    )
    calendar = sorted(
        day for (day,) in segmented_orders.select("day").distinct().collect()
    ) or [date.today()]
    periods = promotion_periods(promotions, open_end=calendar[-1])
    sales = materialize(_daily_sales(segmented_orders, order_items, products, periods))
    panel, metrics = materialize_with_metrics(
        _build_panel(sales, periods, calendar), lines=F.sum("lines")
    )
    weights = create_local_dataframe(
        panel.sparkSession,
        _fit_coefficients(panel, metrics["lines"]).items(),
        "term string, weight double",
    )

    group_keys = ["promotion_id", "customer_kind"]
    effects = (
        panel.withColumn("promotion_id", F.explode("running"))
        .groupBy(*group_keys)
        .agg(*sum_columns("lines", "margin"))
        .withColumn("term", F.explode(_promotion_terms(F.col("promotion_id"))))
        .join(weights, "term")
        .groupBy(*group_keys, "lines", "margin")
        .agg(F.sum("weight").alias("effect"))
    )
    discounts = skew_join(
        versions.current_discounts(order_promotions),
        segmented_orders,
        "order_id",
        profile=order_promotions,
    )
    incremental_share = -F.expm1(-F.col("effect"))
    discount = coalesce_zero("discount_amount", LINE_TOTAL)
    return effects.join(
        discounts.groupBy(*group_keys).agg(*sum_columns("discount_amount")),
        group_keys,
        "left",
    ).select(
        *group_keys,
        "lines",
        (F.expm1("effect") * 100).alias("demand_lift_pct"),
        (F.col("lines") * incremental_share).alias("extra_lines"),
        (F.col("margin") * incremental_share).alias("extra_margin"),
        discount.alias("discount"),
        (F.col("margin") * incremental_share - discount).alias("extra_profit"),
    )


def _segment_orders(orders: DataFrame, users: DataFrame) -> DataFrame:
    day = F.to_date("order_date")
    tenure = F.datediff(day, "signup_date")
    segment_rules = {
        segment: tenure <= max_days for segment, max_days in TENURE_DAYS.items()
    } | {"veteran": tenure.isNotNull()}
    latest_orders = versions.current_orders(orders, "user_id", "order_date")
    with_signup = skew_join(
        latest_orders,
        versions.current_users(users, "signup_date"),
        "user_id",
        "left",
        profile=orders,
    )
    return with_signup.select(
        "order_id",
        day.alias("day"),
        label_by_rules(segment_rules, "unknown").alias("customer_kind"),
    )


def _daily_sales(
    orders: DataFrame, order_items: DataFrame, products: DataFrame, periods: DataFrame
) -> DataFrame:
    """Aggregate order line counts and gross margin by customer segment, scope and day."""
    scopes = periods.select(
        "category_id", F.col("category_id").cast("string").alias("scope")
    ).distinct()
    catalog = versions.current_products(products, "category_id", "cost_price")
    lines = versions.current_lines(
        order_items, "order_id", "product_id", "quantity", "unit_price"
    )
    lines = skew_join(
        lines.filter(F.col("quantity") > 0), orders, "order_id", profile=order_items
    )
    lines = skew_join(lines, catalog, "product_id", "left", profile=order_items)
    margin = F.col("quantity") * (F.col("unit_price") - F.col("cost_price"))
    return (
        skew_join(lines, scopes, "category_id", "left")
        .fillna({"scope": "others"})
        .groupBy(*_CELL_KEYS)
        .agg(
            F.count("*").alias("lines"), F.sum(margin).cast(LINE_TOTAL).alias("margin")
        )
    )


def _build_panel(
    sales: DataFrame, periods: DataFrame, calendar: list[date]
) -> DataFrame:
    """Build a dense panel with each cell's mean daily order lines (`usual`) and active promotions (`running`).

    Cells without sales are included. `progress` goes from -0.5 on the first day to about 0.5 on the last.
    """
    day_offsets = number_array(((day - calendar[0]).days for day in calendar), "int")
    cells = (
        sales.groupBy("customer_kind", "scope")
        .agg((F.sum("lines") / len(calendar)).alias("usual"))
        .select("*", F.posexplode(day_offsets).alias("day_no", "day"))
        .withColumn("day", F.date_add(F.lit(calendar[0]), "day"))
    )
    # Give each cell two join keys: its own category, and null to match storewide promotions.
    keyed_cells = cells.withColumn("sought", F.explode(F.array("scope", F.lit(None))))
    matches_category = F.col("sought").eqNullSafe(F.col("category_id").cast("string"))
    offers = keyed_cells.join(
        periods,
        matches_category & F.col("day").between(F.col("start_date"), F.col("end_date")),
        "left",
    )
    return (
        union_all([offers, sales])
        .groupBy(*_CELL_KEYS)
        .agg(
            F.max("usual").alias("usual"),
            coalesce_zero(F.sum("lines")).alias("lines"),
            coalesce_zero(F.sum("margin"), LINE_TOTAL).alias("margin"),
            F.collect_set("promotion_id").alias("running"),
            (F.max("day_no") / len(calendar) - 0.5).alias("progress"),
        )
    )


def _fit_coefficients(panel: DataFrame, total_lines: int) -> dict[str, float]:
    """Fit the regression and return each term's coefficient: the log of its multiplier on a cell's mean order lines."""
    segment = F.col("customer_kind")
    baseline = F.array(
        _term_name("level", segment, F.col("scope")),
        _term_name("weekday", F.weekday("day")),
    )
    with_terms = panel.withColumn(
        "terms", F.concat(baseline, F.flatten(F.transform("running", _promotion_terms)))
    )
    terms = sorted(
        term for (term,) in with_terms.select(F.explode("terms")).distinct().collect()
    )
    if not terms:
        return {}

    trends = {
        f"trend_{name}": F.when(segment == name, F.col("progress")).otherwise(0.0)
        for name in CUSTOMER_SEGMENTS
    }
    encoder = CountVectorizerModel.from_vocabulary(
        terms, inputCol="terms", outputCol="indicators"
    )
    assembler = VectorAssembler(inputCols=["indicators", *trends], outputCol="features")
    examples = assembler.transform(encoder.transform(with_terms).withColumns(trends))
    label_weights = F.array(F.col("usual") * NON_SALES_PER_LINE, F.col("lines"))
    training = examples.select(
        "features", F.posexplode(label_weights).alias("label", "count")
    )
    penalty = PRIOR_LINES / (total_lines * (1 + NON_SALES_PER_LINE))
    regression = LogisticRegression(
        weightCol="count", regParam=penalty, standardization=False, tol=TOLERANCE
    )
    coefficients = regression.fit(training).coefficients.toArray().tolist()
    return dict(zip(terms, coefficients[: len(terms)], strict=True))


def _promotion_terms(promotion: Column) -> Column:
    """Return the two terms that sum to a promotion's effect: its main effect and its customer segment interaction."""
    return F.array(
        _term_name("promotion", promotion),
        _term_name("response", promotion, F.col("customer_kind")),
    )


def _term_name(name: str, *values: Column) -> Column:
    return F.concat_ws(" ", F.lit(name), *values)
