"""Warehouse fact tables for product conversion and order delivery."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    lit,
    when,
)

from folioflow.functions.clock import utc_date
from folioflow.operators.joins import TILE_SIDE, tiled_left_join
from folioflow.operators.shop.events import (
    ADD_TO_CART,
    CHECKOUT,
    CLICK,
    DELIVERY_UPDATE,
    filter_events_with_id,
    filter_by_action,
)

# 2^14 registers give a distinct count a standard error of about 0.8%.
HLL_PRECISION = 14

_FUNNEL_STEPS = {
    "total_clicks": CLICK,
    "total_cart_additions": ADD_TO_CART,
    "total_checkouts": CHECKOUT,
}


def _funnel_count_exprs() -> list[Column]:
    action = col("action")
    return [
        count_if(action == step).alias(name) for name, step in _FUNNEL_STEPS.items()
    ]


def _revenue_expr() -> Column:
    return F.sum(when(col("action") == CHECKOUT, col("price")).otherwise(0.0))


def _with_conversion_rate(funnel: DataFrame) -> DataFrame:
    rate = expr("IF(total_clicks = 0, 0D, 100D * total_checkouts / total_clicks)")
    return funnel.withColumn("conversion_rate", rate)


def compute_product_performance(events: DataFrame) -> DataFrame:
    """Compute funnel counts, revenue, distinct users and checkouts per 100 clicks by product.

    `unique_buyers` counts users with any action. Events are not deduplicated.
    """
    return (
        filter_events_with_id(events)
        .groupBy("category", "product_id", "product_name")
        .agg(
            *_funnel_count_exprs(),
            _revenue_expr().alias("total_revenue"),
            count_distinct("user_id").alias("unique_buyers"),
        )
        .transform(_with_conversion_rate)
    )


def compute_daily_funnel(events: DataFrame) -> DataFrame:
    """Compute funnel metrics per product and UTC date."""
    return (
        filter_events_with_id(events)
        .groupBy(utc_date("event_ts").alias("dt"), "product_id")
        .agg(
            *_funnel_count_exprs(),
            coalesce(_revenue_expr(), lit(0.0)).alias("total_revenue"),
        )
        .transform(_with_conversion_rate)
    )


def merge_daily_funnels(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Sum two `compute_daily_funnel` results by date and product, keeping only keys in `new`."""
    sums = (F.sum(name).alias(name) for name in (*_FUNNEL_STEPS, "total_revenue"))
    return (
        existing.unionByName(
            new.withColumn("is_new", lit(True)), allowMissingColumns=True
        )
        .groupBy("dt", "product_id")
        .agg(*sums, F.max("is_new").alias("is_new"))
        .where("is_new")
        .drop("is_new")
        .transform(_with_conversion_rate)
    )


def approx_unique_buyers(
    events: DataFrame, precision: int = HLL_PRECISION
) -> DataFrame:
    """Estimate distinct users per product, per category and overall, as indicated by `level`.

    HyperLogLog sketches are built once per product and merged for the higher levels.
    """
    products = (
        filter_events_with_id(events)
        .where("user_id IS NOT NULL")
        .groupBy("category", "product_id")
        .agg(
            count("*").alias("events"),
            hll_sketch_agg("user_id", precision).alias("users"),
        )
    )
    rollup_exprs = (
        F.sum("events").alias("events"),
        hll_union_agg("users").alias("users"),
    )
    categories = products.groupBy("category").agg(*rollup_exprs)
    levels = {
        "product": products,
        "category": categories,
        "all": categories.agg(*rollup_exprs),
    }
    all_levels = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (
            sketches.withColumn("level", lit(level))
            for level, sketches in levels.items()
        ),
    )
    return all_levels.selectExpr(
        "level",
        "category",
        "product_id",
        "events",
        "hll_sketch_estimate(users) AS unique_buyers",
    ).fillna(0, ["events", "unique_buyers"])


def _select_checkouts(events: DataFrame) -> DataFrame:
    return filter_by_action(filter_events_with_id(events), CHECKOUT).select(
        col("event_id").alias("checkout_id"),
        "user_id",
        "product_id",
        "price",
        utc_date("event_ts").alias("dt"),
    )


def _select_delivery_updates(events: DataFrame) -> DataFrame:
    return filter_by_action(filter_events_with_id(events), DELIVERY_UPDATE).selectExpr(
        "user_id", "event_id AS update_id", "delivery_status"
    )


def join_checkouts_with_deliveries(
    events: DataFrame, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Left join each checkout to all delivery updates for the same user.

    Updates have no order ID, so `user_id` is the only join key. For totals, use
    `compute_logistics_summary`, which avoids generating every pair.
    """
    checkouts = _select_checkouts(events)
    joined = tiled_left_join(
        checkouts, _select_delivery_updates(events), "user_id", tile_side
    )
    return joined.select(*checkouts.columns, "update_id", "delivery_status")


def compute_logistics_summary(events: DataFrame) -> DataFrame:
    """Compute order count and value per checkout date and delivery status.

    Equivalent to aggregating `join_checkouts_with_deliveries`, but both sides are pre-aggregated
    per user and then multiplied, so a shared account produces one row per date and status rather
    than checkouts times updates.
    """
    orders = (
        _select_checkouts(events)
        .groupBy("user_id", "dt")
        .agg(count("user_id").alias("orders"), F.sum("price").alias("value"))
    )
    statuses = (
        _select_delivery_updates(events)
        .groupBy("user_id", "delivery_status")
        .agg(count("*").alias("updates"))
    )
    return (
        orders.join(statuses, "user_id", "left")
        .groupBy("dt", "delivery_status")
        .agg(
            expr("sum(orders * coalesce(updates, 1)) AS orders_count"),
            expr("sum(value * coalesce(updates, 1)) AS total_order_value"),
        )
    )
