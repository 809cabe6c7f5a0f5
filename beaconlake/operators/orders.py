"""Orders derived from purchase events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    min_by,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from beaconlake.functions.json_values import as_number, as_string, variant_struct_type
from beaconlake.functions.web import query_parameter
from beaconlake.operators.ordering import with_window_columns
from beaconlake.operators.payloads import event_data
from beaconlake.operators.sessions import event_order
from beaconlake.sources.files import materialize


def deduplicated_orders(log: DataFrame, *columns: str) -> DataFrame:
    """Return one row per order, with ``client_id``, ``order_id`` and the requested ``columns``.

    Page reloads emit duplicate purchases, so only the first event per order id is kept. ``columns``
    may include any log column as well as ``currency``, ``order_value`` and ``items``.
    """
    item_schema = variant_struct_type(["product_id", "quantity", "price"])
    purchases = (
        log.filter(col("event_type") == "purchase")
        .withColumn("data", event_data("order_id", "currency", "value", "items"))
        .withColumns(
            {
                "order_id": as_string(col("data.order_id")),
                "currency": as_string(col("data.currency")),
                "order_value": as_number(col("data.value")),
                "items": col("data.items").try_cast(ArrayType(item_schema)),
            }
        )
    )
    return (
        purchases.groupBy("client_id", "order_id", when(isnull("order_id"), col("id")))
        .agg(min_by(struct(*columns), event_order()).alias("first"))
        .select("client_id", "order_id", "first.*")
    )


def line_items(log: DataFrame) -> DataFrame:
    """Explode orders into line items. An order without items yields one row with ``line_no`` 0."""
    quantity = as_number(col("item.quantity"))
    price = as_number(col("item.price"))
    return (
        deduplicated_orders(log, "id", "currency", "order_value", "items")
        .select("*", posexplode_outer("items").alias("index", "item"))
        .select(
            "id",
            zeroifnull(col("index") + 1).alias("line_no"),
            "client_id",
            "order_id",
            "currency",
            "order_value",
            as_string(col("item.product_id")).alias("product_id"),
            quantity.alias("quantity"),
            price.alias("price"),
            (quantity * price).alias("amount"),
        )
    )


def revenue_by_source(log: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by client, currency and last-touch ``utm_source``."""
    visitor_keys = ("client_id", "visitor_id")
    utm_source = query_parameter(col("url"), "utm_source")
    touchpoints = (
        log.filter((col("event_type") == "pageview") & isnotnull("visitor_id"))
        .select(*visitor_keys, "event_ts", "id", utm_source.alias("source"))
        .filter(isnotnull("source"))
    )
    orders = deduplicated_orders(
        log, "visitor_id", "event_ts", "id", "currency", "order_value"
    )
    is_order = isnull("source")
    attributed = with_window_columns(
        materialize(touchpoints.unionByName(orders, allowMissingColumns=True)),
        visitor_keys,
        ["event_ts", is_order, "id"],
        preceding={"utm_source": col("source")},
    )
    return (
        attributed.filter(is_order)
        .groupBy("client_id", "utm_source", "currency")
        .agg(
            count("*").alias("orders"),
            zeroifnull(F.sum("order_value")).alias("revenue"),
        )
    )
