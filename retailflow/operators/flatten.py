"""Flatten nested orders into order lines.

A nested order has a header (``order_id``, ``time``, ``ip_address``) and a
list of products. Each non-null product becomes one line carrying the header
fields and its 1-based position ``line_no``; a null element keeps its place
in the numbering. Orders with a null, empty or all-null product list give no
line and are set aside with a reason instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEADER = ["order_id", "time", "ip_address"]
PRODUCT_FIELDS = ["product_id", "order_qty", "from_location", "to_location", "unit_of_measures",
                  "uom_type", "product_price"]


def flatten_orders(orders: DataFrame) -> DataFrame:
    """One line per non-null product: order id, line number, header, product fields.

    Header fields win over product fields of the same name.
    """
    exploded = orders.select(*HEADER, F.posexplode("products").alias("_pos", "_p"))
    product_names = set(orders.schema["products"].dataType.elementType.fieldNames())
    fields = [F.col(f"_p.{f}").alias(f) for f in PRODUCT_FIELDS if f in product_names and f not in HEADER]
    line_no = (F.col("_pos") + 1).cast("int").alias("line_no")
    return (exploded.filter(F.col("_p").isNotNull())
            .select("order_id", line_no, *[h for h in HEADER if h != "order_id"], *fields))


def order_rejects(orders: DataFrame) -> DataFrame:
    """Orders that give no line, with ``reason``."""
    products = F.col("products")
    reason = (F.when(products.isNull(), F.lit("missing_products"))
              .when(F.size(products) == 0, F.lit("empty_products"))
              .when(F.forall(products, lambda p: p.isNull()), F.lit("null_products")))
    return orders.select(*HEADER, reason.alias("reason")).filter(F.col("reason").isNotNull())
