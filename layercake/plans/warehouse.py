"""The tables of the three layers under one warehouse folder."""

from __future__ import annotations

from pyspark.sql import types as T

from layercake.operators.history import VERSION
from layercake.sources import landing
from layercake.sources.tables import Table

INGESTED_AT = "_ingested_at"
PURCHASE_DATE = "purchase_date"


def _with(schema: T.StructType, *extra: T.StructField) -> T.StructType:
    return T.StructType(list(schema.fields) + list(extra))


_stamp = T.StructField(INGESTED_AT, T.TimestampType())
_day = T.StructField(PURCHASE_DATE, T.DateType())

ORDERS = _with(landing.ORDERS, _day, _stamp)
ITEMS = _with(landing.ORDER_ITEMS, _stamp)
CUSTOMERS = _with(landing.CUSTOMERS, _stamp)
PRODUCTS = _with(landing.PRODUCTS, _stamp)

FACT_SALES = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_item_id", T.IntegerType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField(PURCHASE_DATE, T.DateType()),
    T.StructField("item_value", T.DoubleType()),
    T.StructField("freight_value", T.DoubleType()),
])

DIM_CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
])

DIM_PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
])

QUARANTINE_ORDERS = _with(landing.ORDERS, T.StructField("reject_reason", T.StringType()))


#: Orders read from the lines of raw files, all five times typed, and the lines that were set aside.
ORDER_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    *landing.ORDERS.fields[:3],
    *[T.StructField(f.name, T.TimestampNTZType()) for f in landing.ORDERS.fields[3:8]],
    _day,
    _stamp,
])
REJECTED_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reject_reason", T.StringType()),
])


#: One row when a run begins to take in the rows landed up to a time, and one when it is done.
INTAKE = T.StructType([T.StructField("upto", T.TimestampNTZType()), T.StructField("done", T.BooleanType())])


#: One row per range of purchase days that a bronze run loaded whole, days without orders included.
#: Open ends are null; runs count from 1.
LOADED_DAYS = T.StructType([T.StructField("first_day", T.DateType()), T.StructField("last_day", T.DateType()), T.StructField("run", T.IntegerType())])

#: The last bronze run whose days a star refresh has checked.
STAR_CHECKS = T.StructType([T.StructField("run", T.IntegerType())])


class Warehouse:
    """Bronze, Silver and Gold tables rooted at one folder (local path or shared storage).

    ``dimension_parts`` is the number of parts by key hash of each dimension; a refresh rewrites
    those that changed. Choose it so that a part holds a few hundred megabytes.
    """

    def __init__(self, root: str, dimension_parts: int = 16):
        self.root = root.rstrip("/")
        r = self.root
        self.bronze_orders = Table(f"{r}/bronze/orders", ORDERS, (), PURCHASE_DATE, "bronze_orders")
        self.bronze_items = Table(f"{r}/bronze/items", ITEMS, (), None, "bronze_items")
        self.bronze_customers = Table(f"{r}/bronze/customers", CUSTOMERS, (), None, "bronze_customers")
        self.bronze_products = Table(f"{r}/bronze/products", PRODUCTS, (), None, "bronze_products")
        self.silver_orders = Table(f"{r}/silver/orders", ORDERS, ("order_id",), PURCHASE_DATE, "silver_orders")
        self.silver_items = Table(f"{r}/silver/items", ITEMS, ("order_id", "order_item_id"), None, "silver_items")
        self.silver_customers = Table(f"{r}/silver/customers", CUSTOMERS, ("customer_id",), None, "silver_customers")
        self.silver_products = Table(f"{r}/silver/products", PRODUCTS, ("product_id",), None, "silver_products")
        self.fact_sales = Table(f"{r}/gold/fact_sales", FACT_SALES, ("order_id", "order_item_id"),
                                PURCHASE_DATE, "fact_sales")
        self.dim_customers = Table(f"{r}/gold/dim_customers", DIM_CUSTOMERS, ("customer_id",), None,
                                   "dim_customers", dimension_parts)
        self.dim_products = Table(f"{r}/gold/dim_products", DIM_PRODUCTS, ("product_id",), None, "dim_products", dimension_parts)
        self.quarantine_orders = Table(f"{r}/quarantine/orders", QUARANTINE_ORDERS, (), None, "quarantine_orders")
        self.order_lines = Table(f"{r}/bronze/order_lines", ORDER_LINES, (), PURCHASE_DATE, "bronze_order_lines")
        self.rejected_lines = Table(f"{r}/quarantine/order_lines", REJECTED_LINES, (), None, "quarantine_order_lines")
        self.silver_orders_history = f"{r}/history/silver_orders"
        self.silver_orders_versions = Table(self.silver_orders_history, _with(ORDERS, T.StructField(VERSION, T.DateType())),
                                            ("order_id", VERSION), VERSION, "silver_orders_versions")
        self.order_changes = f"{r}/history/silver_order_changes"
        self.backfill_progress = f"{r}/control/backfill_progress"
        self.star_checks = Table(f"{r}/control/star_checks", STAR_CHECKS, (), None, "star_checks")
        self.intake = Table(f"{r}/control/intake", INTAKE, (), None, "intake")
