"""The landing extracts: their declared schemas and a reader for a folder of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from layercake.sources.csv import csv_scan

ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("order_purchase_timestamp", T.StringType()),
    T.StructField("order_approved_at", T.TimestampNTZType()),
    T.StructField("order_delivered_carrier_date", T.TimestampNTZType()),
    T.StructField("order_delivered_customer_date", T.TimestampNTZType()),
    T.StructField("order_estimated_delivery_date", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_item_id", T.IntegerType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("seller_id", T.StringType()),
    T.StructField("shipping_limit_date", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("freight_value", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_unique_id", T.StringType()),
    T.StructField("customer_zip_code_prefix", T.StringType()),
    T.StructField("customer_city", T.StringType()),
    T.StructField("customer_state", T.StringType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_category_name", T.StringType()),
    T.StructField("product_name_length", T.IntegerType()),
    T.StructField("product_description_length", T.IntegerType()),
    T.StructField("product_photos_qty", T.IntegerType()),
    T.StructField("product_weight_g", T.IntegerType()),
    T.StructField("product_length_cm", T.IntegerType()),
    T.StructField("product_height_cm", T.IntegerType()),
    T.StructField("product_width_cm", T.IntegerType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])

CATEGORY_NAMES = T.StructType([
    T.StructField("product_category_name", T.StringType()),
    T.StructField("product_category_name_english", T.StringType()),
])

ACCOUNT_STATUS_FEED = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("changed_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "landing_orders": ORDERS,
    "landing_order_items": ORDER_ITEMS,
    "landing_customers": CUSTOMERS,
    "landing_products": PRODUCTS,
    "category_names": CATEGORY_NAMES,
    "account_status_feed": ACCOUNT_STATUS_FEED,
}

#: Key columns of each extract once it is cleaned into Silver.
KEYS = {
    "landing_orders": ("order_id",),
    "landing_order_items": ("order_id", "order_item_id"),
    "landing_customers": ("customer_id",),
    "landing_products": ("product_id",),
}


class Landing:
    """The landing extracts stored as Parquet under one folder (``<root>/<name>.parquet``).

    Each extract is read with its declared schema, so columns come back in a fixed order
    with fixed types however the files were produced.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(f"{self.root}/{name}.parquet")

    @property
    def orders(self) -> DataFrame:
        return self.read("landing_orders")

    @property
    def items(self) -> DataFrame:
        return self.read("landing_order_items")

    @property
    def customers(self) -> DataFrame:
        return self.read("landing_customers")

    @property
    def products(self) -> DataFrame:
        return self.read("landing_products")

    @property
    def category_names(self) -> DataFrame:
        return self.read("category_names")

    @property
    def account_feed(self) -> DataFrame:
        return self.read("account_status_feed")


class CsvLanding(Landing):
    """The landing extracts as folders of headed CSV files (``<root>/<name>/``).

    Files are read with the declared schemas (no inference, so ids keep leading zeros
    and a malformed timestamp cannot turn a column into text), with RFC 4180 quoting. Options
    go to the reader: ``nullValue=""`` suits files that write null and empty text alike.
    """

    def __init__(self, spark: SparkSession, root: str, **options):
        super().__init__(spark, root)
        self.options = options

    def read(self, name: str) -> DataFrame:
        return csv_scan(self.spark, f"{self.root}/{name}", SCHEMAS[name], **self.options)
