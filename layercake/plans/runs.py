"""Every job and report of the package, run over a folder of landing extracts.

Each function takes ``(spark, landing_dir)``, where ``landing_dir`` holds the extracts as
``<name>.parquet``, and returns a DataFrame. Reports read the star as pure transforms of
the extracts (the same rows the jobs would write); jobs write real tables into a fresh
run folder under the session's shared folder (``spark.checkpoint.dir``) and return what
they wrote, read back. Parameters such as a run day are taken from the data itself, so
every run covers the whole extracts.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layercake.operators import change_log
from layercake.operators.history import VERSION, version_range
from layercake.operators.merge import upsert_table
from layercake.operators.transforms import sorted_preview
from layercake.plans import accounts, bronze, erasure, gold, intake, loaded_days, order_files, replay, reports, silver, withdrawal
from layercake.plans.warehouse import INGESTED_AT, PURCHASE_DATE, Warehouse
from layercake.session import run_dir
from layercake.sources.csv import malformed_lines
from layercake.sources.landing import ORDERS, Landing
from layercake.sources.tables import EmptyBatchError, table_scan

# ---------------------------------------------------------------- the star as transforms


@dataclass
class Star:
    """Bronze rows, silver tables and the gold star derived from the landing extracts."""

    landing: Landing
    landed: DataFrame
    orders: DataFrame
    items: DataFrame
    customers: DataFrame
    products: DataFrame
    fact: DataFrame
    dim_customers: DataFrame
    dim_products: DataFrame


def star(spark: SparkSession, landing_dir: str) -> Star:
    """Silver and gold over all purchase days, equal to running every job into empty tables."""
    return star_of(Landing(spark, landing_dir))


def star_of(land: Landing) -> Star:
    """The star derived from any landing reader (Parquet or CSV extracts)."""
    landed = bronze.land_orders(land.orders)
    orders = silver.latest_orders(landed)
    items = silver.clean_latest(bronze.stamp_ingestion(land.items), ("order_id", "order_item_id"))
    customers = silver.clean_latest(bronze.stamp_ingestion(land.customers), ("customer_id",))
    products = silver.clean_latest(bronze.stamp_ingestion(land.products), ("product_id",))
    return Star(land, landed, orders, items, customers, products,
                gold.sales_lines(orders, items), gold.customer_dimension(customers), gold.product_dimension(products))


def day_span(landed: DataFrame) -> tuple[date, date]:
    """First and last purchase day present (two values reach the driver).

    Raises :class:`EmptyBatchError` when no landing order has a readable purchase day.
    """
    row = landed.agg(F.min(PURCHASE_DATE).alias("lo"), F.max(PURCHASE_DATE).alias("hi")).first()
    if row["lo"] is None:
        raise EmptyBatchError("no landing order has a readable purchase day")
    return row["lo"], row["hi"]


def busiest_day(landed: DataFrame) -> date:
    """The purchase day with the most landing rows (ties: the earliest)."""
    per = landed.where(F.col(PURCHASE_DATE).isNotNull()).groupBy(PURCHASE_DATE).count()
    return per.orderBy(F.col("count").desc(), PURCHASE_DATE).first()[0]


#: An open day range: every purchase day.
log = logging.getLogger(__name__)

ALL_DAYS = (None, None)


def middle_day(lo: date, hi: date) -> date:
    return date.fromordinal((lo.toordinal() + hi.toordinal()) // 2)


def _wh(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(run_dir(spark, label))


def _silver_orders_table(spark: SparkSession, orders: DataFrame, wh: Warehouse, end: date | None = None) -> None:
    """Create silver orders for every purchase day up to ``end`` straight from the extract.

    These are the rows a backfill leaves in silver; runners whose job starts from silver
    (gold builds, a single daily upsert) use it as their starting state and skip landing
    those days in bronze.
    """
    landed = bronze.orders_of_days(orders, None, end)
    upsert_table(spark, silver.latest_orders(landed), wh.silver_orders)


# ---------------------------------------------------------------- reports over the star


def sales_by_state_category(spark, landing_dir):
    """Revenue, freight and line count by customer state and product category."""
    s = star(spark, landing_dir)
    return reports.sales_by_state_category(s.fact, s.dim_customers, s.dim_products)


def daily_revenue_by_purchase_date(spark, landing_dir):
    """Orders, lines, revenue and freight per purchase day of the sales fact."""
    return reports.daily_revenue(star(spark, landing_dir).fact)


def monthly_revenue_by_category_label(spark, landing_dir):
    """Monthly revenue per English category label."""
    s = star(spark, landing_dir)
    return reports.monthly_revenue_by_label(s.fact, s.dim_products, s.landing.category_names)


def top_products_by_revenue(spark, landing_dir):
    """The ten products with the highest revenue, ties included."""
    return reports.top_products_by_revenue(star(spark, landing_dir).fact, 10)


def seller_revenue_rank(spark, landing_dir):
    """Revenue, freight and lines per seller over the fact's lines, with a revenue rank."""
    s = star(spark, landing_dir)
    return reports.seller_revenue_rank(s.orders, s.items)


def freight_share_by_state(spark, landing_dir):
    """Freight as a share of item revenue per customer state."""
    s = star(spark, landing_dir)
    return reports.freight_share_by_state(s.fact, s.dim_customers)


def items_per_order_distribution(spark, landing_dir):
    """Orders and revenue by number of fact lines per order."""
    return reports.items_per_order_distribution(star(spark, landing_dir).fact)


def product_pair_cooccurrence(spark, landing_dir):
    """Product pairs bought together in the most orders (top 20 ranks, ties included)."""
    return reports.product_pair_cooccurrence(star(spark, landing_dir).fact, 20)


def sales_wide_view(spark, landing_dir):
    """One wide row per sales line with customer and product attributes."""
    s = star(spark, landing_dir)
    return reports.sales_wide_view(s.fact, s.dim_customers, s.dim_products, s.landing.category_names)


def approx_price_quantiles_by_category(spark, landing_dir):
    """Approximate median, p90 and p99 of line price per category."""
    s = star(spark, landing_dir)
    return reports.approx_price_quantiles_by_category(s.fact, s.dim_products)


def approx_distinct_buyers_by_state_month(spark, landing_dir):
    """Approximate distinct buying persons per state and purchase month."""
    s = star(spark, landing_dir)
    return reports.approx_distinct_buyers_by_state_month(s.orders, s.customers)


def repeat_buyers_by_person(spark, landing_dir):
    """Persons with two or more orders across their customer ids."""
    s = star(spark, landing_dir)
    return reports.repeat_buyers_by_person(s.orders, s.customers)


def customer_first_purchase_cohorts(spark, landing_dir):
    """Monthly first-purchase cohorts and how many buy again in each later month."""
    s = star(spark, landing_dir)
    return reports.customer_first_purchase_cohorts(s.orders, s.customers)


def delivery_delay_by_state(spark, landing_dir):
    """Delivered orders per state with mean delay and late share."""
    s = star(spark, landing_dir)
    return reports.delivery_delay_by_state(s.orders, s.customers)


def seller_delivery_performance(spark, landing_dir):
    """Per seller: delivered fact lines, mean delay against the promised day and late share."""
    s = star(spark, landing_dir)
    return reports.seller_delivery_performance(s.orders, s.items)


def fact_late_item_changes(spark, landing_dir, lag_days: int = 2, start: date = date(2018, 8, 1), end: date = date(2018, 8, 31)):
    """Fact lines made stale by items that landed ``lag_days`` or more after the purchase day.

    A day's lines are written once from the items landed by then; later only purchase days
    ``start`` to ``end`` are refreshed, so their lines are never stale.
    """
    s = star(spark, landing_dir)
    orders = s.orders.where(~F.col(PURCHASE_DATE).between(F.lit(start), F.lit(end))).select("order_id", "customer_id", PURCHASE_DATE)
    in_time = s.landing.items.join(orders.select("order_id", PURCHASE_DATE), "order_id").where(
        F.col("extracted_at") < F.date_add(PURCHASE_DATE, lag_days).cast("timestamp_ntz")).drop(PURCHASE_DATE)
    written = silver.clean_latest(in_time, ("order_id", "order_item_id"))
    return reports.late_item_changes(gold.sales_lines(orders, written), s.items)


def order_lifecycle_durations(spark, landing_dir):
    """Mean hours between order milestones per purchase month."""
    return reports.order_lifecycle_durations(star(spark, landing_dir).orders)


def order_status_counts(spark, landing_dir):
    """Current silver orders per folded status."""
    return reports.order_status_counts(star(spark, landing_dir).orders)


def orders_without_items(spark, landing_dir):
    """Silver orders that no silver line points at."""
    s = star(spark, landing_dir)
    return reports.orders_without_items(s.orders, s.items)


def orphan_items_report(spark, landing_dir):
    """Silver lines without a silver order, by whether the order was rejected or never seen."""
    s = star(spark, landing_dir)
    return reports.orphan_items(s.items, s.orders, s.landing.orders)


def unknown_customer_sales(spark, landing_dir):
    """Fact lines of customers missing from the customer dimension."""
    s = star(spark, landing_dir)
    return reports.unknown_customer_sales(s.fact, s.dim_customers)


def unknown_product_sales(spark, landing_dir):
    """Fact lines of null or unknown products."""
    s = star(spark, landing_dir)
    return reports.unknown_product_sales(s.fact, s.dim_products)


def uncategorized_products(spark, landing_dir):
    """Silver products whose category has no English label."""
    s = star(spark, landing_dir)
    return reports.uncategorized_products(s.products, s.landing.category_names)


def fact_product_key_conflicts(spark, landing_dir):
    """(order, product) pairs repeated on several fact lines."""
    return reports.fact_product_key_conflicts(star(spark, landing_dir).fact)


def hot_product_share(spark, landing_dir):
    """Products holding at least one percent of all raw order lines."""
    return reports.hot_keys(Landing(spark, landing_dir).items, "product_id", 0.01)


def hot_seller_share(spark, landing_dir):
    """Sellers holding at least one percent of all raw order lines."""
    return reports.hot_keys(Landing(spark, landing_dir).items, "seller_id", 0.01)


def city_spelling_variants(spark, landing_dir):
    """City names that differ only by case or outer spaces."""
    return reports.city_spelling_variants(Landing(spark, landing_dir).customers)


def customer_register_changes(spark, landing_dir):
    """Customers with conflicting register versions and the version silver keeps."""
    return reports.customer_register_changes(Landing(spark, landing_dir).customers)


def item_price_corrections(spark, landing_dir):
    """Order lines delivered with more than one price or freight."""
    return reports.item_price_corrections(Landing(spark, landing_dir).items)


def moved_orders_report(spark, landing_dir):
    """Orders whose valid raw rows carry more than one purchase day."""
    return reports.moved_orders(bronze.land_orders(Landing(spark, landing_dir).orders))


def late_arrivals_by_day(spark, landing_dir):
    """Per purchase day, late-landing rows and the greatest lag."""
    return reports.late_arrivals_by_day(bronze.land_orders(Landing(spark, landing_dir).orders))


def duplicate_rows_by_file(spark, landing_dir):
    """Per landing file of orders: rows, repeats inside it, rows also in another file."""
    return reports.duplicate_rows_by_file(Landing(spark, landing_dir).orders)


def column_null_profile(spark, landing_dir):
    """Nulls, blanks and distinct values for every column of the four landing extracts."""
    land = Landing(spark, landing_dir)
    return reports.column_null_profile({
        "landing_orders": land.orders,
        "landing_order_items": land.items,
        "landing_customers": land.customers,
        "landing_products": land.products,
    })


def bronze_silver_reconciliation(spark, landing_dir):
    """Per purchase day, where every bronze order row went."""
    return reports.bronze_silver_reconciliation(bronze.land_orders(Landing(spark, landing_dir).orders))


def daily_upsert_partitions_rewritten(spark, landing_dir):
    """Per purchase day, the partitions and moved rows of its daily silver upsert."""
    return reports.daily_upsert_partitions_rewritten(bronze.land_orders(Landing(spark, landing_dir).orders))


def sorted_preview_silver_orders(spark, landing_dir, n: int = 20):
    """The first ``n`` silver orders in order-id order, for a person to inspect."""
    return sorted_preview(star(spark, landing_dir).orders, ["order_id"], n)


# ---------------------------------------------------------------- bronze jobs


def csv_malformed_rows_report(spark, landing_dir):
    """Lines of the order files that can't be read as an order, each with the reason."""
    times = [T.StructField(f.name, T.TimestampNTZType() if f.name == "order_purchase_timestamp" else f.dataType) for f in ORDERS.fields[:8]]
    return malformed_lines(spark.read.parquet(f"{landing_dir}/landing_order_csv.parquet"), T.StructType(times))


def csv_orders_ingest_with_quarantine(spark, landing_dir):
    """Take the lines of the order files into bronze or the quarantine; all lines as read back from both."""
    wh = _wh(spark, "order-lines")
    counts = order_files.ingest_order_lines(spark, spark.read.parquet(f"{landing_dir}/landing_order_csv.parquet"), wh)
    log.info("order lines: %(accepted)d accepted, %(rejected)d rejected", counts)
    accepted = table_scan(spark, wh.order_lines).drop(PURCHASE_DATE, INGESTED_AT)
    return accepted.unionByName(table_scan(spark, wh.rejected_lines).drop("line"), allowMissingColumns=True)


def landing_orders_validation(spark, landing_dir):
    """Split raw orders into accepted rows and a quarantine table; return all rows with reason."""
    wh = _wh(spark, "validation")
    raw = Landing(spark, landing_dir).orders
    bronze.quarantine_orders(spark, raw, wh.quarantine_orders)
    return bronze.validate_orders(raw)


def bronze_orders_daily_ingest(spark, landing_dir):
    """Land the busiest purchase day into bronze orders; return the rows appended."""
    wh = _wh(spark, "bronze-orders-day")
    raw = Landing(spark, landing_dir).orders
    day = busiest_day(bronze.land_orders(raw))
    bronze.ingest_orders_day(spark, raw, wh.bronze_orders, day)
    return table_scan(spark, wh.bronze_orders).where(F.col(PURCHASE_DATE) == F.lit(day))


def bronze_orders_day_replace(spark, landing_dir):
    """Land the busiest day twice with partition replacement; return that day's bronze rows."""
    wh = _wh(spark, "bronze-orders-replace")
    raw = Landing(spark, landing_dir).orders
    landed = bronze.land_orders(raw)
    lo, hi = day_span(landed)
    day = busiest_day(landed)
    bronze.ingest_orders_range(spark, raw, wh.bronze_orders, lo, hi)
    bronze.replace_orders_day(spark, raw, wh.bronze_orders, day)
    bronze.replace_orders_day(spark, raw, wh.bronze_orders, day)
    return table_scan(spark, wh.bronze_orders).where(F.col(PURCHASE_DATE) == F.lit(day))


def _full_ingest(spark, landing_dir, label, extract, table_of):
    wh = _wh(spark, label)
    table = table_of(wh)
    bronze.ingest_full(spark, Landing(spark, landing_dir).read(extract), table)
    return table_scan(spark, table)


def bronze_items_full_ingest(spark, landing_dir):
    """Full load of the items extract into bronze items."""
    return _full_ingest(spark, landing_dir, "bronze-items", "landing_order_items", lambda w: w.bronze_items)


def bronze_customers_full_ingest(spark, landing_dir):
    """Full load of the customers extract into bronze customers."""
    return _full_ingest(spark, landing_dir, "bronze-customers", "landing_customers", lambda w: w.bronze_customers)


def bronze_products_full_ingest(spark, landing_dir):
    """Full load of the products extract into bronze products."""
    return _full_ingest(spark, landing_dir, "bronze-products", "landing_products", lambda w: w.bronze_products)


# ---------------------------------------------------------------- silver jobs


def _refresh(spark, land: Landing, wh: Warehouse, which: str) -> tuple[int, int]:
    return silver.refresh_full_load(spark, land.read(silver.FULL_LOADS[which][0]), wh, which)


def _silver_refresh(spark, landing_dir, which):
    wh = _wh(spark, f"silver-{which}")
    _refresh(spark, Landing(spark, landing_dir), wh, which)
    return table_scan(spark, getattr(wh, silver.FULL_LOADS[which][2]))


def silver_items_refresh(spark, landing_dir):
    """Clean bronze items to one latest row per (order, line) and replace silver items."""
    return _silver_refresh(spark, landing_dir, "items")


def silver_customers_refresh(spark, landing_dir):
    """Clean bronze customers to one latest row per id and replace silver customers."""
    return _silver_refresh(spark, landing_dir, "customers")


def silver_products_refresh(spark, landing_dir):
    """Clean bronze products to one latest row per id and replace silver products."""
    return _silver_refresh(spark, landing_dir, "products")


def dimensions_refresh_all(spark, landing_dir):
    """Bronze then silver for customers, products and items; row counts per table."""
    wh = _wh(spark, "dimensions")
    land = Landing(spark, landing_dir)
    return silver.refresh_full_loads(
        spark, {name: land.read(silver.FULL_LOADS[name][0]) for name in ("customers", "products", "items")}, wh)


def orders_backfill_range(spark, landing_dir):
    """Backfill every purchase day into bronze and silver orders in one pass; return silver."""
    wh = _wh(spark, "backfill")
    silver.backfill_orders(spark, Landing(spark, landing_dir).orders, wh, *ALL_DAYS)
    return table_scan(spark, wh.silver_orders)


def silver_orders_daily_upsert(spark, landing_dir):
    """Upsert the last purchase day into silver holding every earlier day; return silver."""
    wh = _wh(spark, "silver-orders-day")
    raw = Landing(spark, landing_dir).orders
    _, hi = day_span(bronze.land_orders(raw))
    _silver_orders_table(spark, raw, wh, date.fromordinal(hi.toordinal() - 1))
    bronze.ingest_orders_day(spark, raw, wh.bronze_orders, hi)
    silver.upsert_orders_day(spark, wh, hi)
    return table_scan(spark, wh.silver_orders)


class _Stop(Exception):
    """Stands for a run killed between the bronze and silver steps of a chunk."""


def backfill_resume_after_stop(spark, landing_dir, chunk_days: int = 92):
    """Backfill all days, stop it after the middle chunk's bronze write, restart; return silver."""
    wh = _wh(spark, "backfill-resume")
    raw = Landing(spark, landing_dir).orders
    lo, hi = day_span(bronze.land_orders(raw))
    stop_at = middle_day(lo, hi)

    def stop_once(first: date, last: date) -> None:
        if first <= stop_at <= last:
            raise _Stop()

    try:
        silver.resumable_backfill(spark, raw, wh, lo, hi, chunk_days, after_bronze=stop_once)
    except _Stop:
        pass
    silver.resumable_backfill(spark, raw, wh, lo, hi, chunk_days)
    return table_scan(spark, wh.silver_orders)


def daily_replay_range(spark, landing_dir):
    """Replay the daily bronze and silver jobs over every purchase day; per-day merge counts."""
    wh = _wh(spark, "replay")
    raw = Landing(spark, landing_dir).orders
    lo, hi = day_span(bronze.land_orders(raw))
    return replay.replay_days(spark, raw, wh, lo, hi)


def silver_orders_as_of_day(spark, landing_dir):
    """Silver orders as committed after the middle purchase day of a full replay."""
    wh = _wh(spark, "as-of-day")
    raw = Landing(spark, landing_dir).orders
    lo, hi = day_span(bronze.land_orders(raw))
    replay.replay_days(spark, raw, wh, lo, hi)
    return replay.silver_as_of(spark, wh, middle_day(lo, hi))


def silver_orders_moved_partition_check(spark, landing_dir, chunk_days: int = 92):
    """Build silver by chunked upserts over all days, then count stale rows per partition."""
    wh = _wh(spark, "moved-check")
    raw = Landing(spark, landing_dir).orders
    lo, hi = day_span(bronze.land_orders(raw))
    silver.resumable_backfill(spark, raw, wh, lo, hi, chunk_days)
    return reports.moved_partition_check(table_scan(spark, wh.silver_orders))


def layer_readiness_check(spark, landing_dir):
    """Bronze holds all days, silver only the first half: readiness per bronze day."""
    wh = _wh(spark, "readiness")
    raw = Landing(spark, landing_dir).orders
    lo, hi = day_span(bronze.land_orders(raw))
    mid = middle_day(lo, hi)
    bronze.ingest_orders_range(spark, raw, wh.bronze_orders, lo, hi)
    landed = table_scan(spark, wh.bronze_orders)
    silver_half = silver.latest_orders(landed.where(F.col(PURCHASE_DATE) <= F.lit(mid)))
    upsert_table(spark, silver_half, wh.silver_orders)
    return reports.layer_readiness(landed, table_scan(spark, wh.silver_orders), lo, hi)


# ---------------------------------------------------------------- gold jobs


def _silver_all(spark, land: Landing, wh: Warehouse) -> None:
    silver.backfill_orders(spark, land.orders, wh, *ALL_DAYS)
    for which in ("items", "customers", "products"):
        _refresh(spark, land, wh, which)


def gold_fact_sales_upsert(spark, landing_dir):
    """Build the sales fact from silver into an empty fact; return the fact."""
    wh = _wh(spark, "fact")
    land = Landing(spark, landing_dir)
    _silver_orders_table(spark, land.orders, wh)
    _refresh(spark, land, wh, "items")
    gold.upsert_fact(spark, wh)
    return table_scan(spark, wh.fact_sales)


def gold_dim_customers_scd1(spark, landing_dir):
    """Project silver customers into an empty customer dimension (Type 1 upsert)."""
    wh = _wh(spark, "dim-customers")
    land = Landing(spark, landing_dir)
    _refresh(spark, land, wh, "customers")
    gold.upsert_dimension(spark, gold.customer_dimension(table_scan(spark, wh.silver_customers)), wh.dim_customers)
    return table_scan(spark, wh.dim_customers)


def gold_dim_products_scd1(spark, landing_dir):
    """Project silver products into an empty product dimension (Type 1 upsert)."""
    wh = _wh(spark, "dim-products")
    land = Landing(spark, landing_dir)
    _refresh(spark, land, wh, "products")
    gold.upsert_dimension(spark, gold.product_dimension(table_scan(spark, wh.silver_products)), wh.dim_products)
    return table_scan(spark, wh.dim_products)


def gold_star_refresh(spark, landing_dir):
    """Load all silver tables, then refresh the whole star in one run; row counts per table."""
    wh = _wh(spark, "star")
    land = Landing(spark, landing_dir)
    _silver_all(spark, land, wh)
    return gold.refresh_star(spark, wh)


def landing_to_star(spark, land: Landing):
    """Take landing extracts through bronze, silver and gold tables; fact lines with their dimensions."""
    wh = _wh(spark, "landing-to-star")
    _silver_all(spark, land, wh)
    gold.upsert_fact(spark, wh)
    gold.refresh_dimensions_gold(spark, wh)
    fact, customers, products = (table_scan(spark, t) for t in (wh.fact_sales, wh.dim_customers, wh.dim_products))
    return fact.join(customers, "customer_id", "left").join(products, "product_id", "left").select(
        "order_id", "order_item_id", "customer_id", "product_id", PURCHASE_DATE, "item_value", "freight_value", "city", "state", "category")


def fact_sales_date_range_refresh(spark, landing_dir):
    """Build the fact, then refresh only the middle month of purchase days; return those rows."""
    wh = _wh(spark, "fact-range")
    land = Landing(spark, landing_dir)
    lo, hi = day_span(bronze.land_orders(land.orders))
    _silver_orders_table(spark, land.orders, wh)
    _refresh(spark, land, wh, "items")
    gold.upsert_fact(spark, wh)
    start = middle_day(lo, hi).replace(day=1)
    next_month = date.fromordinal(start.toordinal() + 31).replace(day=1)
    end = date.fromordinal(next_month.toordinal() - 1)
    gold.upsert_fact(spark, wh, start, end)
    return table_scan(spark, wh.fact_sales).where(F.col(PURCHASE_DATE).between(F.lit(start), F.lit(end)))


# ---------------------------------------------------------------- changes, deletion


def incremental_star_refresh(spark, landing_dir, upto: datetime = datetime(2018, 6, 1)):
    """Take in the rows landed until ``upto``, then all later ones; the fact lines that the second run changed."""
    wh = _wh(spark, "incremental")
    land = Landing(spark, landing_dir)
    intake.take_in(spark, land.orders, land.items, wh, upto)
    return intake.take_in(spark, land.orders, land.items, wh).select(
        "order_id", "order_item_id", "change", "customer_id", "product_id", PURCHASE_DATE, "item_value", "freight_value")


def silver_orders_change_feed(spark, landing_dir, day: date = date(2017, 11, 26)):
    """Backfill the days before ``day``, run it early and again when complete, backfill the rest; what each run changed."""
    wh = _wh(spark, "change-feed")
    orders = Landing(spark, landing_dir).orders
    before, after = (date.fromordinal(day.toordinal() + n) for n in (-1, 1))
    change_log.begin(spark, wh.silver_orders, wh.order_changes)
    silver.backfill_orders(spark, orders, wh, ALL_DAYS[0], before)
    for landed in (orders.where(F.col("extracted_at") < F.lit(date.fromordinal(day.toordinal() + 2)).cast("timestamp_ntz")), orders):
        bronze.replace_orders_day(spark, landed, wh.bronze_orders, day)
        silver.upsert_orders_day(spark, wh, day)
    silver.backfill_orders(spark, orders, wh, after, ALL_DAYS[1])
    return change_log.changes(spark, wh.silver_orders, wh.order_changes).select(
        F.col(VERSION).alias("version"), "order_id", "change", "customer_id", "order_status", PURCHASE_DATE, "extracted_at")


def erase_persons_from_all_layers(spark, landing_dir):
    """Build all layers with kept history, then erase the person with the most customer ids; rows per table."""
    wh = _wh(spark, "erasure")
    land = Landing(spark, landing_dir)
    silver.backfill_orders(spark, land.orders, wh, *ALL_DAYS, commit_history=True)
    for which in ("items", "customers", "products"):
        _refresh(spark, land, wh, which)
    gold.upsert_fact(spark, wh)
    gold.refresh_dimensions_gold(spark, wh)
    ids = land.customers.groupBy("customer_unique_id").agg(F.countDistinct("customer_id").alias("n"))
    person = ids.orderBy(F.desc("n"), "customer_unique_id").limit(1).select("customer_unique_id")
    return erasure.erase_persons(spark, person, land.customers, land.orders, wh)


def orders_catchup_missed_days(spark, landing_dir, start: date = date(2017, 5, 1), end: date = date(2018, 8, 31)):
    """Load all days but the Mondays, then those found missing; run, bronze and silver rows of each day."""
    wh = _wh(spark, "catch-up")
    orders = Landing(spark, landing_dir).orders
    days = [date.fromordinal(n) for n in range(start.toordinal(), end.toordinal() + 1)]
    silver.load_orders_days(spark, orders, wh, [d for d in days if d.weekday() != 0])
    silver.catch_up_orders(spark, orders, wh, start, end)
    rows = loaded_days.calendar(spark, wh.bronze_orders, start, end)
    for table, name in ((wh.bronze_orders, "bronze_rows"), (wh.silver_orders, "silver_rows")):
        rows = rows.join(table_scan(spark, table).groupBy(PURCHASE_DATE).agg(F.count(F.lit(1)).alias(name)), PURCHASE_DATE, "left")
    return rows.na.fill(0, ["bronze_rows", "silver_rows"])


def withdraw_faulty_order_deliveries(spark, landing_dir, first: date = date(2018, 8, 1), last: date = date(2018, 8, 14)):
    """Build bronze and silver orders and the fact, then withdraw the orders delivered in two weeks; what changed."""
    wh = _wh(spark, "withdrawal")
    land = Landing(spark, landing_dir)
    silver.backfill_orders(spark, land.orders, wh, *ALL_DAYS)
    _refresh(spark, land, wh, "items")
    gold.upsert_fact(spark, wh)
    return withdrawal.withdraw_deliveries(spark, wh, first, last)


def gold_dimensions_incremental_refresh(spark, landing_dir, upto: datetime = datetime(2018, 9, 1, 1)):
    """Build both dimensions from the rows landed until ``upto``, then refresh them from all; the members changed."""
    wh = _wh(spark, "dimension-changes")
    land = Landing(spark, landing_dir)
    for landed in (F.col("extracted_at") <= F.lit(upto).cast("timestamp_ntz"), F.lit(True)):
        for which, extract in (("customers", land.customers), ("products", land.products)):
            silver.refresh_full_load(spark, extract.where(landed), wh, which)
        changed = gold.refresh_dimensions_gold(spark, wh)
    return changed


# ---------------------------------------------------------------- account versions


def _account_history(spark, landing_dir):
    path = f"{run_dir(spark, 'accounts')}/history"
    feed = Landing(spark, landing_dir).account_feed
    accounts.commit_batches(feed, path)
    return feed, accounts.read_history(spark, path)


def account_batches_merge(spark, landing_dir):
    """Commit every weekly batch as a version; return the latest account table."""
    _, hist = _account_history(spark, landing_dir)
    return accounts.current(hist)


def account_as_of_version(spark, landing_dir):
    """The account table at the middle committed version."""
    _, hist = _account_history(spark, landing_dir)
    lo, hi = version_range(hist)
    return accounts.as_of(hist, (lo + hi) // 2)


def account_history_trim(spark, landing_dir, keep: int = 10):
    """Trim the account history to its last versions; accounts per status at each of them."""
    path = f"{run_dir(spark, 'accounts-trimmed')}/history"
    accounts.commit_batches(Landing(spark, landing_dir).account_feed, path)
    accounts.trim_history(spark, path, keep)
    return accounts.status_counts(accounts.read_history(spark, path))


def account_version_diff(spark, landing_dir):
    """Accounts inserted or changed between the middle and the latest version."""
    _, hist = _account_history(spark, landing_dir)
    lo, hi = version_range(hist)
    return accounts.version_diff(hist, (lo + hi) // 2, hi)


def account_status_periods(spark, landing_dir):
    """Every account's name and status with the range of versions in which they held."""
    return accounts.status_periods(Landing(spark, landing_dir).account_feed)


def account_merge_summary(spark, landing_dir):
    """Per weekly batch: source rows, updated, inserted, untouched and size after."""
    return accounts.merge_summary(Landing(spark, landing_dir).account_feed)


def account_merge_cardinality_violations(spark, landing_dir):
    """Batch rows that repeat an existing account and would fail a keyed merge."""
    return accounts.cardinality_violations(Landing(spark, landing_dir).account_feed)

