"""Erase persons on request from every layer and from all kept versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layercake.operators import change_log
from layercake.operators.lookup import bounded_broadcast
from layercake.operators.merge import delete_rows
from layercake.plans.warehouse import Warehouse
from layercake.session import materialize
from layercake.sources.tables import exists


def erase_persons(spark: SparkSession, persons: DataFrame, customers: DataFrame, orders: DataFrame, wh: Warehouse) -> DataFrame:
    """Delete all rows of the persons in ``persons`` (``customer_unique_id``).

    The raw extracts tell which customer ids are theirs and which orders those placed. Every row of
    bronze, silver and gold that holds a person, customer id or order of them goes, and so do the
    versions kept of silver orders. Returns the deleted and kept rows of each table; erasing the same
    persons again deletes nothing. The extracts themselves aren't changed: delete the persons there
    too, or the next full load brings them back.
    """
    persons = materialize(persons.select("customer_unique_id").distinct())
    ids = materialize(customers.join(bounded_broadcast(persons), "customer_unique_id", "left_semi").select("customer_id").dropna().distinct())
    placed = materialize(orders.join(bounded_broadcast(ids), "customer_id", "left_semi").select("order_id").dropna().distinct())
    of_order, of_customer = {"order_id": placed}, {"customer_id": ids}
    of_person = {"customer_unique_id": persons}

    if exists(spark, wh.silver_orders_versions):
        delete_rows(spark, wh.silver_orders_versions, of_order | of_customer)
    if change_log.begun(spark, wh.order_changes):
        change_log.erase(spark, wh.silver_orders, wh.order_changes, of_order | of_customer)
    report = [(layer, name, *delete_rows(spark, table, held)) for layer, name, table, held in (
        ("gold", "fact_sales", wh.fact_sales, of_order | of_customer),
        ("gold", "dim_customers", wh.dim_customers, of_customer),
        ("silver", "orders", wh.silver_orders, of_order | of_customer),
        ("silver", "items", wh.silver_items, of_order),
        ("silver", "customers", wh.silver_customers, of_customer | of_person),
        ("bronze", "orders", wh.bronze_orders, of_order | of_customer),
        ("bronze", "items", wh.bronze_items, of_order),
        ("bronze", "customers", wh.bronze_customers, of_customer | of_person),
    )]
    return spark.createDataFrame(report, "layer string, table_name string, deleted_rows bigint, kept_rows bigint")
