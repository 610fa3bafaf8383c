"""Every query with a SQL restatement returns the same rows as the SQL run in DuckDB."""

from __future__ import annotations

import os

import pytest

from layercake.plans import runs
from layercake.plans.sql import reports_sql
from tests.compare import diff, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, duck

SCALE = os.environ.get("LAYERCAKE_TEST_SCALE", "sf0.01")


@pytest.fixture(scope="module")
def con():
    return duck(SCALE)


@pytest.mark.parametrize("name", sorted(reports_sql.RESTATEMENTS))
def test_query_matches_sql(spark, con, name):
    df = getattr(runs, name)(spark, data_dir(SCALE))
    sql = reports_sql.RESTATEMENTS[name]
    sql_cols = list(con.sql(sql).columns)
    assert sorted(df.columns) == sorted(sql_cols)
    got, want = rows_of_spark(df, sql_cols), rows_of_duck(con, sql, sql_cols)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name,sql", [
    ("orders_backfill_range", reports_sql.SILVER_ORDERS),
    ("silver_orders_daily_upsert", reports_sql.SILVER_ORDERS),
    ("backfill_resume_after_stop", reports_sql.SILVER_ORDERS),
    ("silver_items_refresh", reports_sql.SILVER_ITEMS),
    ("silver_customers_refresh", reports_sql.SILVER_CUSTOMERS),
    ("silver_products_refresh", reports_sql.SILVER_PRODUCTS),
    ("silver_orders_as_of_day", reports_sql.SILVER_ORDERS_AS_OF_MIDDLE_DAY),
    ("bronze_orders_daily_ingest", reports_sql.BRONZE_ORDERS_OF_BUSIEST_DAY),
    ("bronze_orders_day_replace", reports_sql.BRONZE_ORDERS_OF_BUSIEST_DAY),
    ("sorted_preview_silver_orders", reports_sql.SORTED_PREVIEW_SILVER_ORDERS),
])
def test_silver_tables_match_sql(spark, con, name, sql):
    df = getattr(runs, name)(spark, data_dir(SCALE))
    cols = [c for c in df.columns if c != "_ingested_at"]
    got, want = rows_of_spark(df, cols), rows_of_duck(con, sql, cols)
    assert got == want, diff(got, want)


def test_approx_distinct_buyers_within_bounds(spark, con):
    exact_sql = reports_sql.STAR + """
    SELECT c.customer_state AS state, CAST(date_trunc('month', o.purchase_date) AS DATE) AS month,
           count(DISTINCT c.customer_unique_id) AS buyers
    FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.customer_id GROUP BY 1, 2"""
    exact = {(r[0], r[1]): r[2] for r in con.sql(exact_sql).fetchall()}
    got = {(r["state"], r["month"]): r["buyers"]
           for r in runs.approx_distinct_buyers_by_state_month(spark, data_dir(SCALE)).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (1 if n < 20 else 0.05 * n), (k, got[k], n)


def test_approx_price_quantiles_within_rank_bounds(spark, con):
    import math

    values_sql = reports_sql.STAR + """
    SELECT p.category, f.item_value FROM fact f LEFT JOIN dim_products p ON f.product_id = p.product_id
    WHERE f.item_value IS NOT NULL"""
    groups = {}
    for cat, v in con.sql(values_sql).fetchall():
        groups.setdefault(cat, []).append(v)
    got = {r["category"]: r for r in runs.approx_price_quantiles_by_category(spark, data_dir(SCALE)).collect()}
    assert set(got) == set(groups)
    for cat, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[cat]["n_lines"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = got[cat][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (cat, q)
