"""The reports and layer jobs restated in SQL (DuckDB dialect) over the landing extracts.

Each constant states what the query of the same name returns, from the landing tables
registered as views under their own names. Shared definitions (the purchase date, the
Silver tables, the fact and the dimensions) are common table expressions prepended to
each statement. Load times (``_ingested_at``) cannot be stated and are left out.
"""

from __future__ import annotations

from layercake.sources import landing

# Purchase time: trimmed text, 'yyyy-MM-dd HH:mm:ss' with a space or 'T' before the time.
_LANDED = r"""
landed AS (
  SELECT * EXCLUDE (_t, _pt), CAST(_pt AS DATE) AS purchase_date, _pt AS purchase_ts FROM (
    SELECT *, CASE WHEN regexp_full_match(_t, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
             THEN try_strptime(substr(_t, 1, 10) || ' ' || substr(_t, 12), '%Y-%m-%d %H:%M:%S') END AS _pt
    FROM (SELECT *, regexp_replace(order_purchase_timestamp, '^\s+|\s+$', '', 'g') AS _t FROM landing_orders)))"""


def _latest(source: str, keys: list[str], first: list[str], others: list[str], where: str) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in first + others)
    return (f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(keys)} "
            f"ORDER BY {order}) AS _rn FROM {source} WHERE {where}) WHERE _rn = 1")


def _rest(schema, skip) -> list[str]:
    return [c for c in schema.fieldNames() if c not in skip]


_SILVER_ORDERS = "silver_orders AS (" + _latest(
    "landed", ["order_id"], ["purchase_date", "extracted_at"],
    _rest(landing.ORDERS, ("order_id", "extracted_at")),
    "order_id IS NOT NULL AND customer_id IS NOT NULL AND purchase_date IS NOT NULL") + ")"
_SILVER_ITEMS = "silver_items AS (" + _latest(
    "landing_order_items", ["order_id", "order_item_id"], ["extracted_at"],
    _rest(landing.ORDER_ITEMS, ("order_id", "order_item_id", "extracted_at")),
    "order_id IS NOT NULL AND order_item_id IS NOT NULL") + ")"
_SILVER_CUSTOMERS = "silver_customers AS (" + _latest(
    "landing_customers", ["customer_id"], ["extracted_at"],
    _rest(landing.CUSTOMERS, ("customer_id", "extracted_at")), "customer_id IS NOT NULL") + ")"
_SILVER_PRODUCTS = "silver_products AS (" + _latest(
    "landing_products", ["product_id"], ["extracted_at"],
    _rest(landing.PRODUCTS, ("product_id", "extracted_at")), "product_id IS NOT NULL") + ")"
_FACT = """fact AS (
  SELECT i.order_id, i.order_item_id, o.customer_id, i.product_id, o.purchase_date,
         i.price AS item_value, i.freight_value
  FROM silver_items i JOIN silver_orders o ON i.order_id = o.order_id)"""
_DIMS = """dim_customers AS (SELECT customer_id, customer_city AS city, customer_state AS state FROM silver_customers),
dim_products AS (SELECT product_id, product_category_name AS category FROM silver_products)"""

STAR = "WITH " + ",\n".join([_LANDED, _SILVER_ORDERS, _SILVER_ITEMS, _SILVER_CUSTOMERS, _SILVER_PRODUCTS, _FACT,
                             _DIMS]) + "\n"


def _cents(c: str) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(18,2))) AS DOUBLE)"


SALES_BY_STATE_CATEGORY = STAR + f"""
SELECT c.state, p.category, count(*) AS n_items, {_cents('f.item_value')} AS revenue,
       {_cents('f.freight_value')} AS freight
FROM fact f LEFT JOIN dim_customers c ON f.customer_id = c.customer_id
LEFT JOIN dim_products p ON f.product_id = p.product_id
GROUP BY c.state, p.category"""

DAILY_REVENUE_BY_PURCHASE_DATE = STAR + f"""
SELECT purchase_date, count(DISTINCT order_id) AS n_orders, count(*) AS n_lines,
       {_cents('item_value')} AS revenue, {_cents('freight_value')} AS freight
FROM fact GROUP BY purchase_date"""

MONTHLY_REVENUE_BY_CATEGORY_LABEL = STAR + f"""
SELECT CAST(date_trunc('month', f.purchase_date) AS DATE) AS month, n.product_category_name_english AS label,
       count(*) AS n_lines, {_cents('f.item_value')} AS revenue
FROM fact f LEFT JOIN dim_products p ON f.product_id = p.product_id
LEFT JOIN category_names n ON lower(regexp_replace(p.category, '^\\s+|\\s+$', '', 'g')) = n.product_category_name
GROUP BY 1, 2"""

TOP_PRODUCTS_BY_REVENUE = STAR + f"""
SELECT * FROM (
  SELECT product_id, revenue, n_lines, CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT product_id, {_cents('item_value')} AS revenue, count(*) AS n_lines
        FROM fact WHERE product_id IS NOT NULL GROUP BY product_id))
WHERE rank <= 10"""

SELLER_REVENUE_RANK = STAR + f"""
SELECT seller_id, n_lines, n_orders, revenue, freight,
       CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT i.seller_id, count(*) AS n_lines, count(DISTINCT i.order_id) AS n_orders,
             {_cents('i.price')} AS revenue, {_cents('i.freight_value')} AS freight
      FROM silver_items i WHERE i.order_id IN (SELECT order_id FROM silver_orders)
      GROUP BY i.seller_id)"""

FREIGHT_SHARE_BY_STATE = STAR + """
SELECT state, CAST(rev AS DOUBLE) AS revenue, CAST(fr AS DOUBLE) AS freight,
       CASE WHEN rev <> 0 THEN CAST(fr AS DOUBLE) / CAST(rev AS DOUBLE) END AS freight_share
FROM (SELECT c.state, sum(CAST(f.item_value AS DECIMAL(18,2))) AS rev, sum(CAST(f.freight_value AS DECIMAL(18,2))) AS fr
      FROM fact f LEFT JOIN dim_customers c ON f.customer_id = c.customer_id
      WHERE f.item_value IS NOT NULL AND f.freight_value IS NOT NULL GROUP BY c.state)"""

ITEMS_PER_ORDER_DISTRIBUTION = STAR + """
SELECT n_lines, count(*) AS n_orders, CAST(sum(rev) AS DOUBLE) AS revenue
FROM (SELECT order_id, count(*) AS n_lines, sum(CAST(item_value AS DECIMAL(18,2))) AS rev FROM fact GROUP BY order_id)
GROUP BY n_lines"""

PRODUCT_PAIR_COOCCURRENCE = STAR + """
, op AS (SELECT DISTINCT order_id, product_id FROM fact WHERE product_id IS NOT NULL)
SELECT * FROM (
  SELECT product_a, product_b, n_orders, CAST(rank() OVER (ORDER BY n_orders DESC) AS INTEGER) AS rank
  FROM (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders
        FROM op a JOIN op b ON a.order_id = b.order_id AND a.product_id < b.product_id
        GROUP BY 1, 2))
WHERE rank <= 20"""

SALES_WIDE_VIEW = STAR + """
SELECT f.*, c.city, c.state, p.category, n.product_category_name_english AS category_label
FROM fact f LEFT JOIN dim_customers c ON f.customer_id = c.customer_id
LEFT JOIN dim_products p ON f.product_id = p.product_id
LEFT JOIN category_names n ON lower(regexp_replace(p.category, '^\\s+|\\s+$', '', 'g')) = n.product_category_name"""

REPEAT_BUYERS_BY_PERSON = STAR + """
SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS n_orders, count(DISTINCT o.customer_id) AS n_customer_ids,
       min(o.purchase_date) AS first_date, max(o.purchase_date) AS last_date
FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_unique_id HAVING count(DISTINCT o.order_id) >= 2"""

CUSTOMER_FIRST_PURCHASE_COHORTS = STAR + """
, pm AS (SELECT DISTINCT c.customer_unique_id AS person, CAST(date_trunc('month', o.purchase_date) AS DATE) AS m
         FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.customer_id),
first AS (SELECT person, min(m) AS cohort_month FROM pm GROUP BY person)
SELECT f.cohort_month,
       CAST((year(p.m) - year(f.cohort_month)) * 12 + month(p.m) - month(f.cohort_month) AS INTEGER) AS months_since,
       count(*) AS buyers, any_value(s.cohort_size) AS cohort_size
FROM pm p JOIN first f ON p.person = f.person
JOIN (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY 1) s ON s.cohort_month = f.cohort_month
GROUP BY 1, 2"""

DELIVERY_DELAY_BY_STATE = STAR + """
SELECT c.customer_state AS state, count(*) AS n_delivered,
       avg(date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE))) AS avg_delay_days,
       avg(CASE WHEN CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE) THEN 1.0 ELSE 0.0 END) AS late_share
FROM silver_orders o LEFT JOIN silver_customers c ON o.customer_id = c.customer_id
WHERE o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
GROUP BY 1"""

SELLER_DELIVERY_PERFORMANCE = STAR + """
SELECT i.seller_id, count(*) AS n_lines, count(DISTINCT i.order_id) AS n_orders,
       avg(date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE))) AS avg_delay_days,
       avg(CASE WHEN CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE) THEN 1.0 ELSE 0.0 END) AS late_share
FROM silver_items i JOIN silver_orders o ON i.order_id = o.order_id
WHERE o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
GROUP BY i.seller_id"""

ORDER_LIFECYCLE_DURATIONS = STAR + """
SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month, count(*) AS n_orders,
       avg(date_diff('microsecond', purchase_ts, order_approved_at) / 3600000000.0) AS approve_h,
       avg(date_diff('microsecond', order_approved_at, order_delivered_carrier_date) / 3600000000.0) AS carrier_h,
       avg(date_diff('microsecond', order_delivered_carrier_date, order_delivered_customer_date) / 3600000000.0)
         AS deliver_h
FROM silver_orders GROUP BY 1"""

ORDER_STATUS_COUNTS = STAR + """
SELECT lower(regexp_replace(order_status, '^\\s+|\\s+$', '', 'g')) AS status, count(*) AS n_orders,
       count(*) / (SELECT count(*) FROM silver_orders) AS share
FROM silver_orders GROUP BY 1"""

ORDERS_WITHOUT_ITEMS = STAR + """
SELECT order_id, purchase_date, order_status FROM silver_orders o
WHERE NOT EXISTS (SELECT 1 FROM silver_items i WHERE i.order_id = o.order_id)"""

ORPHAN_ITEMS_REPORT = STAR + """
SELECT i.order_id, i.order_item_id,
       CASE WHEN EXISTS (SELECT 1 FROM landing_orders l WHERE l.order_id = i.order_id) THEN 'order_rejected'
            ELSE 'order_never_seen' END AS reason
FROM silver_items i WHERE NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.order_id = i.order_id)"""

UNKNOWN_CUSTOMER_SALES = STAR + f"""
SELECT customer_id, count(DISTINCT order_id) AS n_orders, count(*) AS n_lines, {_cents('item_value')} AS revenue
FROM fact f WHERE NOT EXISTS (SELECT 1 FROM dim_customers d WHERE d.customer_id = f.customer_id)
GROUP BY customer_id"""

UNKNOWN_PRODUCT_SALES = STAR + f"""
SELECT product_id, count(*) AS n_lines, {_cents('item_value')} AS revenue
FROM fact f WHERE f.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM dim_products d WHERE d.product_id = f.product_id)
GROUP BY product_id"""

UNCATEGORIZED_PRODUCTS = STAR + """
SELECT product_id, product_category_name AS category FROM silver_products p
WHERE NOT EXISTS (SELECT 1 FROM category_names n
                  WHERE n.product_category_name = lower(regexp_replace(p.product_category_name, '^\\s+|\\s+$', '', 'g')))"""

FACT_PRODUCT_KEY_CONFLICTS = STAR + """
SELECT order_id, product_id, count(*) AS n_lines, list_sort(list(order_item_id)) AS line_ids
FROM fact WHERE product_id IS NOT NULL GROUP BY order_id, product_id HAVING count(*) >= 2"""

HOT_PRODUCT_SHARE = """
SELECT product_id, count(*) AS n_rows, count(*) / (SELECT count(*) FROM landing_order_items) AS share
FROM landing_order_items WHERE product_id IS NOT NULL GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM landing_order_items)"""

HOT_SELLER_SHARE = """
SELECT seller_id, count(*) AS n_rows, count(*) / (SELECT count(*) FROM landing_order_items) AS share
FROM landing_order_items WHERE seller_id IS NOT NULL GROUP BY seller_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM landing_order_items)"""

CITY_SPELLING_VARIANTS = """
SELECT folded, count(*) AS n_spellings, sum(n) AS n_rows, list_sort(list(raw)) AS spellings
FROM (SELECT lower(regexp_replace(customer_city, '^\\s+|\\s+$', '', 'g')) AS folded, customer_city AS raw, count(*) AS n
      FROM landing_customers WHERE customer_city IS NOT NULL GROUP BY 1, 2)
GROUP BY folded HAVING count(*) >= 2"""

CUSTOMER_REGISTER_CHANGES = "WITH " + _SILVER_CUSTOMERS + """
SELECT v.customer_id, v.n_versions, s.customer_city AS kept_city, s.customer_state AS kept_state,
       s.customer_zip_code_prefix AS kept_zip
FROM (SELECT customer_id, count(*) AS n_versions FROM (
        SELECT DISTINCT customer_id, customer_zip_code_prefix, customer_city, customer_state
        FROM landing_customers WHERE customer_id IS NOT NULL) GROUP BY 1 HAVING count(*) >= 2) v
JOIN silver_customers s ON s.customer_id = v.customer_id"""

ITEM_PRICE_CORRECTIONS = "WITH " + _SILVER_ITEMS + """
, v AS (SELECT order_id, order_item_id, count(*) AS n_versions FROM (
          SELECT DISTINCT order_id, order_item_id, price, freight_value FROM landing_order_items
          WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL) GROUP BY 1, 2 HAVING count(*) >= 2),
first AS (SELECT * FROM (SELECT order_id, order_item_id, price, row_number() OVER (
            PARTITION BY order_id, order_item_id ORDER BY extracted_at ASC NULLS FIRST, price ASC NULLS FIRST) AS rn
          FROM landing_order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL) WHERE rn = 1)
SELECT v.order_id, v.order_item_id, v.n_versions, f.price AS first_price, s.price AS kept_price,
       s.freight_value AS kept_freight
FROM v JOIN first f USING (order_id, order_item_id) JOIN silver_items s USING (order_id, order_item_id)"""

MOVED_ORDERS_REPORT = "WITH " + _LANDED + """
SELECT order_id, min(purchase_date) AS first_date, max(purchase_date) AS final_date,
       count(DISTINCT purchase_date) AS n_dates
FROM landed WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND purchase_date IS NOT NULL
GROUP BY order_id HAVING count(DISTINCT purchase_date) >= 2"""

LATE_ARRIVALS_BY_DAY = "WITH " + _LANDED + """
SELECT purchase_date, count(*) AS n_rows,
       count(*) FILTER (WHERE date_diff('day', purchase_date, CAST(extracted_at AS DATE)) > 1) AS late_rows,
       CAST(max(date_diff('day', purchase_date, CAST(extracted_at AS DATE))) AS INTEGER) AS max_lag_days
FROM landed WHERE purchase_date IS NOT NULL GROUP BY purchase_date"""

DUPLICATE_ROWS_BY_FILE = """
WITH per_file_row AS (
  SELECT source_file, order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
         order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, extracted_at,
         count(*) AS n
  FROM landing_orders GROUP BY ALL),
files_per_row AS (
  SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
         order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
         count(*) AS files
  FROM (SELECT DISTINCT * EXCLUDE (extracted_at, n) FROM per_file_row) GROUP BY ALL)
SELECT p.source_file, sum(p.n) AS n_rows, sum(p.n) - count(*) AS repeated_rows,
       count(*) FILTER (WHERE f.files > 1) AS repeated_elsewhere
FROM per_file_row p JOIN files_per_row f ON
  p.order_id IS NOT DISTINCT FROM f.order_id AND p.customer_id IS NOT DISTINCT FROM f.customer_id
  AND p.order_status IS NOT DISTINCT FROM f.order_status
  AND p.order_purchase_timestamp IS NOT DISTINCT FROM f.order_purchase_timestamp
  AND p.order_approved_at IS NOT DISTINCT FROM f.order_approved_at
  AND p.order_delivered_carrier_date IS NOT DISTINCT FROM f.order_delivered_carrier_date
  AND p.order_delivered_customer_date IS NOT DISTINCT FROM f.order_delivered_customer_date
  AND p.order_estimated_delivery_date IS NOT DISTINCT FROM f.order_estimated_delivery_date
GROUP BY p.source_file"""


def _profile(table: str, schema) -> str:
    parts = []
    for f in schema.fields:
        blank = (f"count(*) FILTER (WHERE {f.name} IS NOT NULL AND trim({f.name}, ' ') = '')"
                 if f.dataType.simpleString() == "string" else "0")
        parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS n_rows, "
                     f"count(*) - count({f.name}) AS nulls, CAST({blank} AS BIGINT) AS blanks, "
                     f"count(DISTINCT {f.name}) AS distinct_values FROM {table}")
    return "\nUNION ALL ".join(parts)


COLUMN_NULL_PROFILE = "\nUNION ALL ".join(
    _profile(t, landing.SCHEMAS[t]) for t in ("landing_orders", "landing_order_items", "landing_customers",
                                              "landing_products"))

BRONZE_SILVER_RECONCILIATION = STAR + """
, days AS (SELECT purchase_date, count(*) AS bronze_rows,
                  count(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL) AS null_key_rows
           FROM landed WHERE purchase_date IS NOT NULL GROUP BY 1),
valid AS (SELECT DISTINCT purchase_date, order_id FROM landed
          WHERE purchase_date IS NOT NULL AND order_id IS NOT NULL AND customer_id IS NOT NULL),
fate AS (SELECT v.purchase_date, count(*) AS valid_orders,
                count(*) FILTER (WHERE s.purchase_date <> v.purchase_date) AS moved_out
         FROM valid v LEFT JOIN silver_orders s ON s.order_id = v.order_id GROUP BY 1),
kept AS (SELECT purchase_date, count(*) AS silver_rows FROM silver_orders GROUP BY 1)
SELECT d.purchase_date, d.bronze_rows, d.null_key_rows, coalesce(f.valid_orders, 0) AS valid_orders,
       coalesce(f.moved_out, 0) AS moved_out, coalesce(k.silver_rows, 0) AS silver_rows
FROM days d LEFT JOIN fate f USING (purchase_date) LEFT JOIN kept k USING (purchase_date)"""

DAILY_UPSERT_PARTITIONS_REWRITTEN = "WITH " + _LANDED + """
, days AS (SELECT DISTINCT order_id, purchase_date FROM landed
           WHERE purchase_date IS NOT NULL AND order_id IS NOT NULL AND customer_id IS NOT NULL),
steps AS (SELECT *, lag(purchase_date) OVER (PARTITION BY order_id ORDER BY purchase_date) AS prev FROM days)
SELECT purchase_date, count(*) AS source_rows, count(prev) AS moved_rows,
       count(DISTINCT prev) + 1 AS partitions_rewritten
FROM steps GROUP BY purchase_date"""

LANDING_ORDERS_VALIDATION = "WITH " + _LANDED + """
SELECT * EXCLUDE (purchase_date, purchase_ts),
       CASE WHEN order_id IS NULL THEN 'null_order_id' WHEN customer_id IS NULL THEN 'null_customer_id'
            WHEN purchase_date IS NULL THEN 'bad_purchase_time' END AS reject_reason
FROM landed"""

GOLD_FACT_SALES_UPSERT = STAR + "SELECT * FROM fact"

GOLD_DIM_CUSTOMERS_SCD1 = STAR + "SELECT * FROM dim_customers"

GOLD_DIM_PRODUCTS_SCD1 = STAR + "SELECT * FROM dim_products"

GOLD_STAR_REFRESH = STAR + """
SELECT 'fact_sales' AS table_name, count(*) AS rows FROM fact
UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'dim_products', count(*) FROM dim_products"""

DIMENSIONS_REFRESH_ALL = STAR + """
SELECT 'customers' AS table_name, (SELECT count(*) FROM landing_customers) AS bronze_rows,
       (SELECT count(*) FROM silver_customers) AS silver_rows
UNION ALL SELECT 'products', (SELECT count(*) FROM landing_products), (SELECT count(*) FROM silver_products)
UNION ALL SELECT 'items', (SELECT count(*) FROM landing_order_items), (SELECT count(*) FROM silver_items)"""

DAILY_REPLAY_RANGE = STAR + """
, span AS (SELECT min(purchase_date) AS lo, max(purchase_date) AS hi FROM landed),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS purchase_date FROM span),
valid AS (SELECT DISTINCT order_id, purchase_date FROM landed
          WHERE purchase_date IS NOT NULL AND order_id IS NOT NULL AND customer_id IS NOT NULL),
first AS (SELECT order_id, min(purchase_date) AS first_day FROM valid GROUP BY 1),
per_day AS (SELECT v.purchase_date, count(*) AS source_rows,
                   count(*) FILTER (WHERE f.first_day < v.purchase_date) AS updated
            FROM valid v JOIN first f USING (order_id) GROUP BY 1),
rows AS (SELECT purchase_date, count(*) AS bronze_rows FROM landed WHERE purchase_date IS NOT NULL GROUP BY 1),
new AS (SELECT first_day AS purchase_date, count(*) AS n FROM first GROUP BY 1)
SELECT c.purchase_date, coalesce(r.bronze_rows, 0) AS bronze_rows, coalesce(p.source_rows, 0) AS source_rows,
       coalesce(p.updated, 0) AS updated, coalesce(p.source_rows, 0) - coalesce(p.updated, 0) AS inserted,
       CAST(sum(coalesce(n.n, 0)) OVER (ORDER BY c.purchase_date) AS BIGINT) AS silver_rows
FROM cal c LEFT JOIN rows r USING (purchase_date) LEFT JOIN per_day p USING (purchase_date)
LEFT JOIN new n USING (purchase_date)"""

SILVER_ORDERS_MOVED_PARTITION_CHECK = STAR + """
SELECT purchase_date, count(*) AS rows, CAST(0 AS BIGINT) AS stale_rows FROM silver_orders GROUP BY 1"""

LAYER_READINESS_CHECK = STAR + """
, span AS (SELECT min(purchase_date) AS lo, max(purchase_date) AS hi FROM landed),
mid AS (SELECT lo + CAST(floor(date_diff('day', lo, hi) / 2) AS INTEGER) AS m FROM span),
half AS (SELECT DISTINCT order_id FROM landed, mid
         WHERE purchase_date <= m AND order_id IS NOT NULL AND customer_id IS NOT NULL AND purchase_date IS NOT NULL),
rows AS (SELECT purchase_date, count(*) AS bronze_rows FROM landed WHERE purchase_date IS NOT NULL GROUP BY 1),
missing AS (SELECT purchase_date, count(DISTINCT order_id) AS missing_keys FROM landed
            WHERE purchase_date IS NOT NULL AND order_id IS NOT NULL AND customer_id IS NOT NULL
              AND order_id NOT IN (SELECT order_id FROM half) GROUP BY 1)
SELECT r.purchase_date, r.bronze_rows, coalesce(m.missing_keys, 0) AS missing_keys,
       coalesce(m.missing_keys, 0) = 0 AS ready
FROM rows r LEFT JOIN missing m USING (purchase_date)"""

ACCOUNT_BATCHES = """
WITH batch_rows AS (
  SELECT * EXCLUDE (_rn) FROM (SELECT account_id, name, status, batch_no, row_number() OVER (
    PARTITION BY batch_no, account_id ORDER BY changed_at DESC NULLS LAST, status DESC NULLS LAST,
    name DESC NULLS LAST) AS _rn FROM account_status_feed) WHERE _rn = 1)"""


def _account_version(v: str) -> str:
    return (f"SELECT account_id, name, status FROM (SELECT *, row_number() OVER (PARTITION BY account_id "
            f"ORDER BY batch_no DESC) AS rn FROM batch_rows WHERE batch_no <= {v}) WHERE rn = 1")


ACCOUNT_BATCHES_MERGE = ACCOUNT_BATCHES + "\n" + _account_version("(SELECT max(batch_no) FROM account_status_feed)")

_MID_VERSION = ("(SELECT CAST(floor((min(batch_no) + max(batch_no)) / 2) AS INTEGER) FROM account_status_feed)")

ACCOUNT_AS_OF_VERSION = ACCOUNT_BATCHES + "\n" + _account_version(_MID_VERSION)

ACCOUNT_VERSION_DIFF = ACCOUNT_BATCHES + f"""
, a AS ({_account_version(_MID_VERSION)}),
b AS ({_account_version("(SELECT max(batch_no) FROM account_status_feed)")})
SELECT b.account_id, CASE WHEN a.account_id IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       a.name AS old_name, a.status AS old_status, b.name AS new_name, b.status AS new_status
FROM b LEFT JOIN a ON a.account_id = b.account_id
WHERE a.account_id IS NULL OR a.name IS DISTINCT FROM b.name OR a.status IS DISTINCT FROM b.status"""

ACCOUNT_MERGE_SUMMARY = """
WITH first AS (SELECT account_id, min(batch_no) AS first_batch FROM account_status_feed GROUP BY 1),
per AS (SELECT batch_no, account_id, count(*) AS n FROM account_status_feed GROUP BY 1, 2),
b AS (SELECT p.batch_no, sum(p.n) AS source_rows, count(*) AS merged_rows,
             count(*) FILTER (WHERE f.first_batch < p.batch_no) AS updated
      FROM per p JOIN first f USING (account_id) GROUP BY 1)
SELECT batch_no, CAST(source_rows AS BIGINT) AS source_rows, merged_rows, updated, merged_rows - updated AS inserted,
       CAST(sum(merged_rows - updated) OVER (ORDER BY batch_no) AS BIGINT) - (merged_rows - updated) - updated AS untouched,
       CAST(sum(merged_rows - updated) OVER (ORDER BY batch_no) AS BIGINT) AS total_after
FROM b"""

ACCOUNT_MERGE_CARDINALITY_VIOLATIONS = """
WITH first AS (SELECT account_id, min(batch_no) AS first_batch FROM account_status_feed GROUP BY 1)
SELECT p.batch_no, p.account_id, p.n_rows FROM (
  SELECT batch_no, account_id, count(*) AS n_rows FROM account_status_feed GROUP BY 1, 2 HAVING count(*) >= 2) p
JOIN first f USING (account_id) WHERE f.first_batch < p.batch_no"""

#: Queries whose whole output the SQL states, by query name.
RESTATEMENTS = {
    "sales_by_state_category": SALES_BY_STATE_CATEGORY,
    "daily_revenue_by_purchase_date": DAILY_REVENUE_BY_PURCHASE_DATE,
    "monthly_revenue_by_category_label": MONTHLY_REVENUE_BY_CATEGORY_LABEL,
    "top_products_by_revenue": TOP_PRODUCTS_BY_REVENUE,
    "seller_revenue_rank": SELLER_REVENUE_RANK,
    "freight_share_by_state": FREIGHT_SHARE_BY_STATE,
    "items_per_order_distribution": ITEMS_PER_ORDER_DISTRIBUTION,
    "product_pair_cooccurrence": PRODUCT_PAIR_COOCCURRENCE,
    "sales_wide_view": SALES_WIDE_VIEW,
    "repeat_buyers_by_person": REPEAT_BUYERS_BY_PERSON,
    "customer_first_purchase_cohorts": CUSTOMER_FIRST_PURCHASE_COHORTS,
    "delivery_delay_by_state": DELIVERY_DELAY_BY_STATE,
    "order_lifecycle_durations": ORDER_LIFECYCLE_DURATIONS,
    "seller_delivery_performance": SELLER_DELIVERY_PERFORMANCE,
    "order_status_counts": ORDER_STATUS_COUNTS,
    "orders_without_items": ORDERS_WITHOUT_ITEMS,
    "orphan_items_report": ORPHAN_ITEMS_REPORT,
    "unknown_customer_sales": UNKNOWN_CUSTOMER_SALES,
    "unknown_product_sales": UNKNOWN_PRODUCT_SALES,
    "uncategorized_products": UNCATEGORIZED_PRODUCTS,
    "fact_product_key_conflicts": FACT_PRODUCT_KEY_CONFLICTS,
    "hot_product_share": HOT_PRODUCT_SHARE,
    "hot_seller_share": HOT_SELLER_SHARE,
    "city_spelling_variants": CITY_SPELLING_VARIANTS,
    "customer_register_changes": CUSTOMER_REGISTER_CHANGES,
    "item_price_corrections": ITEM_PRICE_CORRECTIONS,
    "moved_orders_report": MOVED_ORDERS_REPORT,
    "late_arrivals_by_day": LATE_ARRIVALS_BY_DAY,
    "duplicate_rows_by_file": DUPLICATE_ROWS_BY_FILE,
    "column_null_profile": COLUMN_NULL_PROFILE,
    "bronze_silver_reconciliation": BRONZE_SILVER_RECONCILIATION,
    "landing_orders_validation": LANDING_ORDERS_VALIDATION,
    "daily_upsert_partitions_rewritten": DAILY_UPSERT_PARTITIONS_REWRITTEN,
    "gold_fact_sales_upsert": GOLD_FACT_SALES_UPSERT,
    "gold_dim_customers_scd1": GOLD_DIM_CUSTOMERS_SCD1,
    "gold_dim_products_scd1": GOLD_DIM_PRODUCTS_SCD1,
    "gold_star_refresh": GOLD_STAR_REFRESH,
    "dimensions_refresh_all": DIMENSIONS_REFRESH_ALL,
    "daily_replay_range": DAILY_REPLAY_RANGE,
    "silver_orders_moved_partition_check": SILVER_ORDERS_MOVED_PARTITION_CHECK,
    "layer_readiness_check": LAYER_READINESS_CHECK,
    "account_batches_merge": ACCOUNT_BATCHES_MERGE,
    "account_as_of_version": ACCOUNT_AS_OF_VERSION,
    "account_version_diff": ACCOUNT_VERSION_DIFF,
    "account_merge_summary": ACCOUNT_MERGE_SUMMARY,
    "account_merge_cardinality_violations": ACCOUNT_MERGE_CARDINALITY_VIOLATIONS,
}

#: SQL for the silver tables, whose load-time column the SQL cannot state (compare the rest).
SILVER_ORDERS = STAR + "SELECT * EXCLUDE (purchase_ts) FROM silver_orders"
SILVER_ITEMS = STAR + "SELECT * FROM silver_items"
SILVER_CUSTOMERS = STAR + "SELECT * FROM silver_customers"
SILVER_PRODUCTS = STAR + "SELECT * FROM silver_products"

_MIDDLE_DAY = ("(SELECT lo + CAST(floor(date_diff('day', lo, hi) / 2) AS INTEGER) FROM "
               "(SELECT min(purchase_date) AS lo, max(purchase_date) AS hi FROM landed))")
_BUSIEST_DAY = ("(SELECT purchase_date FROM landed WHERE purchase_date IS NOT NULL GROUP BY 1 "
                "ORDER BY count(*) DESC, purchase_date LIMIT 1)")

#: Silver orders as committed after the middle purchase day of the span.
SILVER_ORDERS_AS_OF_MIDDLE_DAY = "WITH " + _LANDED + ", " + _SILVER_ORDERS.replace(
    "FROM landed WHERE", f"FROM landed WHERE purchase_date <= {_MIDDLE_DAY} AND") + \
    "\nSELECT * EXCLUDE (purchase_ts) FROM silver_orders"

#: Bronze rows of the busiest purchase day (ties: the earliest), landed once.
BRONZE_ORDERS_OF_BUSIEST_DAY = "WITH " + _LANDED + f"""
SELECT * EXCLUDE (purchase_ts) FROM landed WHERE purchase_date = {_BUSIEST_DAY}"""

#: The first 20 silver orders by order id.
SORTED_PREVIEW_SILVER_ORDERS = STAR + "SELECT * EXCLUDE (purchase_ts) FROM silver_orders ORDER BY order_id LIMIT 20"

#: Fact rows of the calendar month holding the middle purchase day.
FACT_SALES_OF_MIDDLE_MONTH = STAR + f"""
SELECT * FROM fact
WHERE date_trunc('month', purchase_date) = date_trunc('month', {_MIDDLE_DAY})"""

RESTATEMENTS["fact_sales_date_range_refresh"] = FACT_SALES_OF_MIDDLE_MONTH

#: Bronze and silver rows per purchase day from May 2017 to August 2018, with Mondays loaded by a second run.
ORDERS_CATCHUP_MISSED_DAYS = "WITH " + _LANDED + ", span AS (SELECT * FROM landed WHERE purchase_date BETWEEN '2017-05-01' AND '2018-08-31'), " \
    + _SILVER_ORDERS.replace("FROM landed WHERE", "FROM span WHERE") + """,
days AS (SELECT CAST(unnest(generate_series(DATE '2017-05-01', DATE '2018-08-31', INTERVAL 1 DAY)) AS DATE) AS purchase_date)
SELECT purchase_date, CASE WHEN dayofweek(purchase_date) = 1 THEN 2 ELSE 1 END AS run,
       (SELECT count(*) FROM span s WHERE s.purchase_date = d.purchase_date) AS bronze_rows,
       (SELECT count(*) FROM silver_orders s WHERE s.purchase_date = d.purchase_date) AS silver_rows
FROM days d"""


def _dimensions(name: str, upto: str) -> str:
    """Members of both dimensions from the rows landed until a time, as a named subquery."""
    customers, products = (x.split(" AS ", 1)[1].replace(" WHERE ", f" WHERE extracted_at <= {upto} AND ", 1) for x in (_SILVER_CUSTOMERS, _SILVER_PRODUCTS))
    return f"""{name} AS (
  SELECT 'dim_customers' AS table_name, customer_id AS member_id, customer_city AS city, customer_state AS state, NULL AS category FROM {customers}
  UNION ALL SELECT 'dim_products', product_id, NULL, NULL, product_category_name FROM {products})"""


#: Members of the dimensions that rows landed after 2018-09-01 01:00 insert or change.
GOLD_DIMENSIONS_INCREMENTAL_REFRESH = f"""WITH {_dimensions("earlier", "TIMESTAMP '2018-09-01 01:00:00'")}, {_dimensions("later", "'infinity'")}
SELECT n.table_name, n.member_id, CASE WHEN o.member_id IS NULL THEN 'inserted' ELSE 'updated' END AS change, n.city, n.state, n.category
FROM later n LEFT JOIN earlier o USING (table_name, member_id)
WHERE o.member_id IS NULL OR (n.city, n.state, n.category) IS DISTINCT FROM (o.city, o.state, o.category)"""

#: Accounts per status at each of the last ten versions.
ACCOUNT_HISTORY_TRIM = """
WITH best AS (
  SELECT *, row_number() OVER (PARTITION BY batch_no, account_id ORDER BY changed_at DESC, status DESC NULLS LAST, name DESC NULLS LAST) AS rank
  FROM account_status_feed),
versions AS (SELECT unnest(range(greatest(0, max(batch_no) - 9), max(batch_no) + 1)) AS version FROM account_status_feed),
held AS (
  SELECT version, status, row_number() OVER (PARTITION BY version, account_id ORDER BY batch_no DESC) AS age
  FROM versions JOIN best ON batch_no <= version WHERE rank = 1)
SELECT CAST(version AS INTEGER) AS version, status, count(*) AS n_accounts FROM held WHERE age = 1 GROUP BY 1, 2"""

RESTATEMENTS["orders_catchup_missed_days"] = ORDERS_CATCHUP_MISSED_DAYS
RESTATEMENTS["gold_dimensions_incremental_refresh"] = GOLD_DIMENSIONS_INCREMENTAL_REFRESH
RESTATEMENTS["account_history_trim"] = ACCOUNT_HISTORY_TRIM

#: Orders whose silver row was delivered from 1 to 14 August 2018, before and after such rows are withdrawn.
WITHDRAW_FAULTY_ORDER_DELIVERIES = STAR.rstrip() + """,
sound AS (SELECT * FROM landed WHERE CAST(extracted_at AS DATE) NOT BETWEEN '2018-08-01' AND '2018-08-14'),
""" + _SILVER_ORDERS.replace("silver_orders AS", "kept_orders AS").replace("FROM landed WHERE", "FROM sound WHERE") + """
SELECT o.order_id, CASE WHEN k.order_id IS NULL THEN 'removed' ELSE 'restored' END AS change,
       o.order_status AS old_status, k.order_status AS new_status, o.purchase_date AS old_date, k.purchase_date AS new_date,
       CASE WHEN k.order_id IS NULL THEN (SELECT count(*) FROM fact f WHERE f.order_id = o.order_id) ELSE 0 END AS deleted_lines
FROM silver_orders o LEFT JOIN kept_orders k ON o.order_id = k.order_id
WHERE CAST(o.extracted_at AS DATE) BETWEEN '2018-08-01' AND '2018-08-14'"""

RESTATEMENTS["withdraw_faulty_order_deliveries"] = WITHDRAW_FAULTY_ORDER_DELIVERIES
