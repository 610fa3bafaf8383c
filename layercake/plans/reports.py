"""Reports over the star and the layers: pure ``DataFrame -> DataFrame`` transforms.

Inputs are named after the tables they expect:

* ``landed``    - bronze order rows (landing rows plus ``purchase_date``), all days;
* ``orders``    - silver orders; ``items``, ``customers``, ``products`` - silver tables;
* ``fact``      - the sales fact; ``dim_customers`` / ``dim_products`` - Type 1 dimensions;
* ``labels``    - the category label list (``category_names``);
* ``raw_*``     - a landing extract as delivered.

Money is summed on the cents (decimal) and returned as double. Dimension lookups are
left joins on the dimension key; a key that holds a large share of the fact (a hot
product, or null ids) is split across tasks by adaptive skew-join handling.
"""

from __future__ import annotations

from fractions import Fraction
from typing import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layercake.functions.money import cents, exact_sum
from layercake.functions.text import fold, fold_spaces, is_blank
from layercake.functions.timestamps import days_between, hours_between, month_start, parse_purchase_time
from layercake.operators.dedup import drop_null_keys, latest_per_key
from layercake.operators.lookup import bounded_broadcast
from layercake.operators.ranking import global_rank, top_k_with_ties
from layercake.plans.silver import ORDER_REQUIRED, latest_orders
from layercake.session import materialize

# ---------------------------------------------------------------- star lookups


def with_customer(fact: DataFrame, dim_customers: DataFrame, cols=("state",)) -> DataFrame:
    """Fact rows with customer attributes; unknown customers give nulls."""
    return fact.join(dim_customers.select("customer_id", *cols), "customer_id", "left")


def with_product(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Fact rows with the product category; unknown or null products give null."""
    return fact.join(dim_products.select("product_id", "category"), "product_id", "left")


def with_label(df: DataFrame, labels: DataFrame, category: str = "category", out: str = "category_label") -> DataFrame:
    """Attach the English label of a category, matched after trimming and lower-casing."""
    lab = labels.select(F.col("product_category_name").alias("_code"),
                        F.col("product_category_name_english").alias(out))
    return (df.withColumn("_code", fold(category))
            .join(bounded_broadcast(lab), "_code", "left").drop("_code"))


# ---------------------------------------------------------------- revenue reports


def sales_by_state_category(fact: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Revenue, freight and line count by customer state and product category."""
    wide = with_product(with_customer(fact, dim_customers), dim_products)
    return wide.groupBy("state", "category").agg(
        F.count(F.lit(1)).alias("n_items"),
        exact_sum("item_value").alias("revenue"),
        exact_sum("freight_value").alias("freight"),
    )


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Orders, lines, revenue and freight per purchase day."""
    return fact.groupBy("purchase_date").agg(
        F.countDistinct("order_id").alias("n_orders"),
        F.count(F.lit(1)).alias("n_lines"),
        exact_sum("item_value").alias("revenue"),
        exact_sum("freight_value").alias("freight"),
    )


def monthly_revenue_by_label(fact: DataFrame, dim_products: DataFrame, labels: DataFrame) -> DataFrame:
    """Monthly line count and revenue per English category label (null label a group)."""
    wide = with_label(with_product(fact, dim_products), labels, out="label")
    return wide.groupBy(month_start("purchase_date").alias("month"), "label").agg(
        F.count(F.lit(1)).alias("n_lines"),
        exact_sum("item_value").alias("revenue"),
    )


def top_products_by_revenue(fact: DataFrame, k: int = 10) -> DataFrame:
    """Products ranked by revenue, all with rank <= k (ties included; null revenue last)."""
    per = fact.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        exact_sum("item_value").alias("revenue"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    return top_k_with_ties(materialize(per), "revenue", k).select("product_id", "revenue", "n_lines", "rank")


def seller_revenue_rank(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller over the fact's lines: lines, orders, revenue, freight and revenue rank."""
    lines = items.join(orders.select("order_id"), "order_id", "left_semi")
    per = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("order_id").alias("n_orders"),
        exact_sum("price").alias("revenue"),
        exact_sum("freight_value").alias("freight"),
    )
    # One row per seller, used by every step of the rank: materialized once.
    return global_rank(materialize(per), "revenue").select("seller_id", "n_lines", "n_orders", "revenue", "freight",
                                                           "rank")


def freight_share_by_state(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Freight as a share of item revenue per customer state (lines with both values)."""
    both = fact.where(F.col("item_value").isNotNull() & F.col("freight_value").isNotNull())
    per = with_customer(both, dim_customers).groupBy("state").agg(
        F.sum(cents("item_value")).alias("_rev"),
        F.sum(cents("freight_value")).alias("_fr"),
    )
    return per.select(
        "state",
        F.col("_rev").cast("double").alias("revenue"),
        F.col("_fr").cast("double").alias("freight"),
        F.when(F.col("_rev") != 0, F.col("_fr").cast("double") / F.col("_rev").cast("double")).alias("freight_share"),
    )


def items_per_order_distribution(fact: DataFrame) -> DataFrame:
    """How many orders have each number of fact lines, with their revenue."""
    per_order = fact.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(cents("item_value")).alias("_rev"),
    )
    return per_order.groupBy("n_lines").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("_rev").cast("double").alias("revenue"),
    )


def _pair_counts(order_products: DataFrame) -> DataFrame:
    a = order_products.select("order_id", F.col("product_id").alias("product_a"))
    b = order_products.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders"))


def product_pair_cooccurrence(fact: DataFrame, k: int = 20, probe: int = 200) -> DataFrame:
    """Pairs of different products on lines of the same order, ranked by orders holding both.

    Lines are first reduced to distinct (order, product) pairs, so repeated units of a
    product count once; pairs come from a self-join on ``order_id``, which a hot product
    does not skew.

    Pairs are pruned before they are formed. A pair in ``n`` orders needs both products
    in at least ``n`` orders, so with ``floor`` a lower bound of the k-th greatest pair
    count, only products in ``floor`` or more orders can be part of an answer. The bound
    is the k-th greatest count among pairs of the ``probe`` most frequent products (real
    pairs, so never above the true k-th count). The result is exact.
    """
    # Distinct (order, product) rows feed four steps; they are materialized once in the
    # checkpoint folder instead of re-deriving the fact for each.
    op = materialize(fact.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct())
    per_product = op.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    frequent = per_product.orderBy(F.col("_orders").desc()).limit(probe).select("product_id")
    probe_counts = _pair_counts(op.join(F.broadcast(frequent), "product_id", "left_semi"))
    kth = [r[0] for r in probe_counts.orderBy(F.col("n_orders").desc()).limit(k).select("n_orders").collect()]
    floor = kth[-1] if len(kth) == k else 1
    candidates = per_product.where(F.col("_orders") >= floor).select("product_id")
    counts = _pair_counts(op.join(candidates, "product_id", "left_semi")).where(F.col("n_orders") >= floor)
    return top_k_with_ties(materialize(counts), "n_orders", k).select("product_a", "product_b", "n_orders", "rank")


def sales_wide_view(fact: DataFrame, dim_customers: DataFrame, dim_products: DataFrame,
                    labels: DataFrame) -> DataFrame:
    """Each fact row once, with city, state, category and category label (null when unknown)."""
    wide = with_product(with_customer(fact, dim_customers, ("city", "state")), dim_products)
    return with_label(wide, labels).select(
        "order_id", "order_item_id", "customer_id", "product_id", "purchase_date", "item_value",
        "freight_value", "city", "state", "category", "category_label")


def approx_price_quantiles_by_category(fact: DataFrame, dim_products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of line price per category (rank error about n/accuracy)."""
    priced = with_product(fact, dim_products).where(F.col("item_value").isNotNull())
    agg = priced.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.percentile_approx("item_value", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select("category", "n_lines", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


# ---------------------------------------------------------------- people and orders


def _orders_with_people(orders: DataFrame, customers: DataFrame) -> DataFrame:
    people = customers.select("customer_id", "customer_unique_id", "customer_state")
    return orders.select("order_id", "customer_id", "purchase_date").join(people, "customer_id", "inner")


def approx_distinct_buyers_by_state_month(orders: DataFrame, customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct persons per customer state and purchase month (HyperLogLog++)."""
    return _orders_with_people(orders, customers).groupBy(
        F.col("customer_state").alias("state"), month_start("purchase_date").alias("month")
    ).agg(F.approx_count_distinct("customer_unique_id", rsd).alias("buyers"))


def repeat_buyers_by_person(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Persons with two or more orders across all their customer ids."""
    per = _orders_with_people(orders, customers).groupBy("customer_unique_id").agg(
        F.countDistinct("order_id").alias("n_orders"),
        F.countDistinct("customer_id").alias("n_customer_ids"),
        F.min("purchase_date").alias("first_date"),
        F.max("purchase_date").alias("last_date"),
    )
    return per.where("n_orders >= 2")


def customer_first_purchase_cohorts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers per first-purchase month and number of months since, with cohort sizes.

    Rows are first reduced to distinct (person, month), so a person contributes at most
    one row per month; the first month then comes from a window over the person, which
    no heavy buyer can skew, instead of an aggregate joined back.
    """
    pm = (_orders_with_people(orders, customers)
          .select("customer_unique_id", month_start("purchase_date").alias("m")).distinct())
    first = F.min("m").over(Window.partitionBy("customer_unique_id"))
    active = pm.withColumn("cohort_month", first).withColumn(
        "months_since", F.months_between("m", "cohort_month").cast("int"))
    per = active.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("buyers"))
    sizes = per.where("months_since = 0").select("cohort_month", F.col("buyers").alias("cohort_size"))
    return per.join(sizes, "cohort_month").select("cohort_month", "months_since", "buyers", "cohort_size")


def delivery_delay_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders per state with mean delay (days) against the promise and late share."""
    done = orders.where(F.col("order_delivered_customer_date").isNotNull()
                        & F.col("order_estimated_delivery_date").isNotNull())
    delay = days_between("order_estimated_delivery_date", "order_delivered_customer_date")
    st = customers.select("customer_id", F.col("customer_state").alias("state"))
    return done.withColumn("_d", delay).join(st, "customer_id", "left").groupBy("state").agg(
        F.count(F.lit(1)).alias("n_delivered"),
        F.avg("_d").cast("double").alias("avg_delay_days"),
        F.avg(F.when(F.col("_d") > 0, 1.0).otherwise(0.0)).alias("late_share"),
    )


def seller_delivery_performance(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller, over fact lines of delivered orders: lines, orders, mean delay, late share.

    A line takes its order's delay (calendar days from the promised day to the delivery
    day, negative when early), so sellers are weighed by the lines they shipped.
    """
    done = orders.where(F.col("order_delivered_customer_date").isNotNull()
                        & F.col("order_estimated_delivery_date").isNotNull())
    delay = done.select("order_id",
                        days_between("order_estimated_delivery_date", "order_delivered_customer_date").alias("_d"))
    lines = items.select("order_id", "seller_id").join(delay, "order_id", "inner")
    return lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("order_id").alias("n_orders"),
        F.avg("_d").cast("double").alias("avg_delay_days"),
        F.avg(F.when(F.col("_d") > 0, 1.0).otherwise(0.0)).alias("late_share"),
    )


def order_lifecycle_durations(orders: DataFrame) -> DataFrame:
    """Per purchase month: orders and mean hours purchase->approval->carrier->delivery."""
    bought = parse_purchase_time("order_purchase_timestamp")
    return orders.groupBy(month_start("purchase_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.avg(hours_between(bought, F.col("order_approved_at"))).alias("approve_h"),
        F.avg(hours_between("order_approved_at", "order_delivered_carrier_date")).alias("carrier_h"),
        F.avg(hours_between("order_delivered_carrier_date", "order_delivered_customer_date")).alias("deliver_h"),
    )


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Current orders per folded status, with the share of all silver orders.

    The per-status counts are materialized once; the total is their sum, so silver is
    derived a single time.
    """
    per = materialize(orders.groupBy(fold("order_status").alias("status")).agg(F.count(F.lit(1)).alias("n_orders")))
    total = per.agg(F.sum("n_orders")).first()[0] or 0
    return per.withColumn("share", F.col("n_orders") / F.lit(float(total)) if total else F.lit(None).cast("double"))


# ---------------------------------------------------------------- referential checks


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Silver orders with no silver line (they never reach the fact)."""
    return orders.join(items.select("order_id"), "order_id", "left_anti").select(
        "order_id", "purchase_date", "order_status")


def orphan_items(items: DataFrame, orders: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Silver lines whose order is not in silver, and whether the order was ever delivered."""
    orphan = items.join(orders.select("order_id"), "order_id", "left_anti").select("order_id", "order_item_id")
    seen = raw_orders.where(F.col("order_id").isNotNull()).select("order_id").distinct().withColumn("_seen", F.lit(1))
    return orphan.join(seen, "order_id", "left").select(
        "order_id", "order_item_id",
        F.when(F.col("_seen").isNotNull(), "order_rejected").otherwise("order_never_seen").alias("reason"))


def unknown_customer_sales(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Fact lines whose customer has no dimension row, per customer id."""
    lost = fact.join(dim_customers.select("customer_id"), "customer_id", "left_anti")
    return lost.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("n_orders"),
        F.count(F.lit(1)).alias("n_lines"),
        exact_sum("item_value").alias("revenue"),
    )


def unknown_product_sales(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Fact lines whose product is null or has no dimension row, per product id."""
    # One row per product reaches the join, so a product with very many lines is no burden there.
    sold = fact.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        exact_sum("item_value").alias("revenue"),
    )
    return sold.join(dim_products.select("product_id"), "product_id", "left_anti")


def uncategorized_products(products: DataFrame, labels: DataFrame) -> DataFrame:
    """Silver products whose category has no label (null and blank categories included)."""
    codes = labels.select(F.col("product_category_name").alias("_code"))
    return (products.select("product_id", F.col("product_category_name").alias("category"))
            .withColumn("_code", fold("category"))
            .join(bounded_broadcast(codes), "_code", "left_anti").select("product_id", "category"))


def fact_product_key_conflicts(fact: DataFrame) -> DataFrame:
    """(order, product) pairs on two or more fact lines, with their line numbers."""
    return (fact.where(F.col("product_id").isNotNull())
            .groupBy("order_id", "product_id")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.array_sort(F.collect_list("order_item_id")).alias("line_ids"))
            .where("n_lines >= 2"))


# ---------------------------------------------------------------- raw-data quality


def hot_keys(raw: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Non-null keys holding at least ``min_share`` of all rows (null keys count in the total).

    One pass counts rows per key, null included; the total is the sum of those counts.
    The threshold is compared in integers (``n_rows * den >= total * num`` for the share
    as a fraction), so a key sitting exactly on it is never lost to rounding.
    """
    per = materialize(raw.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")))
    total = per.agg(F.sum("n_rows")).first()[0] or 0
    share = Fraction(min_share).limit_denominator(1_000_000)
    return (per.where(F.col(key).isNotNull()
                      & (F.col("n_rows") * F.lit(share.denominator) >= F.lit(total * share.numerator)))
            .withColumn("share", F.col("n_rows") / F.lit(float(total))))


def city_spelling_variants(raw_customers: DataFrame) -> DataFrame:
    """City names equal up to case and outer spaces, grouped by their folded form."""
    cities = raw_customers.where(F.col("customer_city").isNotNull()).select(
        fold_spaces("customer_city").alias("folded"), F.col("customer_city").alias("raw"))
    spelled = cities.groupBy("folded", "raw").agg(F.count(F.lit(1)).alias("n"))
    return (spelled.groupBy("folded").agg(
        F.count(F.lit(1)).alias("n_spellings"),
        F.sum("n").alias("n_rows"),
        F.array_sort(F.collect_list("raw")).alias("spellings"))
        .where("n_spellings >= 2"))


def customer_register_changes(raw_customers: DataFrame) -> DataFrame:
    """Customers with conflicting (zip, city, state) versions, and the version Silver keeps."""
    keyed = raw_customers.where(F.col("customer_id").isNotNull())
    version = F.struct("customer_zip_code_prefix", "customer_city", "customer_state")
    n = keyed.groupBy("customer_id").agg(F.countDistinct(version).alias("n_versions")).where("n_versions >= 2")
    kept = latest_per_key(keyed, ["customer_id"]).select(
        "customer_id", F.col("customer_city").alias("kept_city"), F.col("customer_state").alias("kept_state"),
        F.col("customer_zip_code_prefix").alias("kept_zip"))
    return n.join(kept, "customer_id").select("customer_id", "n_versions", "kept_city", "kept_state", "kept_zip")


def item_price_corrections(raw_items: DataFrame) -> DataFrame:
    """Order lines delivered with more than one (price, freight), first and kept values."""
    keys = ["order_id", "order_item_id"]
    keyed = drop_null_keys(raw_items, keys)
    per = keyed.groupBy(*keys).agg(
        F.countDistinct(F.struct("price", "freight_value")).alias("n_versions"),
        F.min(F.struct("extracted_at", "price")).alias("_first"),
    ).where("n_versions >= 2")
    kept = latest_per_key(keyed, keys).select(*keys, F.col("price").alias("kept_price"),
                                              F.col("freight_value").alias("kept_freight"))
    return per.join(kept, keys).select(*keys, "n_versions", F.col("_first.price").alias("first_price"),
                                       "kept_price", "kept_freight")


def moved_orders(landed: DataFrame) -> DataFrame:
    """Orders whose valid raw rows carry more than one purchase day."""
    valid = drop_null_keys(landed, (*ORDER_REQUIRED, "purchase_date"))
    return valid.groupBy("order_id").agg(
        F.min("purchase_date").alias("first_date"),
        F.max("purchase_date").alias("final_date"),
        F.countDistinct("purchase_date").alias("n_dates"),
    ).where("n_dates >= 2")


def late_arrivals_by_day(landed: DataFrame) -> DataFrame:
    """Per purchase day: rows, rows landing more than a day late, and the greatest lag."""
    lag = F.date_diff(F.to_date("extracted_at"), F.col("purchase_date"))
    return landed.where(F.col("purchase_date").isNotNull()).withColumn("_lag", lag).groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_lag") > 1).alias("late_rows"),
        F.max("_lag").cast("int").alias("max_lag_days"),
    )


def duplicate_rows_by_file(raw_orders: DataFrame, file_col: str = "source_file", landed_col: str = "extracted_at") -> DataFrame:
    """Per landing file: rows, exact repeats inside it, and its rows also found in another file.

    Within a file rows compare on every column, across files on all but the file name and the
    landing time, which tell the delivery and not the order. Nulls equal nulls.
    """
    content = [c for c in raw_orders.columns if c not in (file_col, landed_col)]
    # A struct of the content is never null itself, so rows with nulls join too.
    rows = raw_orders.select(file_col, landed_col, F.struct(*content).alias("_row"))
    left = rows.groupBy(file_col, landed_col, "_row").agg(F.count(F.lit(1)).alias("_n"))
    right = rows.select(file_col, "_row").distinct().groupBy("_row").agg(F.count(F.lit(1)).alias("_files"))
    joined = left.join(right, "_row")
    return joined.groupBy(file_col).agg(
        F.sum("_n").alias("n_rows"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows"),
        F.count_if(F.col("_files") > 1).alias("repeated_elsewhere"),
    )


def column_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, nulls, blanks (text only) and exact distinct values for every column.

    Per table, one pass counts nulls and blanks of all columns; distinct values come from
    an unpivot to (column, value) and a grouped count, so no column needs its own pass.
    """
    out = None
    for name, df in tables.items():
        text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in df.columns:
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"n__{c}"))
            aggs.append((F.count_if(is_blank(c)) if c in text else F.lit(0).cast("long")).alias(f"b__{c}"))
        counts = df.agg(*aggs)
        stacked = counts.select(F.col("_rows").alias("n_rows"), F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("nulls"), F.col(f"b__{c}").alias("blanks"))
            for c in df.columns])).alias("s")).select("n_rows", "s.*")
        # Values keep their type inside a struct with one field per type, so they compare exactly.
        cells = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), _typed_cell(df, c).alias("v")) for c in df.columns
        ])).alias("cell")).select("cell.column_name", "cell.v").where(F.col("v").isNotNull())
        distinct = cells.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
        one = (stacked.join(distinct, "column_name", "left")
               .select(F.lit(name).alias("table_name"), "column_name", "n_rows", "nulls", "blanks",
                       F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values")))
        out = one if out is None else out.unionByName(one)
    return out


def _typed_cell(df: DataFrame, c: str):
    """A struct with one field per column type of ``df``; only this column's type is set."""
    types = []
    for f in df.schema.fields:
        if f.dataType.simpleString() not in [t.simpleString() for t in types]:
            types.append(f.dataType)
    own = df.schema[c].dataType
    fields = [(F.col(c) if t.simpleString() == own.simpleString() else F.lit(None).cast(t)).alias(f"t{i}")
              for i, t in enumerate(types)]
    return F.when(F.col(c).isNotNull(), F.struct(*fields))


# ---------------------------------------------------------------- layer reconciliation


def bronze_silver_reconciliation(landed: DataFrame) -> DataFrame:
    """Per purchase day, where every bronze row went: null keys, repeats, moved, or kept."""
    days = landed.where(F.col("purchase_date").isNotNull())
    per_day = days.groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(F.col("order_id").isNull() | F.col("customer_id").isNull()).alias("null_key_rows"),
    )
    silver = latest_orders(landed).select("order_id", F.col("purchase_date").alias("_kept_day"))
    valid = drop_null_keys(days, ORDER_REQUIRED).select("purchase_date", "order_id").distinct()
    fate = valid.join(silver, "order_id", "left").groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("valid_orders"),
        F.count_if(F.col("_kept_day") != F.col("purchase_date")).alias("moved_out"),
    )
    kept = silver.groupBy(F.col("_kept_day").alias("purchase_date")).agg(F.count(F.lit(1)).alias("silver_rows"))
    return (per_day.join(fate, "purchase_date", "left").join(kept, "purchase_date", "left")
            .select("purchase_date", "bronze_rows", "null_key_rows",
                    F.coalesce("valid_orders", F.lit(0)).alias("valid_orders"),
                    F.coalesce("moved_out", F.lit(0)).alias("moved_out"),
                    F.coalesce("silver_rows", F.lit(0)).alias("silver_rows")))


def layer_readiness(landed: DataFrame, silver_orders: DataFrame, start=None, end=None) -> DataFrame:
    """Per bronze day: rows and valid order ids still missing from silver; ready when none.

    A day without bronze rows does not appear; :mod:`layercake.plans.loaded_days` tells whether
    it was loaded. ``bronze_rows`` is reported beside the missing count.
    """
    days = landed.where(F.col("purchase_date").isNotNull())
    if start is not None:
        days = days.where(F.col("purchase_date").between(F.lit(start), F.lit(end)))
    rows = days.groupBy("purchase_date").agg(F.count(F.lit(1)).alias("bronze_rows"))
    valid = drop_null_keys(days, ORDER_REQUIRED).select("purchase_date", "order_id").distinct()
    missing = (valid.join(silver_orders.select("order_id"), "order_id", "left_anti")
               .groupBy("purchase_date").agg(F.count(F.lit(1)).alias("missing_keys")))
    return (rows.join(missing, "purchase_date", "left")
            .select("purchase_date", "bronze_rows", F.coalesce("missing_keys", F.lit(0)).alias("missing_keys"))
            .withColumn("ready", F.col("missing_keys") == 0))


def moved_partition_check(silver_orders: DataFrame) -> DataFrame:
    """Per silver date partition: rows, and rows whose order also sits in another partition."""
    dates_per_order = silver_orders.groupBy("order_id").agg(F.countDistinct("purchase_date").alias("_d"))
    return (silver_orders.select("order_id", "purchase_date").join(dates_per_order, "order_id")
            .groupBy("purchase_date").agg(F.count(F.lit(1)).alias("rows"),
                                          F.count_if(F.col("_d") > 1).alias("stale_rows")))


def daily_upsert_partitions_rewritten(landed: DataFrame) -> DataFrame:
    """Per purchase day, what its daily upsert rewrites when the days run in date order.

    A day's batch holds its valid orders; an order already in silver sits in the
    partition of its previous valid day, so the upsert rewrites the day itself plus every
    distinct previous day of its moving orders. The previous day comes from a window over
    each order's distinct days (a handful per order, whatever the order's row count).
    """
    valid = drop_null_keys(landed.where(F.col("purchase_date").isNotNull()), ORDER_REQUIRED)
    days = valid.select("order_id", "purchase_date").distinct()
    prev = F.lag("purchase_date").over(Window.partitionBy("order_id").orderBy("purchase_date"))
    steps = days.withColumn("_prev", prev)
    per_day = steps.groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count("_prev").alias("moved_rows"),
        F.countDistinct("_prev").alias("_old_partitions"),
    )
    return per_day.select("purchase_date", "source_rows", "moved_rows",
                          (F.col("_old_partitions") + 1).alias("partitions_rewritten"))


def late_item_changes(written: DataFrame, items: DataFrame) -> DataFrame:
    """Fact lines whose silver item has another product, price or freight by now.

    ``written`` holds fact lines as last written and ``items`` the current silver items; values
    compare exactly, nulls equal. Lines without a silver item are left out.
    """
    pairs = (("product_id", "product_id"), ("item_value", "price"), ("freight_value", "freight_value"))
    now = items.select("order_id", "order_item_id", *[F.col(c).alias(f"silver_{name}") for name, c in pairs])
    then = written.select("order_id", "order_item_id", "purchase_date", *[F.col(name).alias(f"fact_{name}") for name, _ in pairs])
    same = F.lit(True)
    for name, _ in pairs:
        same = same & F.col(f"fact_{name}").eqNullSafe(F.col(f"silver_{name}"))
    return then.join(now, ["order_id", "order_item_id"]).where(~same).select(
        "order_id", "order_item_id", "purchase_date", *[f"{side}_{name}" for name, _ in pairs for side in ("fact", "silver")])
