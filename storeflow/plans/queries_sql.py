"""The queries restated as DuckDB SQL over the raw tables.

Each constant is one self-contained statement over views named like the raw
tables (``customers``, ``purchases``, ``order_lines`` ...). The tests run
them in DuckDB and compare with the Spark queries of the same name, so the
two implementations check each other. Shared steps (the curated tables and
the fact) are common table expressions written once below and prefixed to
every statement.

Literals that must be doubles are written in exponent form (``7e-1``),
since both engines read ``0.7`` as a decimal.
"""

from __future__ import annotations


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _clean_category(c: str) -> str:
    s = _strip(c)
    return f"CASE WHEN {s} IS NULL OR {s} IN ('', 'nan', 'None') THEN 'unknown' ELSE {s} END"


def _xsum(x: str) -> str:
    """Exact sum of a double column, as the Spark side computes it."""
    return f"CAST(sum(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 18))) AS DOUBLE)"


def _xsum_over(x: str, window: str) -> str:
    """Exact windowed sum of a double column, as a double."""
    return f"CAST(sum(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 18))) OVER ({window}) AS DOUBLE)"


def _xmean(x: str) -> str:
    return f"({_xsum(x)} / count({x}))"


def _round2(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100)"


CURATED_CTES = f"""
first_purchase AS (
  SELECT customer_id, min(order_purchase_timestamp) AS first_ts
  FROM purchases WHERE order_purchase_timestamp IS NOT NULL GROUP BY customer_id),
etl_users AS (
  SELECT DISTINCT c.customer_unique_id AS user_id, CAST(fp.first_ts AS DATE) AS created_at,
         c.customer_city AS city, c.customer_state AS state, 'marketplace' AS channel
  FROM customers c LEFT JOIN first_purchase fp ON fp.customer_id = c.customer_id),
etl_warehouses AS (
  SELECT DISTINCT seller_id AS warehouse_id, substring(seller_id, 1, 8) AS name,
         seller_city AS city, seller_state AS state
  FROM sellers),
line_price AS (
  SELECT product_id, median(price) AS unit_price FROM order_lines
  WHERE price IS NOT NULL GROUP BY product_id),
etl_products AS (
  SELECT p.product_id, substring(p.product_id, 1, 8) AS sku,
         coalesce(t.product_category_name_english, p.product_category_name, 'unknown') AS category,
         {_round2("7e-1 * lp.unit_price")} AS unit_cost, lp.unit_price
  FROM products p
  LEFT JOIN category_names t ON t.product_category_name = p.product_category_name
  LEFT JOIN line_price lp ON lp.product_id = p.product_id),
line_totals AS (
  SELECT order_id, {_xsum("price")} AS price_sum, {_xsum("freight_value")} AS freight_sum
  FROM order_lines GROUP BY order_id),
main_seller AS (
  SELECT order_id, seller_id AS warehouse_id FROM (
    SELECT order_id, seller_id,
           row_number() OVER (PARTITION BY order_id ORDER BY order_item_id, seller_id) AS rn
    FROM order_lines WHERE seller_id IS NOT NULL) WHERE rn = 1),
paid AS (
  SELECT order_id, coalesce({_xsum("payment_value")}, 0.0) AS paid FROM payments GROUP BY order_id),
etl_orders AS (
  SELECT p.order_id, c.customer_unique_id AS user_id, p.order_purchase_timestamp AS order_date,
         ms.warehouse_id, 'online' AS channel, p.order_status AS status,
         coalesce(lt.freight_sum, 0.0) AS shipping_cost,
         CASE WHEN pd.paid IS NULL THEN 0.0
              ELSE {_round2("greatest(coalesce(lt.price_sum, 0.0) + coalesce(lt.freight_sum, 0.0) - pd.paid, 0.0)")}
         END AS discount_amount
  FROM purchases p
  LEFT JOIN line_totals lt ON lt.order_id = p.order_id
  LEFT JOIN main_seller ms ON ms.order_id = p.order_id
  LEFT JOIN paid pd ON pd.order_id = p.order_id
  LEFT JOIN customers c ON c.customer_id = p.customer_id),
etl_order_items AS (
  SELECT order_id, product_id, 1 AS qty, price AS unit_price FROM order_lines),
first_product AS (
  SELECT order_id, product_id FROM (
    SELECT order_id, product_id,
           row_number() OVER (PARTITION BY order_id ORDER BY order_item_id, product_id) AS rn
    FROM order_lines) WHERE rn = 1),
etl_reviews AS (
  SELECT r.review_id, r.order_id, fp.product_id, r.review_score AS rating,
         r.review_comment_message AS review_text, CAST(r.review_creation_date AS DATE) AS review_date
  FROM reviews r LEFT JOIN first_product fp ON fp.order_id = r.order_id),
etl_returns AS (
  SELECT 'RT_' || p.order_id AS return_id, p.order_id, CAST(NULL AS VARCHAR) AS product_id, 1 AS qty,
         'canceled/unavailable' AS reason, CAST(p.order_purchase_timestamp AS DATE) AS processed_date,
         pd.paid AS refund_amount
  FROM purchases p LEFT JOIN paid pd ON pd.order_id = p.order_id
  WHERE p.order_status IN ('canceled', 'unavailable')),
month_orders AS (
  SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, count(DISTINCT order_id) AS n
  FROM purchases WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1),
ads AS (
  SELECT month, round_even(n / (SELECT max(n) FROM month_orders) * 50000.0, 0) AS spend FROM month_orders),
etl_marketing_spend AS (
  SELECT month, 'ads' AS channel, CAST(spend AS DOUBLE) AS spend FROM ads
  UNION ALL
  SELECT month, 'social' AS channel, greatest(0.0, 4e-1 * spend) FROM ads)"""


def _fact_ctes(items: str, orders: str, products: str, warehouses: str | None) -> str:
    """CTEs ending in ``build_fact`` from item, order, product and warehouse relations."""
    if warehouses is None:
        wh_cols = "f.warehouse_id AS warehouse_name, CAST(NULL AS VARCHAR) AS warehouse_city, CAST(NULL AS VARCHAR) AS warehouse_state"
        wh_join = ""
    else:
        wh_cols = "w.name AS warehouse_name, w.city AS warehouse_city, w.state AS warehouse_state"
        wh_join = f"LEFT JOIN {warehouses} w ON w.warehouse_id = f.warehouse_id"
    return f"""
fact_lines AS (
  SELECT i.order_id, i.product_id, CAST(coalesce(i.qty, 1) AS DOUBLE) AS qty,
         coalesce(CAST(i.unit_price AS DOUBLE), p.unit_price) AS unit_price,
         o.user_id, o.order_date, strftime(o.order_date, '%Y-%m') AS month, o.status, o.channel,
         o.warehouse_id, o.shipping_cost, o.discount_amount, p.sku,
         {_clean_category("p.category")} AS category, p.unit_cost, p.unit_price AS unit_price_prod
  FROM {items} i
  LEFT JOIN {products} p ON p.product_id = i.product_id
  LEFT JOIN {orders} o ON o.order_id = i.order_id),
fact_totals AS (
  SELECT *, qty * unit_price AS line_total FROM fact_lines),
fact_weights AS (
  SELECT *, CASE WHEN {_xsum_over("line_total", "PARTITION BY order_id")} = 0 THEN NULL
                 ELSE line_total / {_xsum_over("line_total", "PARTITION BY order_id")} END AS w
  FROM fact_totals),
fact_shares AS (
  SELECT *, w * coalesce(discount_amount, 0.0) AS discount_share,
         w * coalesce(shipping_cost, 0.0) AS ship_share
  FROM fact_weights),
fact_net AS (
  SELECT *, line_total - coalesce(discount_share, 0.0) AS net_line_revenue,
         coalesce(qty * coalesce(unit_cost, 7e-1 * unit_price), 0.0) AS cogs
  FROM fact_shares),
fact_profit AS (
  SELECT *, net_line_revenue - cogs - ship_share AS gross_profit FROM fact_net),
build_fact AS (
  SELECT f.order_id, f.product_id, f.qty, f.unit_price, f.user_id, f.order_date, f.month, f.status,
         f.channel, f.warehouse_id, f.shipping_cost, f.discount_amount, f.sku, f.category,
         f.unit_cost, f.unit_price_prod, {wh_cols},
         f.line_total, f.discount_share, f.net_line_revenue, f.ship_share, f.cogs, f.gross_profit,
         CASE WHEN f.net_line_revenue = 0 THEN 0.0 ELSE f.gross_profit / f.net_line_revenue END AS margin_pct
  FROM fact_profit f {wh_join})"""


CURATED_FACT_CTES = (
    CURATED_CTES
    + ","
    + _fact_ctes("etl_order_items", "etl_orders", "etl_products", "etl_warehouses")
    + ",\nf AS (SELECT * FROM build_fact)"
)

RAW_FACT_CTES = f"""
raw_line_price AS (
  SELECT product_id, median(price) AS unit_price FROM order_lines
  WHERE price IS NOT NULL GROUP BY product_id),
raw_products AS (
  SELECT p.product_id, substring(p.product_id, 1, 8) AS sku, p.product_category_name AS category,
         CAST(NULL AS DOUBLE) AS unit_cost, lp.unit_price
  FROM products p LEFT JOIN raw_line_price lp ON lp.product_id = p.product_id),
raw_first_seller AS (
  SELECT order_id, seller_id FROM (
    SELECT order_id, seller_id,
           row_number() OVER (PARTITION BY order_id ORDER BY order_item_id, seller_id NULLS FIRST) AS rn
    FROM order_lines) WHERE rn = 1),
raw_freight AS (
  SELECT order_id, coalesce({_xsum("freight_value")}, 0.0) AS shipping_cost FROM order_lines GROUP BY order_id),
raw_orders AS (
  SELECT p.order_id, CAST(NULL AS VARCHAR) AS user_id, p.order_purchase_timestamp AS order_date,
         CAST(NULL AS VARCHAR) AS status, 'online' AS channel, s.seller_id AS warehouse_id,
         coalesce(fr.shipping_cost, 0.0) AS shipping_cost, 0.0 AS discount_amount
  FROM purchases p
  LEFT JOIN raw_freight fr ON fr.order_id = p.order_id
  LEFT JOIN raw_first_seller s ON s.order_id = p.order_id),
raw_items AS (
  SELECT order_id, product_id, 1 AS qty, price AS unit_price FROM order_lines),
{_fact_ctes("raw_items", "raw_orders", "raw_products", None).strip()}"""


def _with(body: str, ctes: str = CURATED_FACT_CTES) -> str:
    return f"WITH {ctes.strip()}\n{body.strip()}\n"


def _revenue(col: str = "net_line_revenue") -> str:
    return f"coalesce({_xsum(col)}, 0.0)"


REVENUE = _revenue()
PROFIT = _revenue("gross_profit")

# --------------------------------------------------------------------- ETL

ETL_USERS_SQL = _with("SELECT * FROM etl_users")
ETL_WAREHOUSES_SQL = _with("SELECT * FROM etl_warehouses")
ETL_PRODUCTS_SQL = _with("SELECT * FROM etl_products")
ETL_ORDERS_SQL = _with("SELECT * FROM etl_orders")
ETL_ORDER_ITEMS_SQL = _with("SELECT * FROM etl_order_items")
ETL_REVIEWS_SQL = _with("SELECT * FROM etl_reviews")
ETL_RETURNS_SQL = _with("SELECT * FROM etl_returns")
ETL_MARKETING_SPEND_SQL = _with("SELECT * FROM etl_marketing_spend")

CURATED_ROW_COUNTS_SQL = _with(
    " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS rows FROM etl_{name}"
        for name in (
            "users", "warehouses", "products", "orders", "order_items", "reviews", "returns",
            "marketing_spend",
        )
    )
)

# --------------------------------------------------------------------- fact

BUILD_FACT_SQL = _with("SELECT * FROM build_fact")
FACT_FROM_RAW_SQL = _with("SELECT * FROM build_fact", RAW_FACT_CTES)

# --------------------------------------------------------------------- sources

DECODE_ORDER_PAYLOADS_SQL = r"""
WITH docs AS (
  SELECT response_id, fetched_at, CAST(body AS JSON) AS doc FROM responses
  WHERE status_code = 200 AND body IS NOT NULL AND json_valid(body)),
elements AS (
  SELECT response_id, fetched_at, generate_subscripts(CAST(doc AS JSON[]), 1) AS place, unnest(CAST(doc AS JSON[])) AS rec
  FROM docs WHERE json_type(doc) = 'ARRAY'
  UNION ALL
  SELECT response_id, fetched_at, 1 AS place, doc AS rec FROM docs
  WHERE json_type(doc) = 'OBJECT'
    AND NOT list_has_any(json_keys(doc), ['message', 'error', 'details', 'hint', 'status'])),
records AS (SELECT * FROM elements WHERE json_type(rec) = 'OBJECT'),
versions AS (
  SELECT fetched_at, place, response_id,
    CASE WHEN json_type(rec, '$.order_id') = 'VARCHAR' THEN json_extract_string(rec, '$.order_id') END AS order_id,
    CASE WHEN json_type(rec, '$.user_id') = 'VARCHAR' THEN json_extract_string(rec, '$.user_id') END AS user_id,
    CAST(try_strptime(regexp_replace(
      CASE WHEN json_type(rec, '$.order_date') = 'VARCHAR' THEN json_extract_string(rec, '$.order_date') END,
      '^(\d{4}-\d{2}-\d{2})T', '\1 '), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS order_date,
    CASE WHEN json_type(rec, '$.warehouse_id') = 'VARCHAR' THEN json_extract_string(rec, '$.warehouse_id') END AS warehouse_id,
    CASE WHEN json_type(rec, '$.channel') = 'VARCHAR' THEN json_extract_string(rec, '$.channel') END AS channel,
    CASE WHEN json_type(rec, '$.status') = 'VARCHAR' THEN json_extract_string(rec, '$.status') END AS status,
    CASE WHEN json_type(rec, '$.shipping_cost') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(rec, '$.shipping_cost') AS DOUBLE) END AS shipping_cost,
    CASE WHEN json_type(rec, '$.discount_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(rec, '$.discount_amount') AS DOUBLE) END AS discount_amount
  FROM records),
decoded AS (SELECT * EXCLUDE (fetched_at, place) FROM versions)
SELECT * FROM decoded
"""

DECODED_CTES = DECODE_ORDER_PAYLOADS_SQL.strip()[len("WITH "):].split("\nSELECT * FROM decoded")[0]

FIRST_AVAILABLE_ORDERS_SQL = _with(
    """
SELECT * FROM decoded
UNION ALL
SELECT CAST(NULL AS BIGINT) AS response_id, order_id, user_id, order_date, warehouse_id, channel, status,
       shipping_cost, discount_amount
FROM etl_orders WHERE NOT EXISTS (SELECT 1 FROM decoded)""",
    CURATED_CTES + ",\n" + DECODED_CTES,
)

# --------------------------------------------------------------------- filters and header

ORDER_DATE_BOUNDS_SQL = _with(
    """
SELECT coalesce(CAST(min(order_date) AS DATE), DATE '2000-01-01') AS min_date,
       coalesce(CAST(max(order_date) AS DATE), DATE '2100-01-01') AS max_date
FROM etl_orders"""
)

FILTER_OPTIONS_SQL = _with(
    """
, options AS (
  SELECT 'channel' AS dimension, channel AS value FROM etl_orders
  UNION SELECT 'warehouse_id', warehouse_id FROM etl_warehouses
  UNION SELECT 'warehouse_name', name FROM etl_warehouses
  UNION SELECT 'warehouse_city', city FROM etl_warehouses
  UNION SELECT 'warehouse_state', state FROM etl_warehouses
  UNION SELECT 'category', category FROM build_fact)
SELECT dimension, value,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY value COLLATE "binary") AS INTEGER) AS rank
FROM options WHERE value IS NOT NULL""".replace("\n, options AS", "options AS", 1),
    CURATED_FACT_CTES + ",",
)

REVIEWS_IN_RATING_RANGE_SQL = _with("SELECT * FROM etl_reviews WHERE rating BETWEEN 0 AND 5")

KPI_SUMMARY_SQL = _with(
    f"""
, per_order AS (SELECT order_id, {REVENUE} AS r, {PROFIT} AS p FROM f GROUP BY order_id)
SELECT {_revenue("r")} AS revenue, {_revenue("p")} AS profit, count(*) AS orders,
       {_xmean("r")} AS aov,
       CASE WHEN {_revenue("r")} = 0 THEN 0.0 ELSE {_revenue("p")} / {_xsum("r")} END AS margin
FROM per_order""".replace("\n, per_order", "per_order", 1),
    CURATED_FACT_CTES + ",",
)

RETURN_RATE_SQL = _with(
    """
SELECT count(DISTINCT order_id) AS orders,
       count(DISTINCT CASE WHEN status IN ('canceled', 'unavailable') THEN order_id END) AS returned,
       CASE WHEN count(DISTINCT order_id) = 0 THEN 0.0
            ELSE count(DISTINCT CASE WHEN status IN ('canceled', 'unavailable') THEN order_id END)
                 / count(DISTINCT order_id) END AS rate
FROM etl_orders"""
)


def _money(x: str) -> str:
    return f"'R$' || format('{{:,.0f}}', round_even({x}, 0) + 0.0)"


def _percent(x: str) -> str:
    return f"printf('%.2f', round_even(({x}) * 100 * 100, 0) / 100 + 0.0) || '%'"


KPI_HEADER_LABELS_SQL = _with(
    f"""
per_order AS (SELECT order_id, {REVENUE} AS r, {PROFIT} AS p FROM f GROUP BY order_id),
k AS (
  SELECT {_revenue("r")} AS revenue, {_revenue("p")} AS profit, count(*) AS orders,
         {_xmean("r")} AS aov,
         CASE WHEN {_revenue("r")} = 0 THEN 0.0 ELSE {_revenue("p")} / {_xsum("r")} END AS margin
  FROM per_order),
rr AS (
  SELECT CASE WHEN count(DISTINCT order_id) = 0 THEN 0.0
              ELSE count(DISTINCT CASE WHEN status IN ('canceled', 'unavailable') THEN order_id END)
                   / count(DISTINCT order_id) END AS rate
  FROM etl_orders)
SELECT {_money("k.revenue")} AS revenue_label, {_money("k.profit")} AS profit_label,
       {_percent("k.margin")} AS margin_label, format('{{:,}}', k.orders) AS orders_label,
       CASE WHEN k.aov IS NULL THEN 'N/A' ELSE {_money("k.aov")} END AS aov_label,
       {_percent("rr.rate")} AS return_rate_label
FROM k, rr""",
    CURATED_FACT_CTES + ",",
)

REPEAT_PURCHASE_RATE_SQL = _with(
    """
per_buyer AS (SELECT user_id, count(DISTINCT order_id) AS n FROM etl_orders WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT count(*) AS buyers, count(*) FILTER (WHERE n > 1) AS repeat_buyers,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE n > 1) / count(*) END AS rate
FROM per_buyer""",
    CURATED_CTES + ",",
)

ORDER_ECONOMICS_SQL = _with(
    f"""
SELECT order_id, {REVENUE} AS revenue, {_revenue("ship_share")} AS shipping,
       {_revenue("discount_share")} AS discount
FROM f GROUP BY order_id"""
)

ORDERS_BY_STATUS_SQL = _with(
    """
SELECT status, count(*) AS orders,
       CAST(row_number() OVER (ORDER BY count(*) DESC, status) AS INTEGER) AS rank
FROM etl_orders WHERE status IS NOT NULL GROUP BY status"""
)

ONE_USER_ROW_CTE = """
one_user AS (
  SELECT user_id, created_at, city, state FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
                                 ORDER BY created_at NULLS LAST, city NULLS LAST, state NULLS LAST) AS rn
    FROM etl_users WHERE user_id IS NOT NULL) WHERE rn = 1)"""

ORDERS_BY_CUSTOMER_STATE_SQL = _with(
    f"""{ONE_USER_ROW_CTE.strip()}
SELECT u.state, count(*) AS orders
FROM etl_orders o JOIN one_user u ON u.user_id = o.user_id
WHERE u.state IS NOT NULL GROUP BY u.state""",
    CURATED_CTES + ",",
)

REVENUE_BY_CHANNEL_SQL = _with(
    f"SELECT channel, {REVENUE} AS revenue FROM f WHERE channel IS NOT NULL GROUP BY channel"
)

# --------------------------------------------------------------------- marketing

SPEND_MONTHLY_CTE = """
spend_monthly AS (
  SELECT strftime(coalesce(try_strptime(month, '%Y-%m-%d'), try_strptime(month, '%Y-%m')), '%Y-%m') AS month,
         channel, spend
  FROM etl_marketing_spend)"""

MARKETING_SPEND_MONTHLY_SQL = _with("SELECT * FROM spend_monthly", CURATED_CTES + "," + SPEND_MONTHLY_CTE)

SPEND_BY_CHANNEL_SQL = _with(
    f"SELECT channel, {_revenue('spend')} AS spend FROM etl_marketing_spend "
    "WHERE channel IS NOT NULL GROUP BY channel"
)

MONTHLY_SPEND_SQL = _with(
    f"SELECT month, {_revenue('spend')} AS spend FROM spend_monthly WHERE month IS NOT NULL GROUP BY month",
    CURATED_CTES + "," + SPEND_MONTHLY_CTE,
)

CPA_BY_CHANNEL_SQL = _with(
    f"""{SPEND_MONTHLY_CTE.strip()},
fo AS (SELECT month, channel, count(DISTINCT order_id) AS orders FROM f
       WHERE month IS NOT NULL AND channel IS NOT NULL GROUP BY month, channel)
SELECT s.month, s.channel, s.spend, coalesce(fo.orders, 0) AS orders,
       CASE WHEN coalesce(fo.orders, 0) = 0 THEN NULL ELSE s.spend / fo.orders END AS cpa
FROM spend_monthly s LEFT JOIN fo ON fo.month = s.month AND fo.channel = s.channel""",
    CURATED_FACT_CTES + ",",
)

# --------------------------------------------------------------------- products

TABLE_PREVIEW_SQL = _with(
    """
SELECT CAST(row_number() OVER (ORDER BY sku, product_id, category, unit_price, unit_cost) AS INTEGER) AS position,
       product_id, sku, category, CAST(unit_price AS VARCHAR) AS unit_price, CAST(unit_cost AS VARCHAR) AS unit_cost
FROM (SELECT DISTINCT product_id, sku, category, unit_price, unit_cost FROM etl_products)
QUALIFY position <= 50"""
)

PRODUCT_PROFITABILITY_SQL = _with(
    f"""
SELECT product_id, sku, category, {REVENUE} AS revenue, {PROFIT} AS profit,
       {_revenue("qty")} AS qty, {_xmean("margin_pct")} AS mean_margin
FROM f WHERE product_id IS NOT NULL AND sku IS NOT NULL AND category IS NOT NULL
GROUP BY product_id, sku, category"""
)

PRODUCT_POPULARITY_SQL = _with(
    f"""
SELECT product_id, sku, {_revenue("qty")} AS qty, {_xmean("gross_profit")} AS mean_profit
FROM f WHERE product_id IS NOT NULL AND sku IS NOT NULL GROUP BY product_id, sku"""
)

CATEGORY_PROFITABILITY_SQL = _with(
    f"""
SELECT category, {REVENUE} AS revenue, {PROFIT} AS profit,
       CAST(row_number() OVER (ORDER BY {PROFIT} DESC, category) AS INTEGER) AS profit_rank
FROM f WHERE category IS NOT NULL GROUP BY category"""
)

QUANTITY_VS_REVENUE_SQL = _with(
    f"""
SELECT 'sku' AS dim, sku AS value, {_revenue("qty")} AS qty, {REVENUE} AS revenue
FROM f WHERE sku IS NOT NULL GROUP BY sku
UNION ALL
SELECT 'category', category, {_revenue("qty")}, {REVENUE}
FROM f WHERE category IS NOT NULL GROUP BY category"""
)

CATEGORY_REVENUE_SHARE_SQL = _with(
    f"""
cats AS (SELECT category, {REVENUE} AS revenue FROM f WHERE category IS NOT NULL GROUP BY category
         ORDER BY revenue DESC, category LIMIT 15)
SELECT category, revenue,
       CASE WHEN {_xsum_over("revenue", "")} = 0 THEN NULL ELSE revenue / {_xsum_over("revenue", "")} END AS share
FROM cats""",
    CURATED_FACT_CTES + ",",
)


def _top(select: str, source: str, order: str, n: int) -> str:
    return f"""
SELECT {select}, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank FROM ({source})
QUALIFY rank <= {n}"""


TOP_PRODUCTS_SQL = _with(
    _top(
        "product_id, sku, revenue",
        f"SELECT product_id, sku, {REVENUE} AS revenue FROM f WHERE product_id IS NOT NULL AND sku IS NOT NULL GROUP BY 1, 2",
        "revenue DESC, product_id, sku",
        15,
    )
)

TOP_PRODUCTS_BY_PROFIT_SQL = _with(
    _top(
        "product_id, sku, profit",
        f"SELECT product_id, sku, {PROFIT} AS profit FROM f WHERE product_id IS NOT NULL AND sku IS NOT NULL GROUP BY 1, 2",
        "profit DESC, product_id, sku",
        15,
    )
)

LOSS_MAKING_PRODUCTS_SQL = _with(
    _top(
        "product_id, sku, category, revenue, profit, qty",
        f"""SELECT product_id, sku, category, {REVENUE} AS revenue, {PROFIT} AS profit, {_revenue("qty")} AS qty
            FROM f WHERE product_id IS NOT NULL AND sku IS NOT NULL AND category IS NOT NULL
            GROUP BY 1, 2, 3 HAVING {PROFIT} < 0""",
        "profit, product_id, sku, category",
        20,
    )
)

TOP_CATEGORIES_SQL = _with(
    f"""
cats AS (SELECT category, {REVENUE} AS revenue, count(*) AS lines FROM f GROUP BY category),
by_revenue AS (SELECT category, 'revenue' AS basis, revenue AS value,
                      row_number() OVER (ORDER BY revenue DESC, category) AS rank FROM cats QUALIFY rank <= 15),
by_lines AS (SELECT category, 'lines' AS basis, CAST(lines AS DOUBLE) AS value,
                    row_number() OVER (ORDER BY lines DESC, category) AS rank FROM cats QUALIFY rank <= 15),
catalog AS (SELECT {_clean_category("category")} AS category, count(*) AS products FROM etl_products GROUP BY 1),
by_products AS (SELECT category, 'products' AS basis, CAST(products AS DOUBLE) AS value,
                       row_number() OVER (ORDER BY products DESC, category) AS rank FROM catalog QUALIFY rank <= 15),
choice AS (SELECT CASE WHEN (SELECT count(*) FROM f) = 0 THEN 'products'
                       WHEN (SELECT sum(abs(value)) FROM by_revenue) = 0 THEN 'lines'
                       ELSE 'revenue' END AS basis)
SELECT category, basis, value, CAST(rank AS INTEGER) AS rank FROM (
  SELECT * FROM by_revenue UNION ALL SELECT * FROM by_lines UNION ALL SELECT * FROM by_products)
WHERE basis = (SELECT basis FROM choice)""",
    CURATED_FACT_CTES + ",",
)

PRICE_COST_POINTS_SQL = _with(
    "SELECT product_id, sku, category, unit_price, unit_cost FROM etl_products "
    "WHERE unit_price IS NOT NULL AND unit_cost IS NOT NULL"
)

# --------------------------------------------------------------------- customers

CUSTOMER_VALUE_SQL = _with(
    f"SELECT user_id, {REVENUE} AS revenue, count(DISTINCT order_id) AS orders FROM f "
    "WHERE user_id IS NOT NULL GROUP BY user_id"
)

CUSTOMER_ORDER_SPAN_SQL = _with(
    """
SELECT CAST(user_id AS VARCHAR) AS group_value,
       (epoch_us(max(order_date)) - epoch_us(min(order_date))) // 86400000000 AS span_days
FROM f WHERE user_id IS NOT NULL GROUP BY user_id"""
)

TOP_CUSTOMERS_SQL = _with(
    f"""{ONE_USER_ROW_CTE.strip()},
cv AS (SELECT user_id, {REVENUE} AS revenue, count(DISTINCT order_id) AS orders FROM f
       WHERE user_id IS NOT NULL GROUP BY user_id),
top AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, user_id) AS rank FROM cv QUALIFY rank <= 20)
SELECT t.user_id, t.revenue, t.orders, u.city, CAST(t.rank AS INTEGER) AS rank
FROM top t LEFT JOIN one_user u ON u.user_id = t.user_id""",
    CURATED_FACT_CTES + ",",
)

TOP_USER_LOCATIONS_SQL = _with(
    """
places AS (
  SELECT 'city' AS level, city AS place, count(*) AS users FROM etl_users WHERE city IS NOT NULL GROUP BY city
  UNION ALL
  SELECT 'state', state, count(*) FROM etl_users WHERE state IS NOT NULL GROUP BY state)
SELECT level, place, users,
       CAST(row_number() OVER (PARTITION BY level ORDER BY users DESC, place) AS INTEGER) AS rank
FROM places QUALIFY rank <= 20""",
    CURATED_CTES + ",",
)

NEW_USERS_PER_MONTH_SQL = _with(
    "SELECT strftime(created_at, '%Y-%m') AS month, count(DISTINCT user_id) AS new_users "
    "FROM etl_users WHERE created_at IS NOT NULL GROUP BY 1"
)

# --------------------------------------------------------------------- warehouses

WAREHOUSE_SCORECARD_SQL = _with(
    " UNION ALL ".join(
        f"""SELECT '{dim}' AS dim, {dim} AS value, {REVENUE} AS revenue, {PROFIT} AS profit,
                   count(DISTINCT order_id) AS orders, {_revenue("ship_share")} AS shipping,
                   {_revenue("qty")} AS qty
            FROM f WHERE {dim} IS NOT NULL GROUP BY {dim}"""
        for dim in ("warehouse_id", "warehouse_name")
    )
)

WAREHOUSE_MONTH_REVENUE_SQL = _with(
    f"SELECT month, warehouse_name, {REVENUE} AS revenue FROM f "
    "WHERE month IS NOT NULL AND warehouse_name IS NOT NULL GROUP BY month, warehouse_name"
)

TOP_WAREHOUSES_SQL = _with(
    f"""
wh AS (SELECT warehouse_name, {REVENUE} AS revenue, {PROFIT} AS profit, {_revenue("qty")} AS qty
       FROM f WHERE warehouse_name IS NOT NULL GROUP BY warehouse_name),
long AS (
  SELECT 'revenue' AS measure, warehouse_name, revenue AS value FROM wh
  UNION ALL SELECT 'profit', warehouse_name, profit FROM wh
  UNION ALL SELECT 'qty', warehouse_name, qty FROM wh)
SELECT measure, warehouse_name, value,
       CAST(row_number() OVER (PARTITION BY measure ORDER BY value DESC, warehouse_name) AS INTEGER) AS rank
FROM long QUALIFY rank <= 20""",
    CURATED_FACT_CTES + ",",
)

TOP_WAREHOUSE_REGIONS_SQL = _with(
    f"""
places AS (
  SELECT 'city' AS level, warehouse_city AS place, {REVENUE} AS revenue FROM f
  WHERE warehouse_city IS NOT NULL GROUP BY warehouse_city
  UNION ALL
  SELECT 'state', warehouse_state, {REVENUE} FROM f WHERE warehouse_state IS NOT NULL GROUP BY warehouse_state)
SELECT level, place, revenue,
       CAST(row_number() OVER (PARTITION BY level ORDER BY revenue DESC, place) AS INTEGER) AS rank
FROM places QUALIFY rank <= 20""",
    CURATED_FACT_CTES + ",",
)

WAREHOUSE_LEADERBOARD_SQL = _with(
    _top(
        "warehouse_name, warehouse_city, warehouse_state, revenue, orders",
        f"""SELECT warehouse_name, warehouse_city, warehouse_state, {REVENUE} AS revenue,
                   count(DISTINCT order_id) AS orders
            FROM f WHERE warehouse_name IS NOT NULL AND warehouse_city IS NOT NULL AND warehouse_state IS NOT NULL
            GROUP BY 1, 2, 3""",
        "revenue DESC, warehouse_name, warehouse_city, warehouse_state",
        100,
    )
)

# --------------------------------------------------------------------- reviews

RATING_DISTRIBUTION_SQL = _with(
    "SELECT rating, count(*) AS reviews FROM etl_reviews WHERE rating IS NOT NULL GROUP BY rating"
)

RETURN_RATE_BY_RATING_SQL = _with(
    """
SELECT r.rating,
       avg(CASE WHEN o.order_id IS NULL THEN NULL
                WHEN o.status IN ('canceled', 'unavailable') THEN 1 ELSE 0 END) AS rate
FROM etl_reviews r LEFT JOIN etl_orders o ON o.order_id = r.order_id
WHERE r.rating IS NOT NULL GROUP BY r.rating"""
)

REVIEWS_WITH_SKU_SQL = _with(
    "SELECT r.*, p.sku FROM etl_reviews r LEFT JOIN etl_products p ON p.product_id = r.product_id"
)

LOW_RATED_SKUS_SQL = _with(
    _top(
        "sku, low_reviews",
        """SELECT p.sku, count(*) AS low_reviews FROM etl_reviews r
           JOIN etl_products p ON p.product_id = r.product_id
           WHERE r.rating IS NOT NULL AND r.rating <= 2 AND p.sku IS NOT NULL GROUP BY p.sku""",
        "low_reviews DESC, sku",
        20,
    )
)

MOST_REVIEWED_PRODUCTS_SQL = _with(
    _top(
        "product_id, reviews",
        "SELECT product_id, count(*) AS reviews FROM etl_reviews WHERE product_id IS NOT NULL GROUP BY product_id",
        "reviews DESC, product_id",
        20,
    )
)

REVIEW_ORDER_REVENUE_SQL = _with(
    f"""
per_order AS (SELECT order_id, {REVENUE} AS order_revenue FROM f GROUP BY order_id)
SELECT r.order_id, r.review_id, r.product_id, r.rating, r.review_text, r.review_date, p.order_revenue
FROM etl_reviews r LEFT JOIN per_order p ON p.order_id = r.order_id""",
    CURATED_FACT_CTES + ",",
)

REVIEWS_PER_MONTH_SQL = _with(
    "SELECT strftime(review_date, '%Y-%m') AS month, count(DISTINCT review_id) AS reviews "
    "FROM etl_reviews WHERE review_date IS NOT NULL GROUP BY 1"
)

# --------------------------------------------------------------------- time series

DAILY_CTE = f"""
daily_sums AS (SELECT CAST(order_date AS DATE) AS day, {REVENUE} AS revenue FROM f
               WHERE order_date IS NOT NULL GROUP BY 1),
calendar AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
             FROM daily_sums HAVING min(day) IS NOT NULL),
daily AS (SELECT c.day, coalesce(d.revenue, 0.0) AS revenue FROM calendar c LEFT JOIN daily_sums d ON d.day = c.day)"""

WEEKLY_REVENUE_SQL = _with(
    f"""
weekly AS (SELECT CAST(date_trunc('week', order_date) AS DATE) + 6 AS week_end, {REVENUE} AS revenue
           FROM f WHERE order_date IS NOT NULL GROUP BY 1),
weeks AS (SELECT CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end
          FROM weekly HAVING min(week_end) IS NOT NULL)
SELECT w.week_end, coalesce(s.revenue, 0.0) AS revenue FROM weeks w LEFT JOIN weekly s ON s.week_end = w.week_end""",
    CURATED_FACT_CTES + ",",
)

DAILY_REVENUE_SQL = _with("SELECT day, revenue FROM daily", CURATED_FACT_CTES + "," + DAILY_CTE)

CUMULATIVE_REVENUE_SQL = _with(
    f"SELECT day, revenue, {_xsum_over('revenue', 'ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW')} "
    "AS cum_revenue FROM daily",
    CURATED_FACT_CTES + "," + DAILY_CTE,
)

SEVEN_DAYS = "ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW"

ROLLING_REVENUE_7D_SQL = _with(
    f"""
SELECT day, mean_revenue FROM (
  SELECT day, {_xsum_over("revenue", SEVEN_DAYS)} / count(revenue) OVER ({SEVEN_DAYS}) AS mean_revenue,
         count(*) OVER ({SEVEN_DAYS}) AS n
  FROM daily)
WHERE n = 7""",
    CURATED_FACT_CTES + "," + DAILY_CTE,
)

MONTHLY_REVENUE_PROFIT_SQL = _with(
    f"SELECT month, {REVENUE} AS revenue, {PROFIT} AS profit FROM f WHERE month IS NOT NULL GROUP BY month"
)

TRAILING_MONTHS_LONG_SQL = _with(
    f"""
last AS (SELECT month, {REVENUE} AS revenue, {PROFIT} AS profit FROM f WHERE month IS NOT NULL
         GROUP BY month ORDER BY month DESC LIMIT 12)
SELECT month, 'revenue' AS metric, revenue AS value FROM last
UNION ALL SELECT month, 'gross_profit', profit FROM last""",
    CURATED_FACT_CTES + ",",
)

MONTHLY_AOV_SQL = _with(
    f"SELECT month, {REVENUE} / count(DISTINCT order_id) AS aov FROM f WHERE month IS NOT NULL GROUP BY month"
)

ORDERS_PER_MONTH_SQL = _with(
    "SELECT month, count(DISTINCT order_id) AS orders FROM f WHERE month IS NOT NULL GROUP BY month"
)

MONTHLY_RETURN_RATE_SQL = _with(
    """
SELECT strftime(order_date, '%Y-%m') AS month, count(DISTINCT order_id) AS orders,
       count(DISTINCT CASE WHEN status IN ('canceled', 'unavailable') THEN order_id END) AS returned,
       count(DISTINCT CASE WHEN status IN ('canceled', 'unavailable') THEN order_id END)
         / count(DISTINCT order_id) AS rate
FROM etl_orders WHERE order_date IS NOT NULL GROUP BY 1"""
)

REVENUE_PARETO_SQL = _with(
    f"""
skus AS (SELECT sku, {REVENUE} AS revenue FROM f WHERE sku IS NOT NULL GROUP BY sku)
SELECT sku, revenue, row_number() OVER (ORDER BY revenue DESC, sku) AS rank,
       CASE WHEN {_xsum_over("revenue", "")} = 0 THEN NULL
            ELSE {_xsum_over("revenue", "ORDER BY revenue DESC, sku ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW")}
                 / {_xsum_over("revenue", "")} END AS cum_share
FROM skus""",
    CURATED_FACT_CTES + ",",
)

# --------------------------------------------------------------------- distributions


def histogram_sql(values: str, bins: int, ctes: str = CURATED_FACT_CTES) -> str:
    """Equal-width histogram of the single column ``x`` produced by ``values``."""
    return _with(
        f"""
vals AS (SELECT CAST(x AS DOUBLE) AS x FROM ({values}) WHERE x IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM vals),
binned AS (
  SELECT CASE WHEN b.hi = b.lo THEN 0
              ELSE least(CAST(floor((v.x - b.lo) / (b.hi - b.lo) * {float(bins)}) AS INTEGER), {bins - 1}) END AS bin,
         b.lo, b.hi
  FROM vals v, b)
SELECT CAST(bin AS INTEGER) AS bin, any_value(lo) + bin * (any_value(hi) - any_value(lo)) / {float(bins)} AS bin_lo,
       any_value(lo) + (bin + 1) * (any_value(hi) - any_value(lo)) / {float(bins)} AS bin_hi, count(*) AS count
FROM binned GROUP BY bin""",
        ctes + ",",
    )


ORDER_REVENUE_HISTOGRAM_SQL = histogram_sql(
    f"SELECT {REVENUE} AS x FROM f GROUP BY order_id", 60
)
LINE_HISTOGRAM_SQL = histogram_sql("SELECT qty AS x FROM f", 40)
ATTRIBUTE_HISTOGRAM_SQL = histogram_sql("SELECT unit_price AS x FROM etl_products", 50)
ROLLUP_HISTOGRAM_SQL = histogram_sql(
    "SELECT count(DISTINCT order_id) AS x FROM f WHERE user_id IS NOT NULL GROUP BY user_id", 20
)

BOX_STATS_SQL = _with(
    """
vals AS (SELECT CAST(sku AS VARCHAR) AS group_value, CAST(margin_pct AS DOUBLE) AS x FROM f
         WHERE sku IS NOT NULL AND margin_pct IS NOT NULL),
q AS (SELECT group_value, quantile_cont(x, [0.25, 0.5, 0.75]) AS qs, count(*) AS n FROM vals GROUP BY group_value),
fences AS (SELECT group_value, qs[1] AS q1, qs[2] AS median, qs[3] AS q3, n,
                  qs[1] - 1.5 * (qs[3] - qs[1]) AS lo_f, qs[3] + 1.5 * (qs[3] - qs[1]) AS hi_f FROM q)
SELECT v.group_value, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       min(CASE WHEN x >= lo_f THEN x END) AS lower_whisker, max(CASE WHEN x <= hi_f THEN x END) AS upper_whisker,
       count(*) FILTER (WHERE x < lo_f OR x > hi_f) AS outliers, any_value(n) AS "values"
FROM vals v JOIN fences USING (group_value) GROUP BY v.group_value""",
    CURATED_FACT_CTES + ",",
)


def filtered_fact_sql(
    start: str | None = None,
    end_exclusive: str | None = None,
    category: str | None = None,
    warehouse_state: str | None = None,
    sku_pattern: str | None = None,
    product_pattern: str | None = None,
    qty_lo: float = 0,
    qty_hi: float = 0,
    rev_lo: float = 0,
    rev_hi: float = 0,
) -> str:
    """The fact under dashboard filters; ``end_exclusive`` is the midnight after the last day."""
    conds = []
    if start:
        conds.append(f"order_date >= TIMESTAMP '{start}'")
    if end_exclusive:
        conds.append(f"order_date < TIMESTAMP '{end_exclusive}'")
    if category is not None:
        conds.append(f"category = '{category}'")
    if warehouse_state is not None:
        conds.append(f"warehouse_state = '{warehouse_state}'")
    if sku_pattern:
        conds.append(f"regexp_matches(sku, '{sku_pattern}', 'i')")
    if product_pattern:
        conds.append(f"regexp_matches(product_id, '{product_pattern}', 'i')")
    if qty_lo > 0:
        conds.append(f"qty >= {float(qty_lo)}")
    if qty_hi > 0:
        conds.append(f"qty <= {float(qty_hi)}")
    where = " AND ".join(conds) or "TRUE"
    bounds = []
    if rev_lo > 0:
        bounds.append(f"order_revenue >= {float(rev_lo)}")
    if rev_hi > 0:
        bounds.append(f"order_revenue <= {float(rev_hi)}")
    having = " AND ".join(bounds) or "TRUE"
    return _with(
        f"""
kept AS (SELECT * FROM build_fact WHERE {where}),
revenue AS (SELECT *, coalesce({_xsum_over("net_line_revenue", "PARTITION BY order_id")}, 0.0) AS order_revenue FROM kept)
SELECT * EXCLUDE (order_revenue) FROM revenue WHERE {having}""",
        CURATED_FACT_CTES + ",",
    )


# --------------------------------------------------------------------- whole orders

RECONCILE_PAYMENTS_SQL = f"""
WITH lines AS (
  SELECT order_id, coalesce(price, 0) AS price, coalesce(freight_value, 0) AS freight FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY price NULLS FIRST, freight_value NULLS FIRST) AS rn
    FROM order_lines) WHERE rn = 1),
pays AS (
  SELECT order_id, coalesce(payment_value, 0) AS value FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY payment_value NULLS FIRST) AS rn
    FROM payments) WHERE rn = 1),
ids AS (SELECT order_id FROM purchases UNION SELECT order_id FROM lines UNION SELECT order_id FROM pays),
billed AS (SELECT order_id, {_round2(f"{_xsum('price')} + {_xsum('freight')}")} AS billed FROM lines GROUP BY 1),
paid AS (SELECT order_id, {_round2(_xsum("value"))} AS paid FROM pays GROUP BY 1),
orders AS (
  SELECT i.order_id, coalesce(b.billed, 0.0) AS billed, coalesce(p.paid, 0.0) AS paid, p.paid IS NOT NULL AS has_payment,
         EXISTS (SELECT 1 FROM purchases o WHERE o.order_id IS NOT DISTINCT FROM i.order_id) AS known
  FROM ids i
  LEFT JOIN billed b ON b.order_id IS NOT DISTINCT FROM i.order_id
  LEFT JOIN paid p ON p.order_id IS NOT DISTINCT FROM i.order_id),
compared AS (SELECT *, {_round2("paid - billed")} AS difference FROM orders)
SELECT order_id, billed, paid, difference,
       CASE WHEN NOT known THEN 'unknown_order' WHEN difference = 0 THEN 'settled' WHEN NOT has_payment THEN 'unpaid'
            WHEN difference < 0 THEN 'underpaid' ELSE 'overpaid' END AS outcome
FROM compared
"""

DELIVERY_LANES_SQL = _with(
    """
, places AS (SELECT warehouse_id, min(state) AS state FROM etl_warehouses GROUP BY 1),
people AS (SELECT customer_id, min(customer_state) AS state FROM customers GROUP BY 1),
lanes AS (
  SELECT w.state AS warehouse_state, c.state AS customer_state,
         CAST(p.order_delivered_customer_date AS DATE) > CAST(p.order_estimated_delivery_date AS DATE) AS late,
         date_diff('microsecond', p.order_purchase_timestamp, p.order_delivered_customer_date) / 8.64e10 AS days
  FROM purchases p
  JOIN main_seller m ON m.order_id = p.order_id
  JOIN places w ON w.warehouse_id = m.warehouse_id
  JOIN people c ON c.customer_id = p.customer_id
  WHERE p.order_delivered_customer_date IS NOT NULL AND w.state IS NOT NULL AND c.state IS NOT NULL)
SELECT warehouse_state, customer_state, count(*) AS delivered, count(*) FILTER (late) AS late,
       count(*) FILTER (late) / count(*) AS late_rate, avg(days) AS mean_days,
       (1 - (9e-1 * (count(days) - 1)) % 1) * list_sort(list(days) FILTER (days IS NOT NULL))[CAST(floor(9e-1 * (count(days) - 1)) AS INTEGER) + 1]
       + (9e-1 * (count(days) - 1)) % 1 * list_sort(list(days) FILTER (days IS NOT NULL))[CAST(ceil(9e-1 * (count(days) - 1)) AS INTEGER) + 1] AS p90_days
FROM lanes GROUP BY 1, 2""",
    CURATED_CTES,
)

CUSTOMER_RETENTION_SQL = _with(
    f"""
, visits AS (
  SELECT DISTINCT user_id, date_trunc('month', order_date) AS month FROM etl_orders
  WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
firsts AS (SELECT user_id, min(month) AS cohort FROM visits GROUP BY 1),
earned AS (
  SELECT user_id, date_trunc('month', order_date) AS month, {_xsum("net_line_revenue")} AS revenue
  FROM build_fact GROUP BY 1, 2),
sizes AS (SELECT cohort, count(*) AS cohort_buyers FROM firsts GROUP BY 1)
SELECT strftime(f.cohort, '%Y-%m') AS cohort, date_diff('month', f.cohort, v.month) AS months_since, s.cohort_buyers,
       count(*) AS buyers, count(*) / s.cohort_buyers AS retention, coalesce({_xsum("e.revenue")}, 0.0) AS revenue
FROM visits v
JOIN firsts f ON f.user_id = v.user_id
JOIN sizes s ON s.cohort = f.cohort
LEFT JOIN earned e ON e.user_id = v.user_id AND e.month = v.month
GROUP BY f.cohort, v.month, s.cohort_buyers"""
)

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
sold AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders, x.n AS orders_a, y.n AS orders_b,
       CAST(orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM order_lines) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs JOIN sold x ON x.product_id = product_a JOIN sold y ON y.product_id = product_b
"""

SALES_CUBE_SQL = _with(
    f"""
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(channel) = 0 THEN 'channel' END,
                 CASE WHEN grouping(warehouse_state) = 0 THEN 'warehouse_state' END, CASE WHEN grouping(category) = 0 THEN 'category' END) AS level,
       month, channel, warehouse_state, category, coalesce({_xsum("net_line_revenue")}, 0.0) AS revenue,
       coalesce({_xsum("gross_profit")}, 0.0) AS profit, coalesce({_xsum("qty")}, 0.0) AS qty,
       count(*) AS lines, count(DISTINCT order_id) AS orders
FROM build_fact GROUP BY CUBE (month, channel, warehouse_state, category)"""
)


def _missing(table: str, column: str, other: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS rule, count(*) AS rows,
       count(*) FILTER ({column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {other} WHERE {column} IS NOT NULL)) AS failed
FROM {table}"""


def _repeated(table: str, keys: str) -> str:
    return f"""
SELECT '{table}' AS table_name, 'repeated' AS rule, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {keys} FROM {table})) AS failed
FROM {table}"""


QUARANTINE_RAW_ROWS_SQL = " UNION ALL ".join(
    [
        _missing("purchases", "customer_id", "customers"),
        _missing("order_lines", "order_id", "purchases"),
        _missing("order_lines", "product_id", "products"),
        _missing("order_lines", "seller_id", "sellers"),
        _repeated("order_lines", "order_id, order_item_id"),
        _missing("payments", "order_id", "purchases"),
        _repeated("payments", "order_id, payment_sequential"),
        _missing("reviews", "order_id", "purchases"),
        _repeated("reviews", "review_id"),
    ]
)


OPEN_ORDERS_PER_DAY_SQL = """
WITH counted AS (
  SELECT CAST(order_purchase_timestamp AS DATE) AS bought, CAST(order_approved_at AS DATE) AS approved,
         CAST(order_delivered_carrier_date AS DATE) AS shipped, CAST(order_delivered_customer_date AS DATE) AS delivered,
         CAST(order_estimated_delivery_date AS DATE) AS promised
  FROM purchases
  WHERE order_purchase_timestamp IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
    AND NOT (order_status = 'delivered' AND order_delivered_customer_date IS NULL)),
calendar AS (SELECT CAST(unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY)) AS DATE) AS day FROM counted),
open AS (
  SELECT day, promised < day AS overdue,
         CASE WHEN shipped <= day THEN 'shipped' WHEN approved <= day THEN 'approved' ELSE 'placed' END AS stage
  FROM calendar JOIN counted ON bought <= day AND (delivered IS NULL OR day < delivered))
SELECT c.day, s.stage, count(o.day) AS orders, count(*) FILTER (o.overdue) AS overdue
FROM calendar c CROSS JOIN (VALUES ('placed'), ('approved'), ('shipped')) s(stage)
LEFT JOIN open o ON o.day = c.day AND o.stage = s.stage GROUP BY 1, 2
"""

COMPLAINT_TERMS_SQL = r"""
WITH told AS (
  SELECT DISTINCT ON (review_id, order_id) review_score <= 2 AS bad, review_comment_message AS message
  FROM reviews WHERE review_score IS NOT NULL AND review_comment_message IS NOT NULL),
words AS (SELECT bad, unnest(list_distinct(list_transform(regexp_extract_all(message, '\p{L}+'), lambda w: lower(w)))) AS word FROM told),
counts AS (SELECT word, count(*) FILTER (bad) AS complaints, count(*) FILTER (NOT bad) AS others FROM words GROUP BY word),
totals AS (SELECT count(*) FILTER (bad) AS c, count(*) FILTER (NOT bad) AS o FROM told)
SELECT word, complaints, others,
       ln((complaints + 0.5) / (c - complaints + 0.5)) - ln((others + 0.5) / (o - others + 0.5)) AS log_odds
FROM counts, totals WHERE complaints > 0
"""


# Query name -> SQL, for the queries whose result SQL states exactly.
SQL_BY_QUERY = {
    "etl_users": ETL_USERS_SQL,
    "etl_warehouses": ETL_WAREHOUSES_SQL,
    "etl_products": ETL_PRODUCTS_SQL,
    "etl_orders": ETL_ORDERS_SQL,
    "etl_order_items": ETL_ORDER_ITEMS_SQL,
    "etl_reviews": ETL_REVIEWS_SQL,
    "etl_returns": ETL_RETURNS_SQL,
    "etl_marketing_spend": ETL_MARKETING_SPEND_SQL,
    "run_etl": CURATED_ROW_COUNTS_SQL,
    "load_catalog": CURATED_ROW_COUNTS_SQL,
    "build_fact": BUILD_FACT_SQL,
    "filtered_fact": BUILD_FACT_SQL,
    "export_fact": BUILD_FACT_SQL,
    "fact_from_raw": FACT_FROM_RAW_SQL,
    "decode_order_payloads": DECODE_ORDER_PAYLOADS_SQL,
    "stream_order_payloads": DECODE_ORDER_PAYLOADS_SQL,
    "read_first_available_source": FIRST_AVAILABLE_ORDERS_SQL,
    "read_optional_csv": ETL_REVIEWS_SQL,
    "order_date_bounds": ORDER_DATE_BOUNDS_SQL,
    "filter_options": FILTER_OPTIONS_SQL,
    "reviews_in_rating_range": REVIEWS_IN_RATING_RANGE_SQL,
    "kpi_summary": KPI_SUMMARY_SQL,
    "kpi_header_labels": KPI_HEADER_LABELS_SQL,
    "return_rate": RETURN_RATE_SQL,
    "repeat_purchase_rate": REPEAT_PURCHASE_RATE_SQL,
    "order_economics": ORDER_ECONOMICS_SQL,
    "orders_by_status": ORDERS_BY_STATUS_SQL,
    "orders_by_customer_state": ORDERS_BY_CUSTOMER_STATE_SQL,
    "revenue_by_channel": REVENUE_BY_CHANNEL_SQL,
    "marketing_spend_monthly": MARKETING_SPEND_MONTHLY_SQL,
    "spend_by_channel": SPEND_BY_CHANNEL_SQL,
    "monthly_spend": MONTHLY_SPEND_SQL,
    "cpa_by_channel": CPA_BY_CHANNEL_SQL,
    "table_preview": TABLE_PREVIEW_SQL,
    "product_profitability": PRODUCT_PROFITABILITY_SQL,
    "product_popularity": PRODUCT_POPULARITY_SQL,
    "category_profitability": CATEGORY_PROFITABILITY_SQL,
    "quantity_vs_revenue": QUANTITY_VS_REVENUE_SQL,
    "category_revenue_share": CATEGORY_REVENUE_SHARE_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "top_products_by_profit": TOP_PRODUCTS_BY_PROFIT_SQL,
    "loss_making_products": LOSS_MAKING_PRODUCTS_SQL,
    "top_categories": TOP_CATEGORIES_SQL,
    "price_cost_points": PRICE_COST_POINTS_SQL,
    "customer_value": CUSTOMER_VALUE_SQL,
    "customer_order_span": CUSTOMER_ORDER_SPAN_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "top_user_locations": TOP_USER_LOCATIONS_SQL,
    "new_users_per_month": NEW_USERS_PER_MONTH_SQL,
    "warehouse_scorecard": WAREHOUSE_SCORECARD_SQL,
    "warehouse_month_revenue": WAREHOUSE_MONTH_REVENUE_SQL,
    "top_warehouses": TOP_WAREHOUSES_SQL,
    "top_warehouse_regions": TOP_WAREHOUSE_REGIONS_SQL,
    "warehouse_leaderboard": WAREHOUSE_LEADERBOARD_SQL,
    "rating_distribution": RATING_DISTRIBUTION_SQL,
    "return_rate_by_rating": RETURN_RATE_BY_RATING_SQL,
    "reviews_with_sku": REVIEWS_WITH_SKU_SQL,
    "low_rated_skus": LOW_RATED_SKUS_SQL,
    "most_reviewed_products": MOST_REVIEWED_PRODUCTS_SQL,
    "reviews_per_month": REVIEWS_PER_MONTH_SQL,
    "review_order_revenue": REVIEW_ORDER_REVENUE_SQL,
    "weekly_revenue": WEEKLY_REVENUE_SQL,
    "daily_revenue": DAILY_REVENUE_SQL,
    "cumulative_revenue": CUMULATIVE_REVENUE_SQL,
    "rolling_revenue_7d": ROLLING_REVENUE_7D_SQL,
    "monthly_revenue_profit": MONTHLY_REVENUE_PROFIT_SQL,
    "trailing_months_long": TRAILING_MONTHS_LONG_SQL,
    "monthly_aov": MONTHLY_AOV_SQL,
    "orders_per_month": ORDERS_PER_MONTH_SQL,
    "monthly_return_rate": MONTHLY_RETURN_RATE_SQL,
    "revenue_pareto": REVENUE_PARETO_SQL,
    "order_revenue_histogram": ORDER_REVENUE_HISTOGRAM_SQL,
    "line_histogram": LINE_HISTOGRAM_SQL,
    "attribute_histogram": ATTRIBUTE_HISTOGRAM_SQL,
    "rollup_histogram": ROLLUP_HISTOGRAM_SQL,
    "box_stats": BOX_STATS_SQL,
    "reconcile_payments": RECONCILE_PAYMENTS_SQL,
    "delivery_lanes": DELIVERY_LANES_SQL,
    "customer_retention": CUSTOMER_RETENTION_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "open_orders_per_day": OPEN_ORDERS_PER_DAY_SQL,
    "complaint_terms": COMPLAINT_TERMS_SQL,
}
