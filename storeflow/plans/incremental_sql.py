"""What the incremental jobs must arrive at, as DuckDB SQL over the raw tables.

The jobs get there step by step; each statement computes the same in one go.
"""

from __future__ import annotations

from storeflow.plans.queries_sql import CURATED_CTES, DECODED_CTES, _clean_category, _round2, _with, _xsum
from storeflow.schemas import CURATED_SCHEMAS

LATEST_CTES = f"""{DECODED_CTES},
latest AS (
  SELECT * FROM versions WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1)"""

SYNC_LANDED_ORDERS_SQL = _with(
    """
SELECT order_id, user_id, order_date, warehouse_id, channel, status, shipping_cost, discount_amount, response_id FROM latest
UNION ALL
SELECT *, NULL FROM etl_orders WHERE order_id NOT IN (SELECT order_id FROM latest)""",
    CURATED_CTES + ",\n" + LATEST_CTES,
)

LIVE_ORDER_FIGURES_SQL = _with(
    f"""
SELECT CAST(order_date AS DATE) AS day, channel, count(*) AS orders,
       count(*) FILTER (status IN ('canceled', 'unavailable')) AS returned,
       {_round2(f'coalesce({_xsum("shipping_cost")}, 0.0)')} AS shipping_cost,
       {_round2(f'coalesce({_xsum("discount_amount")}, 0.0)')} AS discount_amount
FROM latest WHERE order_date IS NOT NULL GROUP BY 1, 2""",
    LATEST_CTES,
)

HISTORY_CTES = f"""
runs AS (
  SELECT unnest(generate_series(date_trunc('month', min(order_purchase_timestamp)), max(order_purchase_timestamp), INTERVAL 1 MONTH)) AS month
  FROM purchases),
run_prices AS (
  SELECT l.product_id, CAST(r.month + INTERVAL 1 MONTH AS DATE) AS valid_from, median(l.price) AS unit_price
  FROM runs r
  JOIN purchases o ON o.order_purchase_timestamp < r.month + INTERVAL 1 MONTH
  JOIN order_lines l ON l.order_id = o.order_id
  WHERE l.price IS NOT NULL AND l.product_id IN (SELECT product_id FROM products)
  GROUP BY l.product_id, r.month),
changes AS (
  SELECT * FROM run_prices
  QUALIFY coalesce(abs(unit_price - lag(unit_price) OVER (PARTITION BY product_id ORDER BY valid_from)) > 1e-3, true)),
product_history AS (
  SELECT product_id, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
         unit_price, {_round2("7e-1 * unit_price")} AS unit_cost
  FROM changes)"""

PRODUCT_HISTORY_SQL = _with("SELECT * FROM product_history", HISTORY_CTES)

PROFIT_AT_ORDER_TIME_SQL = _with(
    f"""
, {HISTORY_CTES.strip()}
SELECT f.order_id, f.product_id, f.order_date, f.gross_profit, h.unit_cost AS unit_cost_then,
       f.net_line_revenue - coalesce(f.qty * coalesce(h.unit_cost, 7e-1 * f.unit_price), 0.0) - f.ship_share AS profit_then
FROM build_fact f
LEFT JOIN product_history h
  ON h.product_id = f.product_id AND f.order_date >= h.valid_from AND (h.valid_to IS NULL OR f.order_date < h.valid_to)"""
)

#: The exact numbers, which the estimates may miss by a little.
BUYERS_IN_PERIOD_SQL = _with(
    """
, visits AS (SELECT DISTINCT user_id, strftime(order_date, '%Y-%m') AS month FROM etl_orders WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
months AS (SELECT DISTINCT month FROM visits)
SELECT a.month AS first_month, b.month AS last_month, count(DISTINCT v.user_id) AS buyers
FROM months a JOIN months b ON a.month <= b.month JOIN visits v ON v.month BETWEEN a.month AND b.month
GROUP BY 1, 2""",
    CURATED_CTES,
)

TIME_TO_SECOND_ORDER_SQL = _with(
    """
, visits AS (
  SELECT user_id, CAST(order_date AS DATE) AS day, row_number() OVER (PARTITION BY user_id ORDER BY order_date) AS visit,
         lead(CAST(order_date AS DATE)) OVER (PARTITION BY user_id ORDER BY order_date) AS again
  FROM etl_orders WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
waits AS (
  SELECT coalesce(again, (SELECT max(day) FROM visits)) - day AS days, again IS NOT NULL AS reordered FROM visits WHERE visit = 1),
risk AS (
  SELECT CAST(days AS INTEGER) AS days, count(*) FILTER (reordered) AS reordered, sum(count(*)) OVER (ORDER BY days DESC) AS at_risk
  FROM waits GROUP BY days)
SELECT days, reordered, CAST(at_risk AS BIGINT) AS at_risk, product(1 - reordered / at_risk) OVER (ORDER BY days) AS not_reordered
FROM risk WHERE reordered > 0""",
    CURATED_CTES,
)


def _clean(table: str, references: dict[str, str], identity: str = "") -> str:
    """A raw table without rows that refer to nothing, and without repeats."""
    found = " AND ".join(f"({c} IS NULL OR {c} IN (SELECT {c} FROM main.{other}))" for c, other in references.items())
    once = f" QUALIFY row_number() OVER (PARTITION BY {identity}) = 1" if identity else ""
    if once:  # a repeat is judged among all rows, also those that fail another rule
        return f"{table} AS (SELECT * FROM (SELECT * FROM main.{table}{once}) WHERE {found})"
    return f"{table} AS (SELECT * FROM main.{table} WHERE {found})"


CLEAN_CTES = ",\n".join(
    [
        _clean("purchases", {"customer_id": "customers"}),
        _clean("order_lines", {"order_id": "purchases", "product_id": "products", "seller_id": "sellers"}, "order_id, order_item_id"),
        _clean("payments", {"order_id": "purchases"}, "order_id, payment_sequential"),
        _clean("reviews", {"order_id": "purchases"}, "review_id"),
    ]
)


def _difference(table: str) -> str:
    columns = ", ".join(f"round({f.name}, 3) AS {f.name}" if f.dataType.typeName() == "double" else f.name for f in CURATED_SCHEMAS[table])
    before = f"SELECT {columns}, 1 AS b, 0 AS a FROM ({_with(f'SELECT * FROM etl_{table}', CURATED_CTES)})"
    after = f"SELECT {columns}, 0 AS b, 1 AS a FROM ({_with(f'SELECT * FROM etl_{table}', CLEAN_CTES + ',' + CURATED_CTES)})"
    return f"""
SELECT '{table}' AS table_name, CAST(coalesce(sum(least(b, a)), 0) AS BIGINT) AS unchanged,
       CAST(coalesce(sum(greatest(b - a, 0)), 0) AS BIGINT) AS removed, CAST(coalesce(sum(greatest(a - b, 0)), 0) AS BIGINT) AS added
FROM (SELECT sum(b) AS b, sum(a) AS a FROM ({before} UNION ALL {after}) GROUP BY {", ".join(CURATED_SCHEMAS[table].names)})"""


COMPARE_ETL_RUNS_SQL = " UNION ALL ".join(map(_difference, CURATED_SCHEMAS))

#: The figures of one load; its purchases and order_lines are common table expressions or views.
SALES_FIGURES_BODY = f"""
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month, {_clean_category("p.category")} AS category,
       count(*) AS lines, count(DISTINCT l.order_id) AS orders,
       {_round2(f'coalesce({_xsum("l.price")}, 0.0)')} AS sales, {_round2(f'coalesce({_xsum("l.freight_value")}, 0.0)')} AS freight
FROM order_lines l
JOIN purchases o ON o.order_id = l.order_id
LEFT JOIN etl_products p ON p.product_id = l.product_id
WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2"""

# Query name -> SQL, for the queries whose result SQL states exactly.
SQL_BY_QUERY = {
}
