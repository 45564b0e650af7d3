"""Declared schemas of the raw export, the curated tables and the fact.

Raw and curated tables are bound by column name against these schemas, so a
reordered or wider file reads the same way, and an empty table always keeps
its columns.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def ddl_schema(spec: str) -> T.StructType:
    """A nullable schema from ``"name type, name type, ..."`` with the types above.

    Built without a running session, so modules can declare schemas at import.
    """
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Raw marketplace export, as the batch ETL receives it.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": ddl_schema(
        "customer_id string, customer_unique_id string, customer_zip_code_prefix int, "
        "customer_city string, customer_state string"
    ),
    "purchases": ddl_schema(
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
        "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz"
    ),
    "order_lines": ddl_schema(
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price double, freight_value double"
    ),
    "products": ddl_schema("product_id string, product_category_name string"),
    "payments": ddl_schema(
        "order_id string, payment_sequential int, payment_type string, "
        "payment_installments int, payment_value double"
    ),
    "reviews": ddl_schema(
        "review_id string, order_id string, review_score int, review_comment_title string, "
        "review_comment_message string, review_creation_date timestamp_ntz, "
        "review_answer_timestamp timestamp_ntz"
    ),
    "sellers": ddl_schema(
        "seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string"
    ),
    "category_names": ddl_schema(
        "product_category_name string, product_category_name_english string"
    ),
}

# Landed responses of the paged orders API.
RESPONSES_SCHEMA = ddl_schema(
    "response_id bigint, endpoint string, fetched_at timestamp_ntz, status_code int, body string"
)

# Curated tables, the analytics input.
CURATED_SCHEMAS: dict[str, T.StructType] = {
    "users": ddl_schema(
        "user_id string, created_at date, city string, state string, channel string"
    ),
    "warehouses": ddl_schema("warehouse_id string, name string, city string, state string"),
    "products": ddl_schema(
        "product_id string, sku string, category string, unit_cost double, unit_price double"
    ),
    "orders": ddl_schema(
        "order_id string, user_id string, order_date timestamp_ntz, warehouse_id string, "
        "channel string, status string, shipping_cost double, discount_amount double"
    ),
    "order_items": ddl_schema("order_id string, product_id string, qty int, unit_price double"),
    "reviews": ddl_schema(
        "review_id string, order_id string, product_id string, rating int, "
        "review_text string, review_date date"
    ),
    "returns": ddl_schema(
        "return_id string, order_id string, product_id string, qty int, reason string, "
        "processed_date date, refund_amount double"
    ),
    "marketing_spend": ddl_schema("month string, channel string, spend double"),
}

CURATED_TABLES = tuple(CURATED_SCHEMAS)

# Decoded API order records carry the source response id in front.
DECODED_ORDERS_SCHEMA = ddl_schema(
    "response_id bigint, order_id string, user_id string, order_date timestamp_ntz, "
    "warehouse_id string, channel string, status string, shipping_cost double, "
    "discount_amount double"
)

FACT_SCHEMA = ddl_schema(
    "order_id string, product_id string, qty double, unit_price double, user_id string, "
    "order_date timestamp_ntz, month string, status string, channel string, "
    "warehouse_id string, shipping_cost double, discount_amount double, sku string, "
    "category string, unit_cost double, unit_price_prod double, warehouse_name string, "
    "warehouse_city string, warehouse_state string, line_total double, "
    "discount_share double, net_line_revenue double, ship_share double, cogs double, "
    "gross_profit double, margin_pct double"
)

FACT_COLUMNS = tuple(FACT_SCHEMA.fieldNames())
