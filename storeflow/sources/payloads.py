"""Decoding landed responses of the paged orders API into typed order rows.

Each response row carries an HTTP status and a body. Only status 200 with a
body counts. A JSON array gives one row per object element, a lone JSON
object gives one row unless it is an error object, and anything else
(invalid or truncated JSON, HTML, scalars, empty arrays) gives no rows.

Bodies are parsed once into Spark's VARIANT type. Its per-value type lets a
field bind only when the JSON type is right: text fields must be JSON
strings and amounts must be JSON numbers, so a quoted number is null rather
than silently converted. Everything runs as built-in expressions inside the
scan's stage; no row goes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.schemas import DECODED_ORDERS_SCHEMA

# Keys that mark a single JSON object as an error response rather than a record.
ERROR_KEYS = ("message", "error", "details", "hint", "status")

# Record fields that must be JSON strings.
TEXT_FIELDS = ("order_id", "user_id", "warehouse_id", "channel", "status")
# Record fields that must be JSON numbers.
NUMBER_FIELDS = ("shipping_cost", "discount_amount")
# Timestamp text: a date, then a space or 'T', then the time of day to the second.
ORDER_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"


def _field(record: Column, name: str) -> Column:
    return F.try_variant_get(record, f"$.{name}", "variant")


def _json_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def _text(record: Column, name: str) -> Column:
    value = _field(record, name)
    return F.when(_json_type(value) == F.lit("STRING"), F.try_variant_get(value, "$", "string"))


def _number(record: Column, name: str) -> Column:
    value = _field(record, name)
    kind = _json_type(value)
    is_number = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith(
        "DECIMAL"
    )
    return F.when(is_number, F.try_variant_get(value, "$", "double"))


def _timestamp(record: Column, name: str) -> Column:
    """A naive timestamp from exactly ``yyyy-MM-dd HH:mm:ss`` (space or ``T``), else null.

    The shape is checked first, then the text is cast straight to
    ``timestamp_ntz``, which never consults the session time zone, so a wall
    time inside a daylight-saving gap is kept as written.
    """
    text = _text(record, name)
    return F.when(text.rlike(ORDER_DATE_SHAPE), text.try_cast("timestamp_ntz"))


def decode_order_payloads(responses: DataFrame) -> DataFrame:
    """Typed curated-order rows from landed API responses.

    Output columns: ``response_id`` (the source row) and the order fields
    order_id, user_id, order_date, warehouse_id, channel, status,
    shipping_cost and discount_amount. Records repeated across pages stay
    repeated; text is unchanged. Of a key that a record names twice, the last value counts.
    """
    return decode_versions(responses).select(*DECODED_ORDERS_SCHEMA.names)


def decode_versions(responses: DataFrame) -> DataFrame:
    """:func:`decode_order_payloads` with what orders the versions of an order: ``fetched_at`` and ``place``, the record's place in its body."""
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    fetched = F.col("fetched_at") if "fetched_at" in responses.columns else F.lit(None).cast("timestamp_ntz")
    # The parser stops after the first value; what follows it shows once the
    # body has to fit inside a list and an object.
    whole = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))).isNotNull()
    whole &= F.try_parse_json(F.concat(F.lit('{"v":'), "body", F.lit("}"))).isNotNull()
    parsed = responses.where(
        (F.col("status_code") == 200) & F.col("body").isNotNull() & whole
    ).select("response_id", fetched.alias("fetched_at"), F.try_parse_json("body").alias("doc"))
    kind = F.schema_of_variant("doc")
    as_array = F.col("doc").try_cast("array<variant>")
    as_object = F.col("doc").try_cast("map<string,variant>")
    is_error = F.arrays_overlap(F.map_keys(as_object), F.array(*[F.lit(k) for k in ERROR_KEYS]))
    records = F.when(kind.startswith("ARRAY"), as_array).when(
        kind.startswith("OBJECT") & ~is_error, F.array(F.col("doc"))
    )
    elements = parsed.select("response_id", "fetched_at", F.posexplode(records).alias("place", "record"))
    objects = elements.where(F.schema_of_variant("record").startswith("OBJECT"))
    record = F.col("record")
    out = objects.select(
        "fetched_at",
        "place",
        "response_id",
        _text(record, "order_id").alias("order_id"),
        _text(record, "user_id").alias("user_id"),
        _timestamp(record, "order_date").alias("order_date"),
        _text(record, "warehouse_id").alias("warehouse_id"),
        _text(record, "channel").alias("channel"),
        _text(record, "status").alias("status"),
        _number(record, "shipping_cost").alias("shipping_cost"),
        _number(record, "discount_amount").alias("discount_amount"),
    )
    return out.select(
        "fetched_at", "place", *[F.col(f.name).cast(f.dataType) for f in DECODED_ORDERS_SCHEMA.fields]
    )
