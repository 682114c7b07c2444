"""Typing of the text staging columns: numbers, prices, invoice times and flags.

Malformed values become NULL instead of failing the job; the audit jobs count them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import blank_to_null, trimmed

QUANTITY_PATTERN = r"^-?[0-9]+$"
PRICE_PATTERN = r"^-?[0-9]+([.][0-9]+)?$"
# day.month.year hour:minute, one or two digits for day, month and hour; other text matches without groups
DATETIME_PATTERN = r"\A(?:([0-9]{1,2})[.]([0-9]{1,2})[.]([0-9]{4}) ([0-9]{1,2}:[0-9]{2})\n?|[\s\S]*)\z"

PRICE_TYPE = "decimal(12,4)"


def typed_quantity(raw: Column | str) -> Column:
    t = trimmed(raw)
    return F.when(t.rlike(QUANTITY_PATTERN), t.try_cast("bigint"))


def typed_price(raw: Column | str) -> Column:
    t = trimmed(raw)
    return F.when(t.rlike(PRICE_PATTERN), t.try_cast(PRICE_TYPE))


def typed_datetime(raw: Column | str) -> Column:
    """Local invoice time as ``timestamp_ntz``; NULL for text that is not a real time.

    The text is put into ISO order by a single match. Text of another form leaves only the
    separators, which are no time.
    """
    return F.regexp_replace(trimmed(raw), DATETIME_PATTERN, "$3-$2-$1 $4:00").try_cast("timestamp_ntz")


def valid_datetime_text(raw: Column | str) -> Column:
    return typed_datetime(raw).isNotNull()


def typed_customer(raw: Column | str) -> Column:
    return blank_to_null(raw).try_cast("bigint")


def cancellation_flag(invoice_no: Column) -> Column:
    """1 when the (trimmed) invoice number starts with C in any case, else 0."""
    return F.coalesce(F.upper(F.substring(invoice_no, 1, 1)) == F.lit("C"), F.lit(False)).cast("int")


def typed_lines(staging: DataFrame) -> DataFrame:
    """Staging rows with the eight business columns typed (plus the raw row id).

    invoice_no, stock_code (upper case), description (NULL if blank) and country are
    trimmed; quantity and customer_id are integers, unit_price decimal(12,4),
    invoice_datetime a local timestamp, line_value = quantity * unit_price.
    """
    quantity = typed_quantity("quantity_raw")
    price = typed_price("unit_price_raw")
    return staging.select(
        F.col("raw_row_id").alias("source_row_id"),
        trimmed("invoice_no_raw").alias("invoice_no"),
        F.upper(trimmed("stock_code_raw")).alias("stock_code"),
        blank_to_null("description_raw").alias("description"),
        quantity.alias("quantity"),
        typed_datetime("invoice_date_raw").alias("invoice_datetime"),
        price.alias("unit_price"),
        typed_customer("customer_id_raw").alias("customer_id"),
        trimmed("country_raw").alias("country"),
        (quantity * price).alias("line_value"),
    )
