"""Shared measure expressions: transaction statuses and guarded ratios."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from .rules import CANCELLATION, STANDARD


def is_standard(status: Column | str = "transaction_status") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return s == F.lit(STANDARD)


def is_cancel_status(status: Column | str = "transaction_status") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return s == F.lit(CANCELLATION)


def ratio(num: Column, den: Column, scale: int = 2, pct: bool = False) -> Column:
    """num / den rounded half away from zero; NULL when den is 0 or NULL.

    A decimal quotient keeps six places, so one just below half a unit may have been rounded
    up to it. Multiplying back with the denominator tells, and takes that unit off again.
    """
    top = num * F.lit(100) if pct else num
    kind = f"decimal(38,{scale})"
    rounded = F.round(top / F.nullif(den, F.lit(0)), scale).cast(kind)
    unit = Decimal(1).scaleb(-scale)
    # Together these types fill the 38 digits of a product, so that it is exact.
    least = ((F.abs(rounded) - F.lit(unit / 2)).try_cast(f"decimal(18,{scale + 1})")
             * F.abs(den.try_cast("decimal(19,4)")))
    lower = rounded - F.when(rounded < 0, F.lit(-unit)).otherwise(F.lit(unit))
    return F.when(F.abs(top) < least, lower).otherwise(rounded).cast(kind)
