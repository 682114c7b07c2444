"""Business rules kept as data: code categories and country display names.

The rule tables are small configuration tables of fixed size. The category rules are
compiled into one CASE expression, so classifying a line costs no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MERCHANDISE = "Merchandise"
STANDARD = "Standard Transaction"
CANCELLATION = "Cancellation"
ADJUSTMENT = "Inventory Adjustment"

# Categories that the order summary reports in their own columns.
SHIPPING = "Shipping"
DISCOUNT = "Discount"
GIFT_VOUCHER = "Gift Voucher"

# A rule table is configuration; refuse to inline one that has grown beyond this.
MAX_RULES = 10_000


def category_rules(code_categories: DataFrame) -> list[tuple[str, str, str]]:
    """The rules as (match_kind, pattern, category), in rule_order."""
    rows = (code_categories
            .select("code_pattern", "match_kind", "transaction_category", "rule_order")
            .orderBy("rule_order", "code_pattern")
            .limit(MAX_RULES + 1)
            .collect())
    if len(rows) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} category rules")
    return [(r.match_kind, r.code_pattern, r.transaction_category) for r in rows]


def category_expr(code: Column, rules: list[tuple[str, str, str]]) -> Column:
    """transaction_category of an (upper-cased, trimmed) stock code: first matching rule wins.

    ``exact`` rules compare the pattern upper-cased and trimmed; ``like`` rules use SQL
    LIKE, where ``_`` matches one character and ``%`` any run. Codes matching no rule,
    and NULL codes, are Merchandise.
    """
    expr = None
    for kind, pattern, category in rules:
        norm = pattern.strip().upper()
        cond = code.like(norm) if kind == "like" else code == F.lit(norm)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    if expr is None:
        return F.lit(MERCHANDISE)
    return expr.otherwise(F.lit(MERCHANDISE))


def classify(df: DataFrame, code_categories: DataFrame, code_col: str = "stock_code",
             out: str = "transaction_category") -> DataFrame:
    return df.withColumn(out, category_expr(F.col(code_col), category_rules(code_categories)))


def status_expr(is_cancellation: Column, quantity: Column) -> Column:
    return (F.when(is_cancellation == 1, F.lit(CANCELLATION))
            .when(quantity < 0, F.lit(ADJUSTMENT))
            .otherwise(F.lit(STANDARD)))


def movement_expr(quantity: Column) -> Column:
    return (F.when(quantity > 0, F.lit("Positive"))
            .when(quantity < 0, F.lit("Negative"))
            .otherwise(F.lit("Zero")))
