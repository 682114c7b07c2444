"""The clean layer: typed, classified and duplicate-ranked invoice lines, and its audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ranking import rank_within_groups
from ..functions.rules import (CANCELLATION, MERCHANDISE, STANDARD, category_expr, category_rules,
                               movement_expr, status_expr)
from ..functions.text import fold, is_blank
from ..functions.typing import (PRICE_PATTERN, QUANTITY_PATTERN, cancellation_flag, typed_lines,
                                valid_datetime_text)
from ..session import materialise, new_work_dir

# The eight business columns that make two lines copies of each other; description and
# country compare without case and accents, NULLs compare equal.
DUPLICATE_KEYS = ["invoice_no", "stock_code", "_k_description", "quantity", "invoice_datetime",
                  "unit_price", "customer_id", "_k_country"]
# Hashes of repeated lines are noted as bits in this many numbers (a power of 2): a small table, however
# many lines there are.
WORDS = 1 << 20
# Up to so many hashes are named in the filter itself, which saves a small table its broadcast.
LISTED = 1_000
# Groups of at least this many copies are ranked by several tasks each. Of more such groups than
# MANY_GROUPS, each holds too small a share of the lines to hold up its task.
LARGE_GROUP = 100_000
MANY_GROUPS = 100

CLEAN_COLUMNS = [
    "source_row_id", "invoice_no", "stock_code", "description", "quantity", "invoice_datetime",
    "unit_price", "customer_id", "country", "line_value", "is_cancellation", "has_customer",
    "quantity_movement", "transaction_status", "transaction_category",
]
RANK_COLUMNS = ["duplicate_rank", "is_primary_record", "is_duplicate_candidate"]


def classified_lines(staging: DataFrame, code_categories: DataFrame) -> DataFrame:
    """Typed staging rows with the cancellation, customer, movement, status and category columns."""
    typed = typed_lines(staging)
    rules = category_rules(code_categories)
    is_cancel = cancellation_flag(F.col("invoice_no"))
    return typed.select(
        *[F.col(c) for c in typed.columns],
        is_cancel.alias("is_cancellation"),
        F.col("customer_id").isNotNull().cast("int").alias("has_customer"),
        movement_expr(F.col("quantity")).alias("quantity_movement"),
        status_expr(is_cancel, F.col("quantity")).alias("transaction_status"),
        category_expr(F.col("stock_code"), rules).alias("transaction_category"),
    ).select(*CLEAN_COLUMNS)


def with_duplicate_keys(df: DataFrame) -> DataFrame:
    return df.withColumn("_k_description", fold("description")).withColumn("_k_country", fold("country"))


def clean_transactions(staging: DataFrame, code_categories: DataFrame, work_dir: str | None = None) -> DataFrame:
    """One row per staging row; repeated lines are ranked and flagged, never removed.

    The typed and classified lines are written once (to ``work_dir``, a fresh folder
    under the checkpoint root by default), so the staging text is parsed once.
    """
    work = work_dir or new_work_dir(staging.sparkSession, "clean")
    return rank_copies(materialise(with_duplicate_keys(classified_lines(staging, code_categories)), f"{work}/typed_lines"))


def repeated_hashes(lines: DataFrame) -> DataFrame:
    """Hashes of the business columns that several lines share: copy_hash and the number of lines."""
    return (lines.select(F.xxhash64(*DUPLICATE_KEYS).alias("copy_hash")).groupBy("copy_hash")
            .agg(F.count(F.lit(1)).alias("copies")).where("copies > 1"))


def with_copy_mark(lines: DataFrame, hashes: DataFrame) -> DataFrame:
    """``lines`` (with ``copy_hash``) plus ``may_repeat``: true for each whose hash is in ``hashes``, and for a few others.

    A hash sets one bit of one number. The numbers are broadcast, so no line is moved.
    """
    word, bit = f"copy_hash & {WORDS - 1}", "shiftleft(1L, cast(shiftright(copy_hash, 20) & 63 as int))"
    noted = hashes.groupBy(F.expr(word).alias("_word")).agg(F.expr(f"bit_or({bit})").alias("_bits"))
    return (lines.withColumn("_word", F.expr(word)).join(F.broadcast(noted), "_word", "left")
            .withColumn("may_repeat", F.expr(f"coalesce(_bits & {bit} != 0, false)")).drop("_word", "_bits"))


def ranked_lines(lines: DataFrame, order: str, work: str, large: int = LARGE_GROUP) -> DataFrame:
    """``lines`` with ``duplicate_rank``: the place of each among its copies, by the unique ``order``.

    ``lines`` is read several times: pass a written or kept table. Only lines that may have copies are
    moved to be ranked. Of these, groups of ``large`` size are cut into several ranges.
    """
    hashes = materialise(repeated_hashes(lines), f"{work}/repeated_hashes")
    top = hashes.orderBy(F.col("copies").desc(), "copy_hash").limit(LISTED + 1).collect()
    hashed = lines.withColumn("copy_hash", F.xxhash64(*DUPLICATE_KEYS))
    if len(top) > LISTED:
        marked = with_copy_mark(hashed, hashes)
    else:
        marked = hashed.withColumn("may_repeat", F.col("copy_hash").isin([row.copy_hash for row in top]))
    largest = [row.copy_hash for row in top[:MANY_GROUPS] if row.copies >= large]
    is_large = F.col("copy_hash").isin(largest)
    among_copies = F.row_number().over(Window.partitionBy(*DUPLICATE_KEYS).orderBy(order))
    ranked = marked.where("not may_repeat").withColumn("duplicate_rank", F.lit(1)).unionByName(
        marked.where(F.col("may_repeat") & ~is_large).withColumn("duplicate_rank", among_copies))
    if largest:
        ranked = ranked.unionByName(rank_within_groups(marked.where(is_large), DUPLICATE_KEYS, order, "duplicate_rank"))
    return ranked.drop("copy_hash", "may_repeat")


def rank_copies(lines: DataFrame, large: int = LARGE_GROUP) -> DataFrame:
    """Clean columns plus the rank of each line among its copies (by source_row_id); see ``ranked_lines``."""
    ranked = ranked_lines(lines, "source_row_id", new_work_dir(lines.sparkSession, "copies"), large)
    return ranked.select(
        *CLEAN_COLUMNS,
        F.col("duplicate_rank").cast("int").alias("duplicate_rank"),
        (F.col("duplicate_rank") == 1).cast("int").alias("is_primary_record"),
        (F.col("duplicate_rank") > 1).cast("int").alias("is_duplicate_candidate"),
    )


def primary(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("is_primary_record") == 1)


def clean_summary(clean: DataFrame) -> DataFrame:
    return clean.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("is_primary_record") == 1).alias("primary_records"),
        F.count_if(F.col("is_duplicate_candidate") == 1).alias("duplicate_candidate_rows"),
    )


def clean_baseline(clean: DataFrame) -> DataFrame:
    return primary(clean).agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_distinct("invoice_no").alias("distinct_invoices"),
        F.count_distinct("stock_code").alias("distinct_stock_codes"),
        F.count_distinct("customer_id").alias("identified_customers"),
        F.count_distinct(fold("country")).alias("distinct_countries"),
        F.sum("line_value").cast("decimal(38,4)").alias("clean_source_value"),
    )


def _merchandise_primary(clean: DataFrame) -> DataFrame:
    return primary(clean).filter(F.col("transaction_category") == MERCHANDISE)


def inconsistent_descriptions(clean: DataFrame) -> DataFrame:
    """Merchandise codes whose description varies (ignoring case and accents) or is sometimes missing."""
    return (_merchandise_primary(clean)
            .groupBy("stock_code")
            .agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count_distinct(fold("description")).alias("distinct_descriptions"),
                 F.count_if(F.col("description").isNull()).alias("missing_descriptions"))
            .filter((F.col("distinct_descriptions") > 1) | (F.col("missing_descriptions") > 0))
            .orderBy(F.col("distinct_descriptions").desc(), F.col("stock_code").asc()))


def watch_codes(code_watchlist: DataFrame) -> DataFrame:
    """Distinct watched stock codes, trimmed and upper-cased."""
    return code_watchlist.select(F.upper(F.trim("stock_code_raw")).alias("stock_code")).distinct()


def description_variants(clean: DataFrame, code_watchlist: DataFrame) -> DataFrame:
    """Every description variant of each watched code with its row count and first and last use."""
    codes = F.broadcast(watch_codes(code_watchlist))
    rows = primary(clean).join(codes, "stock_code", "left_semi")
    return (rows.groupBy("stock_code", fold("description").alias("_k"))
            .agg(F.min("description").alias("description"),
                 F.count(F.lit(1)).alias("total_rows"),
                 F.min("invoice_datetime").alias("first_used_at"),
                 F.max("invoice_datetime").alias("last_used_at"))
            .orderBy(F.col("stock_code").asc(), F.col("total_rows").desc(), F.col("_k").asc_nulls_first())
            .select("stock_code", "description", "total_rows", "first_used_at", "last_used_at"))


def canonical_descriptions(clean: DataFrame) -> DataFrame:
    """One description per merchandise code: most rows, then latest use, then alphabetical."""
    candidates = (_merchandise_primary(clean)
                  .filter(F.col("transaction_status").isin(STANDARD, CANCELLATION))
                  .filter(F.col("description").isNotNull()))
    # Counted by spelling first: lines needn't be sorted to find the least text among them.
    spellings = candidates.groupBy("stock_code", "description").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("invoice_datetime").alias("_last"))
    variants = (spellings.groupBy("stock_code", fold("description").alias("_k"))
                .agg(F.min("description").alias("canonical_description"),
                     F.sum("_rows").alias("description_rows"),
                     F.max("_last").alias("last_used_at")))
    # A code has one row per description variant here, so this window stays small per code.
    pick = Window.partitionBy("stock_code").orderBy(
        F.col("description_rows").desc(), F.col("last_used_at").desc_nulls_last(), F.col("_k").asc())
    return (variants.withColumn("_r", F.row_number().over(pick)).filter(F.col("_r") == 1)
            .select("stock_code", "canonical_description", "description_rows", "last_used_at"))


def item_coverage(clean: DataFrame) -> DataFrame:
    """Every stock code of primary rows with its final description, category and merchandise flag."""
    # Lines of a code agree in their category, unless the rules changed between loads: then most lines decide.
    counted = (primary(clean).filter(F.col("stock_code").isNotNull())
               .groupBy("stock_code", "transaction_category").agg(F.count(F.lit(1)).alias("_rows")))
    codes = counted.groupBy("stock_code").agg(
        F.max(F.struct("_rows", "transaction_category"))["transaction_category"].alias("transaction_category"))
    canon = canonical_descriptions(clean).select("stock_code", "canonical_description")
    is_merch = F.col("transaction_category") == MERCHANDISE
    return (codes.join(canon, "stock_code", "left")
            .select("stock_code",
                    F.when(is_merch, F.coalesce(F.col("canonical_description"),
                                                F.concat(F.lit("Unknown Product ["), F.col("stock_code"), F.lit("]"))))
                    .otherwise(F.col("transaction_category")).alias("item_description"),
                    "transaction_category",
                    is_merch.cast("int").alias("is_merchandise")))


def invalid_staging_rows(staging: DataFrame) -> DataFrame:
    """Staging rows failing a key-field, number or date check, with the failing checks named."""
    q = F.trim("quantity_raw")
    p = F.trim("unit_price_raw")
    checks = [
        ("blank_invoice", is_blank("invoice_no_raw")),
        ("blank_code", is_blank("stock_code_raw")),
        ("blank_country", is_blank("country_raw")),
        ("bad_quantity", F.coalesce(~q.rlike(QUANTITY_PATTERN), F.lit(True))),
        ("bad_price", F.coalesce(~p.rlike(PRICE_PATTERN), F.lit(True))),
        ("bad_date", ~valid_datetime_text("invoice_date_raw")),
    ]
    reasons = F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in checks])
    any_fail = None
    for _, cond in checks:
        any_fail = cond if any_fail is None else (any_fail | cond)
    return (staging.filter(any_fail)
            .select("raw_row_id", "source_file", "source_line", reasons.alias("reasons")))


def zero_price_rows_by_treatment(clean: DataFrame) -> DataFrame:
    """Primary zero-price rows split by status and quantity movement."""
    return (primary(clean).filter(F.col("unit_price") == 0)
            .groupBy("transaction_status", "quantity_movement")
            .agg(F.count(F.lit(1)).alias("total_rows"),
                 F.sum("quantity").alias("total_quantity"),
                 F.count_distinct("invoice_no").alias("distinct_invoices"),
                 F.count_if(F.col("has_customer") == 1).alias("identified_rows")))
