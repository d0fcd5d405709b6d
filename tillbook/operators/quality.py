"""Data quality reports on rejected records and on anomalies in the cleaned data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import priced, sum_or_zero
from tillbook.functions.parsing import parse_sale_time
from tillbook.functions.times import month_number
from tillbook.operators.cleaning import (
    repartition_by_invoice,
    conform_to_schema,
    is_complete,
    get_valid_lines,
)
from tillbook.operators.frames import (
    compute_task_count,
    union_all,
    with_columns_no_pushdown,
)
from tillbook.operators.joins import BloomFilter, lookup, anti_join_large_table
from tillbook.schema import LINE_FIELDS, PROVENANCE_FIELDS, REQUIRED_FIELDS
from tillbook.scratch import measured, stage


def _get_dedup_columns(lines: DataFrame) -> list[str]:
    return [name for name in lines.columns if name not in PROVENANCE_FIELDS]


def _has_valid_date() -> Column:
    return parse_sale_time(F.col("invoice_date")).isNotNull()


def _find_rejection_candidates(raw: DataFrame) -> DataFrame:
    """Find all invalid or duplicated records (plus rare false positives), shuffling only hashes."""
    typed = conform_to_schema(raw.withColumn("_stored", F.struct(*raw.columns)))
    hashed = typed.withColumn("_line", F.xxhash64(*_get_dedup_columns(raw)))
    hashes = hashed.select("_line").repartition(
        compute_task_count(raw.sparkSession, raw.count()), "_line"
    )
    duplicate_hashes = hashes.groupBy("_line").count().filter(F.col("count") > 1)
    duplicate_hashes, metrics = measured(duplicate_hashes, rows=F.count("*"))
    bloom_filter = BloomFilter(duplicate_hashes, ["_line"], metrics["rows"])
    return stage(
        bloom_filter.pick_from(
            hashed, or_if=~is_complete() | ~_has_valid_date()
        ).select("_stored.*")
    )


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Return each record that cleaning rejects, in its raw form, with the first matching reason.

    ``raw`` must have a unique ``record_id``. ``reason`` is duplicate, incomplete or undated;
    ``duplicate_of`` is the lowest ID among the duplicates, and ``missing_fields`` lists the
    required fields that are null.
    """
    dedup_cols = _get_dedup_columns(raw)
    typed = conform_to_schema(
        _find_rejection_candidates(raw).withColumn("_stored", F.struct(*raw.columns))
    )
    duplicate_groups = (
        typed.groupBy(*dedup_cols)
        .agg(F.min("record_id").alias("_first_id"), F.count("*").alias("_copies"))
        .filter(F.col("_copies") > 1)
    )
    is_duplicate = F.col("record_id") > F.col("_first_id")
    reason = (
        F.when(is_duplicate, "duplicate")
        .when(~is_complete(), "incomplete")
        .when(~_has_valid_date(), "undated")
    )
    missing_fields = (
        F.when(F.col(name).isNull(), name) for name in sorted(REQUIRED_FIELDS)
    )
    return (
        lookup(typed, duplicate_groups, dedup_cols, "left")
        .select(
            "_stored.*",
            reason.alias("reason"),
            F.when(is_duplicate, F.col("_first_id")).alias("duplicate_of"),
            F.concat_ws(",", *missing_fields).alias("missing_fields"),
        )
        .filter(F.col("reason").isNotNull())
    )


def compute_cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Compute the row count and revenue left after each cleaning rule, shuffling ``raw`` once."""
    deduplicated = (
        conform_to_schema(repartition_by_invoice(raw))
        .groupBy(*_get_dedup_columns(raw))
        .agg(F.count("*").alias("copies"))
    )
    flagged = with_columns_no_pushdown(
        deduplicated, complete=is_complete(), dated=_has_valid_date(), amount=priced()
    )
    weights_by_stage = {
        "raw": F.col("copies"),
        "distinct": F.lit(1),
        "complete": F.when(F.col("complete"), 1),
        "dated": F.when(F.col("complete") & F.col("dated"), 1),
    }
    stages = list(weights_by_stage)
    weights = weights_by_stage.values()
    totals = flagged.agg(
        F.array(*(sum_or_zero(weight) for weight in weights)).alias("rows"),
        F.array(*(sum_or_zero(weight * F.col("amount")) for weight in weights)).alias(
            "sums"
        ),
    )
    index = F.col("index")
    row_count = F.col("rows")[index]
    return totals.select(
        "*", F.posexplode(F.lit(stages)).alias("index", "stage")
    ).select(
        (index + 1).alias("stage_no"),
        "stage",
        row_count.alias("row_count"),
        (F.col("rows")[F.greatest(index - 1, F.lit(0))] - row_count).alias(
            "dropped_count"
        ),
        F.col("sums")[index].alias("revenue"),
    )


def invoice_conflicts(sales: DataFrame) -> DataFrame:
    """Find invoices whose lines span multiple customers, countries or months."""
    variants = sales.groupBy(
        "invoice_no", "customer_id", "country", month_number().alias("month_no")
    ).agg(
        F.count("*").alias("lines"),
        F.sum("total_amount").alias("amount"),
        F.min("invoice_ts").alias("earliest"),
        F.max("invoice_ts").alias("latest"),
    )
    return (
        variants.groupBy("invoice_no")
        .agg(
            F.count_distinct("customer_id").alias("customer_count"),
            F.count_distinct("country").alias("country_count"),
            F.count_distinct("month_no").alias("month_count"),
            F.sum("lines").alias("line_count"),
            F.sum("amount").alias("invoice_total"),
            F.min("earliest").alias("first_ts"),
            F.max("latest").alias("last_ts"),
        )
        .filter(F.greatest("customer_count", "country_count", "month_count") > 1)
    )


def near_duplicate_lines(sales: DataFrame) -> DataFrame:
    """Find double-counted sales lines that differ only in case or leading and trailing spaces.

    Cleaning deduplicates on raw text, so it keeps them all. Returns one row per group, with trimmed
    lowercase text, the number of ``copies``, and the ``excess_revenue`` of all but one copy.
    """
    text_cols = ("invoice_no", "stock_code", "description", "country")
    return (
        sales.withColumns({name: F.lower(F.trim(name)) for name in text_cols})
        .groupBy(*LINE_FIELDS)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .withColumn("excess_revenue", priced() * (F.col("copies") - 1))
    )


def delivery_audit(landing: DataFrame, history: DataFrame) -> DataFrame:
    """Report rejected, new and duplicate row counts, new revenue and maximum delay per delivery.

    A line is new in the first delivery that contains it, unless it is already in ``history``, which
    may hold either cleaned lines or valid lines with duplicates.
    """
    valid_lines = get_valid_lines(landing)
    delay_seconds = (F.col("arrived_at") - F.col("invoice_ts")).cast("decimal(24,6)")
    first_seen = valid_lines.groupBy(*LINE_FIELDS).agg(
        F.min("delivery_id").alias("delivery_id")
    )
    new_lines = anti_join_large_table(first_seen, history, LINE_FIELDS)
    audit_rows = union_all(
        [
            landing.select("delivery_id", F.lit(True).alias("delivered")),
            valid_lines.select(
                "delivery_id", F.floor(delay_seconds / 60).cast("bigint").alias("delay")
            ),
            new_lines.select("delivery_id", priced().alias("new")),
        ]
    )
    return audit_rows.groupBy("delivery_id").agg(
        F.count("delivered").alias("row_count"),
        (F.count("delivered") - F.count("delay")).alias("rejected_count"),
        F.count("new").alias("new_count"),
        (F.count("delay") - F.count("new")).alias("repeat_count"),
        sum_or_zero("new").alias("new_revenue"),
        F.max("delay").alias("max_delay_minutes"),
    )
