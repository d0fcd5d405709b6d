"""Customer recency, frequency and monetary (RFM) metrics, segmentation and scoring."""

import datetime
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.times import date_literal, sale_date
from tillbook.operators.ranking import top_n, with_prefix_sums
from tillbook.operators.revenue import get_latest_invoice_time
from tillbook.schema import MONEY
from tillbook.scratch import materialize, stage

AT_RISK = "At Risk"
RFM_COLUMNS = ("customer_id", "recency", "frequency", "monetary")

FrequencyUnit = Literal["lines", "invoices"]


@dataclass(frozen=True)
class SegmentRules:
    """Thresholds for the four segments, in days and purchases. All thresholds are exclusive."""

    champion_recency: int = 30
    champion_frequency: int = 10
    loyal_recency: int = 60
    loyal_frequency: int = 5
    at_risk_recency: int = 180

    def segment(self, recency: Column, frequency: Column) -> Column:
        """Return the first matching segment. Monetary value is not considered."""
        is_champion = (recency < self.champion_recency) & (
            frequency > self.champion_frequency
        )
        is_loyal = (recency < self.loyal_recency) & (frequency > self.loyal_frequency)
        return (
            F.when(is_champion, "Champions")
            .when(is_loyal, "Loyal Customers")
            .when(recency > self.at_risk_recency, AT_RISK)
            .otherwise("Potential Loyalists")
        )

    @property
    def days_to_lapse(self) -> int:
        """The number of days without a purchase after which any customer is at risk."""
        return max(self.champion_recency, self.loyal_recency, self.at_risk_recency + 1)


def customer_frequency(sales: DataFrame) -> DataFrame:
    """Count each customer's lines (``purchase_count``) and invoices (``invoice_count``)."""
    return sales.groupBy("customer_id").agg(
        F.count("*").alias("purchase_count"),
        F.count_distinct("invoice_no").alias("invoice_count"),
    )


def top_customers(frequencies: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by ``purchase_count``."""
    counts = frequencies.select("customer_id", "purchase_count")
    return top_n(counts, [F.desc("purchase_count"), "customer_id"], n)


def customer_totals(sales: DataFrame, unit: FrequencyUnit = "lines") -> DataFrame:
    """Compute each customer's last purchase, frequency and spend. Returns count as purchases."""
    frequency = {"lines": F.count("*"), "invoices": F.count_distinct("invoice_no")}[
        unit
    ]
    return sales.groupBy("customer_id").agg(
        F.max("invoice_ts").alias("last_purchase"),
        frequency.alias("frequency"),
        F.sum("total_amount").alias("monetary"),
    )


def with_recency(totals: DataFrame, as_of: datetime.date | None = None) -> DataFrame:
    """Add ``recency``: calendar days from the last purchase to ``as_of`` or the latest sale."""
    end_date = (
        date_literal(as_of) if as_of else totals.agg(F.max("last_purchase")).scalar()
    )
    return totals.withColumn(
        "recency", F.datediff(end_date, "last_purchase").cast("bigint")
    )


def compute_rfm_metrics(
    sales: DataFrame, as_of: datetime.date | None = None, unit: FrequencyUnit = "lines"
) -> DataFrame:
    """Compute each customer's RFM at the end of day ``as_of``, defaulting to the latest sale."""
    if as_of:
        totals = customer_totals(sales.filter(sale_date() <= date_literal(as_of)), unit)
    else:
        totals = materialize(customer_totals(sales, unit))
    return with_recency(totals, as_of).select(*RFM_COLUMNS)


def assign_rfm_segments(
    rfm: DataFrame, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Add each customer's ``segment``."""
    return rfm.withColumn(
        "segment", rules.segment(F.col("recency"), F.col("frequency"))
    )


def count_customers_by_segment(segments: DataFrame) -> DataFrame:
    """Count customers per segment. Empty segments are omitted."""
    return segments.groupBy("segment").agg(F.count("*").alias("customer_count"))


def rfm_listing(rfm: DataFrame, n: int = 100) -> DataFrame:
    """Return the RFM metrics of the top ``n`` customers by spend."""
    return top_n(rfm.select(*RFM_COLUMNS), [F.desc("monetary"), "customer_id"], n)


def compute_rfm_at_last_year_end(
    sales: DataFrame, unit: FrequencyUnit = "invoices"
) -> DataFrame:
    """Compute RFM with ``as_of`` set to 31 December of the year before the latest sale."""
    sales = stage(
        sales.select("customer_id", "invoice_no", "invoice_ts", "total_amount")
    )
    year = get_latest_invoice_time(sales).select(F.year("as_of")).first()[0]
    if year is None or year == datetime.MINYEAR:
        sales, as_of = sales.limit(0), datetime.date.min
    else:
        as_of = datetime.date(year - 1, 12, 31)
    rfm = compute_rfm_metrics(sales, as_of, unit)
    return rfm.select(
        "customer_id", date_literal(as_of).alias("as_of"), *RFM_COLUMNS[1:]
    )


def with_rfm_scores(rfm: DataFrame, levels: int = 5) -> DataFrame:
    """Add ``r_score``, ``f_score`` and ``m_score``, from 1 to ``levels``.

    Scores are based on the exact fraction of customers who rank strictly lower, so ties get the
    same score. Only distinct values are ranked; customers are then compared against the small
    set of resulting score thresholds.
    """
    metrics = {
        "r_score": (-F.col("recency")).cast(MONEY),
        "f_score": F.col("frequency").cast(MONEY),
        "m_score": F.col("monetary").cast(MONEY),
    }
    histogram = (
        rfm.select(*(metric.alias(name) for name, metric in metrics.items()))
        .unpivot([], list(metrics), "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    ranked = with_prefix_sums(
        histogram, ["merit"], by=["measure"], worse=F.col("count")
    )
    customer_count = rfm.agg(F.count("*")).scalar()
    cutoffs = (
        ranked.withColumn(
            "score", 1 + F.floor(levels * F.col("worse") / customer_count)
        )
        .groupBy("measure", "score")
        .agg(F.min("merit").alias("merit"))
        .orderBy(F.desc("score"))
        .limit(len(metrics) * levels)
        .collect()
    )

    def build_score(name: str) -> Column:
        cases = (
            F.when(metrics[name] >= c.merit, c.score)
            for c in cutoffs
            if c.measure == name
        )
        return F.coalesce(*cases, F.lit(1)).cast("bigint")

    return rfm.withColumns({name: build_score(name) for name in metrics})
