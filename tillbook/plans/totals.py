"""Materialized aggregates that are updated incrementally from newly appended lines.

A totals table records its source version in the same commit as its metrics. Updates are
therefore safe to retry after any failure and never double-count a line.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators import revenue
from tillbook.operators.baskets import product_lines
from tillbook.operators.customers import customer_totals
from tillbook.operators.joins import join_on
from tillbook.operators.products import product_sales
from tillbook.scratch import measured
from tillbook.sources.store import Store, partition_by_month
from tillbook.sources.tables import Partitioning, Snapshot, Table

# Compact to one row per key once this many batches of partial totals have accumulated.
MOST_PARTS = 48


@dataclass(frozen=True)
class Aggregate:
    """Metrics grouped by ``keys`` that can be computed for any set of lines and then merged.

    Each metric is merged by summing, unless ``combine`` specifies another function for it.
    Aggregates with time-based keys have a ``partitioning``, so a batch affects few partitions.
    """

    name: str
    keys: Sequence[str]
    summarize: Callable[[DataFrame], DataFrame]
    partitioning: Partitioning | None = None
    combine: dict[str, Callable[[str], Column]] = field(default_factory=dict)

    def added_up(self, partial_totals: DataFrame) -> DataFrame:
        """Merge partial totals into one row per key."""
        metric_cols = (name for name in partial_totals.columns if name not in self.keys)
        return partial_totals.groupBy(*self.keys).agg(
            *(self.combine.get(name, F.sum)(name).alias(name) for name in metric_cols)
        )


_BY_YEAR = Partitioning("invoice_year", lambda: F.col("year"))

MONTHS = Aggregate("months", ["year", "month"], revenue.monthly_revenue, _BY_YEAR)
PRODUCTS = Aggregate("products", ["description"], product_sales)
PRODUCT_LINES = Aggregate("product_lines", ["description"], product_lines)
COUNTRIES = Aggregate("countries", ["country"], revenue.country_revenue)
CUSTOMERS = Aggregate(
    "customers", ["customer_id"], customer_totals, combine={"last_purchase": F.max}
)
BREAKDOWNS = Aggregate(
    "breakdowns", ["breakdown", "group_key"], revenue.revenue_breakdowns
)
HOURS = Aggregate(
    "hours",
    ["hour_start", "country"],
    revenue.hourly_revenue,
    partition_by_month("hour_start"),
)


def append_partial_totals(
    table: Table,
    partial_totals: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    base_snapshot: Snapshot,
    source_version: int,
) -> None:
    """Append partial totals to a table, compacting it once merging on read becomes too costly."""
    table.append(partial_totals, base_snapshot.version, source_version)
    if len(base_snapshot.folders) >= MOST_PARTS:
        table.replace(merge_fn(table.read()), source_version=source_version)


class RunningTotals:
    """A table in ``store`` that materializes ``aggregate`` over the clean table or ``lines``."""

    def __init__(self, store: Store, aggregate: Aggregate, lines: Table | None = None):
        self.aggregate = aggregate
        self.lines = lines or store.clean
        self.table = store.table(
            f"totals/{aggregate.name}", partitioning=aggregate.partitioning
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the totals at ``version`` (latest by default); empty before the first write."""
        snapshot = self.table.snapshot(version)
        if not snapshot.version:
            return self.aggregate.summarize(self.lines.read(version=0))
        totals = self.table.read(version=snapshot.version)
        return self.aggregate.added_up(totals) if snapshot.added else totals

    def catch_up(self) -> None:
        """Update the totals incrementally, at a cost proportional to the number of new lines.

        New totals are upserted into their partitions or, for an unpartitioned table, appended and
        merged on read. Nothing is written if there are no new lines. If lines were replaced or
        revised rather than appended, the totals are fully recomputed.
        """
        snapshot = self.table.snapshot()
        source_version = self.lines.version
        if snapshot.version and snapshot.source_version == source_version:
            return
        aggregate = self.aggregate
        new_lines = self.lines.added_between(snapshot.source_version, source_version)
        if new_lines is None or not snapshot.version:
            totals = aggregate.summarize(self.lines.read(version=source_version))
            self.table.replace(totals, source_version=source_version)
        elif aggregate.partitioning:
            self._upsert(
                aggregate.summarize(new_lines), snapshot.version, source_version
            )
        else:
            append_partial_totals(
                self.table,
                aggregate.summarize(new_lines),
                aggregate.added_up,
                snapshot,
                source_version,
            )

    def _upsert(
        self, changes: DataFrame, base_version: int, source_version: int
    ) -> None:
        changes, stats = measured(changes, partitions=self.table.partitions_of_rows())
        partitions = stats["partitions"]
        merged = self.aggregate.added_up(
            self.table.read(partitions).unionByName(changes)
        )
        self.table.replace_partitions(merged, partitions, base_version, source_version)

    def changes_since(self, version: int) -> DataFrame:
        """Return every current row with its values as of ``version`` in the ``before`` struct.

        The ``status`` column marks each row as inserted, updated or unchanged since that version.
        """
        current, keys = self.read(), self.aggregate.keys
        row_struct = F.struct(*current.columns)
        before = F.col("before")
        previous = self.read(version).select(*keys, row_struct.alias("before"))
        status = F.when(before.isNull(), "inserted").when(
            before == row_struct, "unchanged"
        )
        joined = join_on(current, previous, keys, "left")
        return joined.withColumn("status", status.otherwise("updated"))


def find_restated_months(monthly_totals: RunningTotals, version: int) -> DataFrame:
    """Return the months that changed since ``version``, with their revenue before and after."""
    return (
        monthly_totals.changes_since(version)
        .filter(F.col("status") != "unchanged")
        .select(
            "year",
            "month",
            (F.col("line_count") - F.coalesce("before.line_count", F.lit(0))).alias(
                "added_lines"
            ),
            F.col("before.monthly_revenue").alias("revenue_before"),
            F.col("monthly_revenue").alias("revenue_after"),
        )
    )
