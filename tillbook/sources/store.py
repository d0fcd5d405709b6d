"""Storage layout and table names shared by the jobs."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillbook.schema import CLEAN_SCHEMA, LOADED_SCHEMA
from tillbook.sources.summaries import SummaryStore
from tillbook.sources.tables import Partitioning, Table

BY_INVOICE_YEAR = Partitioning(
    "invoice_year", lambda: F.year("invoice_ts"), time="invoice_ts"
)


def partition_by_month(ts_col: str) -> Partitioning:
    """Return a partitioning by the calendar month (``yyyyMM``) of a timestamp column."""
    return Partitioning(
        "month", lambda: F.year(ts_col) * 100 + F.month(ts_col), time=ts_col
    )


class Store:
    """Sales lines, revisions, quarantine tables, summaries and checkpoints under one ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.raw = self.table("raw", schema=LOADED_SCHEMA)
        self.clean = self.table(
            "clean", schema=CLEAN_SCHEMA, partitioning=BY_INVOICE_YEAR
        )
        self.summaries = SummaryStore(spark, f"{root}/summaries")

    @property
    def revisions(self) -> Table:
        """The revisions merged since the clean table's last overwrite; older ones are obsolete."""
        return self.table(f"revisions/since-{self.clean.snapshot().replaced_in}")

    def table(self, name: str, **table_kwargs) -> Table:
        """Return the named table, forwarding ``table_kwargs`` to ``Table``."""
        return Table(self.spark, f"{self.root}/{name}", **table_kwargs)

    def quarantine(self, name: str, **table_kwargs) -> Table:
        """Return the named quarantine table for rejected input."""
        return self.table(f"quarantine/{name}", **table_kwargs)

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return f"{self.root}/checkpoints/{job_name}"
