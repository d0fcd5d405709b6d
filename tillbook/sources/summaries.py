"""Summary storage. Each summary is a set of eleven small tables published atomically."""

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.schema import CLEAN_SCHEMA, MONEY, UNITS
from tillbook.sources.files import Folder
from tillbook.sources.tables import CommitLog, create_empty_dataframe

_MONEY_DDL = MONEY.simpleString()
_PRODUCTS_SCHEMA = f"description string, total_revenue {_MONEY_DDL}, total_quantity {UNITS.simpleString()}"

# The schema of each section, excluding the leading ``position`` column that records row order.
SECTION_SCHEMAS = {
    "overall_summary": f"total_revenue {_MONEY_DDL}",
    "top_products": _PRODUCTS_SCHEMA,
    "all_products": _PRODUCTS_SCHEMA,
    "monthly_trend": f"year bigint, month bigint, monthly_revenue {_MONEY_DDL}",
    "customer_frequency": "customer_id bigint, purchase_count bigint",
    "rfm_analysis": f"customer_id bigint, recency bigint, frequency bigint, monetary {_MONEY_DDL}",
    "customer_segments": "segment string, customer_count bigint",
    "geo_distribution": f"country string, revenue {_MONEY_DDL}",
    "market_basket": (
        "antecedent array<string>, consequent array<string>, "
        "confidence double, lift double, support double"
    ),
    "forecast": "time_index double, forecast_revenue double",
    "anomalies": ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in CLEAN_SCHEMA
    ),
}

# Published alongside the sections, for front page values that cannot be derived from them.
_SUPPLEMENTAL_SCHEMAS = {
    "transactions": "transaction_count bigint",
    "rule_labels": "if_items string, then_item string, confidence_pct bigint",
}
_PUBLISHED_SCHEMAS = SECTION_SCHEMAS | _SUPPLEMENTAL_SCHEMAS

SectionBuilder = Callable[[], dict[str, DataFrame]]


def get_section_schema(name: str) -> StructType:
    """Return the declared schema of a section."""
    if name not in _PUBLISHED_SCHEMAS:
        raise ValueError(
            f"unknown section {name!r}; the sections are {', '.join(SECTION_SCHEMAS)}"
        )
    return StructType.fromDDL(f"position bigint, {_PUBLISHED_SCHEMAS[name]}")


@dataclass(frozen=True)
class Summary:
    """A snapshot of the sections published by one run, unaffected by later runs."""

    spark: SparkSession
    folder: str | None = None
    source_version: int = 0

    def section(self, name: str) -> DataFrame:
        """Read a section. If it is missing, return no rows, or 0 for ``overall_summary``."""
        schema = get_section_schema(name)
        if self.folder and Folder(self.spark, self.folder).holds(name):
            return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")
        if name == "overall_summary":
            zero = F.lit(0).cast(MONEY).alias("total_revenue")
            return (
                self.spark.range(1, 2, numPartitions=1)
                .toDF("position")
                .select("*", zero)
            )
        return create_empty_dataframe(self.spark, schema)


class SummaryStore:
    """Versioned summaries. Each run writes to its own folder, then commits it atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._log = CommitLog(spark, path)

    @property
    def version(self) -> int:
        """The latest published version, or 0 if nothing has been published."""
        return self._log.latest_version()

    def open(self, version: int | None = None) -> Summary:
        """Return the published summary at ``version``, defaulting to the latest."""
        version = self.version if version is None else version
        if not version:
            return Summary(self.spark)
        commit = self._log.read(version)
        return Summary(
            self.spark, f"{self.path}/{commit['run']}", commit["source_version"]
        )

    def publish(
        self, builders: Sequence[SectionBuilder], source_version: int = 0
    ) -> None:
        """Run the builders concurrently, write their sections, and commit if none are missing."""
        version = self.version + 1
        run_folder = f"run={uuid.uuid4().hex}"

        def build_and_write(builder: SectionBuilder) -> list[str]:
            sections = builder()
            for name, df in sections.items():
                self.write_section(f"{self.path}/{run_folder}", name, df)
            return list(sections)

        with ThreadPoolExecutor(len(builders)) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.spark)(build_and_write), builder
                )
                for builder in builders
            ]
        missing = set(_PUBLISHED_SCHEMAS).difference(
            *(future.result() for future in futures)
        )
        if missing:
            raise ValueError(
                f"the summary lacks the sections {', '.join(sorted(missing))}"
            )
        self._log.add(version, {"run": run_folder, "source_version": source_version})

    def write_section(self, folder: str, name: str, df: DataFrame) -> None:
        """Cast a section to its declared schema and write it to an uncommitted run's folder."""
        columns = (
            F.col(field.name).cast(field.dataType) for field in get_section_schema(name)
        )
        df.select(*columns).write.parquet(f"{folder}/{name}")
