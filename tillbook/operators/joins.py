"""Null-safe equi-joins with size-checked broadcasts and salting for skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from tillbook.operators.frames import compute_task_count
from tillbook.scratch import materialize, measured, stage, stage_lines
from tillbook.session import SMALL_SPLIT_SETTINGS, get_setting, with_defaults

_BYTES_PER_VALUE = 16

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_SALTED_KEYS = 1000

# This many keys per 64-bit word gives ``BloomFilter`` a false positive rate of about 0.5%.
_KEYS_PER_WORD = 4

# Hash bits beyond those needed to index the rows, so that about 1 row in 256 has a collision.
_SPARE_HASH_BITS = 8


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named ``keys`` with null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def estimate_size_bytes(df: DataFrame) -> Column:
    """Build an aggregate expression that estimates the in-memory size of ``df`` in bytes."""
    row_bytes = F.lit(_BYTES_PER_VALUE * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, ArrayType, StructType)):
            row_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
        if isinstance(field.dataType, ArrayType):
            row_bytes += _BYTES_PER_VALUE * F.coalesce(
                F.array_size(field.name), F.lit(0)
            )
    return F.coalesce(F.sum(row_bytes), F.lit(0))


class Lookup:
    """A lookup table with few rows per key, materialized and sized once for joins to large tables.

    It is broadcast if its measured size allows. Otherwise both sides are shuffled, and each hot
    key on the large side, such as a best seller or a marketplace account, is salted in
    proportion to its row count. Detecting hot keys takes an extra pass over the large side, so
    persist that side if it is expensive to compute.

    Extra aggregates of the table can be passed by keyword; their values are stored in ``metrics``.
    """

    def __init__(self, table: DataFrame, **metrics: Column):
        self.table, self.metrics = measured(
            table, bytes=estimate_size_bytes(table), **metrics
        )
        self.is_small = self.metrics["bytes"] <= get_setting(
            table.sparkSession, "broadcastBytes"
        )

    def hinted(self) -> DataFrame:
        """Return the table, with a broadcast hint if it is small, for joins without key skew."""
        return F.broadcast(self.table) if self.is_small else self.table

    def join_to(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        columns: Sequence[Column | str] = ("*",),
    ) -> DataFrame:
        """Join ``columns`` of the table to ``rows``: inner, left, left_semi or left_anti."""
        table = self.table.select(*columns)
        if self.is_small:
            return join_on(rows, F.broadcast(table), keys, how)
        return salted_join(rows, table, keys, how)


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``table`` to ``rows`` through a single-use ``Lookup``."""
    return Lookup(table).join_to(rows, keys, how)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_counts: DataFrame | None = None,
) -> DataFrame:
    """Run a sort-merge join, salting the hot keys in ``rows`` to spread them over several tasks.

    Pass ``row_counts`` (the keys and their ``occurrences``) to skip the hot key detection pass.
    """
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    rows_per_task = get_setting(rows.sparkSession, "hotKeyRows")

    def find_hot_keys(counts: DataFrame) -> DataFrame:
        task_count = F.ceil(F.col("occurrences") / rows_per_task).alias("_salts")
        skewed = counts.select("_key_hash", task_count).filter(F.col("_salts") > 1)
        return skewed.orderBy(F.desc("_salts"), "_key_hash").limit(_SALTED_KEYS)

    if row_counts is None:
        key_counts = rows.groupBy(key_hash).agg(F.count("*").alias("occurrences"))
        hot_keys = materialize(find_hot_keys(key_counts))
    else:
        hot_keys = find_hot_keys(row_counts.select(key_hash, "occurrences"))
    salt_count = F.coalesce(F.col("_salts"), F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.select("*", key_hash).join(
            F.broadcast(hot_keys), "_key_hash", "left"
        )
        return joined.select(*df.columns, salt.alias("_salt"))

    # Derive the salt from the row's values, so a retried task sends it to the same partition.
    salted_rows = with_salt(rows, F.pmod(F.xxhash64(*rows.columns), salt_count))
    replicated_table = with_salt(table, F.explode(F.sequence(F.lit(0), salt_count - 1)))
    return join_on(
        salted_rows, replicated_table.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


class BloomFilter:
    """A Bloom filter over the ``keys`` of ``rows``, sized for about ``count`` entries.

    It is stored as a table of 64-bit words, and each key sets four bits in one word. It is always
    small enough to broadcast: too many keys cause more false positives, but never false negatives.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], count: int):
        max_words = get_setting(rows.sparkSession, "broadcastBytes") // (
            2 * _BYTES_PER_VALUE
        )
        self._keys = keys
        self._words = max(min(count // _KEYS_PER_WORD, max_words), 0) + 1
        self._table = (
            self._probes(rows).groupBy("_word").agg(F.bit_or("_bits").alias("_set"))
        )

    def _probes(self, rows: DataFrame) -> DataFrame:
        mask = " | ".join(
            f"shiftleft(1L, int((_hash >> {shift}) & 63))" for shift in (0, 6, 12, 18)
        )
        word_index = F.pmod(F.shiftright("_hash", 24), F.lit(self._words))
        hashed = rows.withColumn("_hash", F.xxhash64(*self._keys))
        return hashed.withColumns({"_word": word_index, "_bits": F.expr(mask)}).drop(
            "_hash"
        )

    def _where(
        self, rows: DataFrame, predicate: Callable[[Column], Column]
    ) -> DataFrame:
        probed = self._probes(rows).join(F.broadcast(self._table), "_word", "left")
        might_contain = F.col("_set").bitwiseAND(F.col("_bits")) == F.col("_bits")
        return probed.filter(predicate(might_contain)).drop("_word", "_bits", "_set")

    def pick_from(self, rows: DataFrame, or_if: Column | bool = False) -> DataFrame:
        """Return the ``rows`` that match the filter or satisfy ``or_if``, without shuffling them."""
        return self._where(rows, lambda might_contain: might_contain | or_if)

    def drop_from(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose keys are definitely not in the filter."""
        return self._where(rows, lambda might_contain: ~might_contain.eqNullSafe(True))


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str], count: int
) -> tuple[DataFrame, DataFrame, int]:
    """Split ``count`` rows by ``keys`` into (unique rows, duplicate candidates, candidate count).

    Only key hashes are shuffled. All rows that share ``keys`` are candidates, and must still be
    compared by value. If the input is small or most keys repeat, every row is a candidate.
    ``rows`` is read three times.
    """
    spark = rows.sparkSession
    if count <= get_setting(spark, "taskRows"):
        return rows.limit(0), rows, count
    unused_bits = max(64 - count.bit_length() - _SPARE_HASH_BITS, 0)
    hashed = rows.withColumn(
        "_key_hash", F.shiftrightunsigned(F.xxhash64(*keys), unused_bits)
    )
    dup_hashes = hashed.groupBy("_key_hash").count().filter(F.col("count") > 1)
    shuffle_settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": compute_task_count(
            spark, count
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 2**20,
    }
    with with_defaults(spark, SMALL_SPLIT_SETTINGS | shuffle_settings):
        dup_hashes, metrics = measured(
            dup_hashes, stage, keys=F.count("*"), rows=F.sum("count")
        )
    if 2 * (metrics["rows"] or 0) > count:
        return rows.limit(0), rows, count
    bloom_filter = BloomFilter(dup_hashes, ["_key_hash"], metrics["keys"])
    candidates = bloom_filter.pick_from(hashed).drop("_key_hash")
    candidates, metrics = measured(candidates, stage_lines, rows=F.count("*"))
    return bloom_filter.drop_from(hashed).drop("_key_hash"), candidates, metrics["rows"]


def anti_join_large_table(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` with no match on ``keys`` in ``existing``, a much larger table.

    ``existing`` is scanned through a Bloom filter, so only candidate matches are shuffled. The
    join compares actual key values, so the result is exact.
    """
    rows, metrics = measured(rows, rows=F.count("*"))
    candidates = BloomFilter(rows, keys, metrics["rows"]).pick_from(
        existing.select(*keys)
    )
    return join_on(rows, candidates.distinct(), keys, "left_anti")


class KeySet(Lookup):
    """The distinct non-null values of one column, used to semi-join a much larger table."""

    def __init__(self, rows: DataFrame, key: str):
        values = rows.select(key).dropna().distinct()
        super().__init__(values, low=F.min(key), high=F.max(key), count=F.count("*"))
        self._key = key

    def pick_from(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose key is in the set. A min/max filter enables data skipping."""
        rows = rows.filter(
            F.col(self._key).between(self.metrics["low"], self.metrics["high"])
        )
        if not self.is_small:
            rows = stage(
                BloomFilter(self.table, [self._key], self.metrics["count"]).pick_from(
                    rows
                )
            )
        return self.join_to(rows, [self._key], "left_semi")
