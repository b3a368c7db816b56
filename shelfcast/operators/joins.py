"""Join helpers for large tables and skewed keys.

Spark estimates a table's size from its compressed files and ignores how ``explode`` multiplies
rows, so it may try to auto-broadcast millions of series-days. Every join here therefore either
measures the broadcast side first or forces a shuffle join.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    map_entries,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from shelfcast.sources.schemas import create_small_df

MAX_BROADCAST_BYTES = 16 << 20

# Keys with fewer rows than this are not worth salting, regardless of their share of the data.
MIN_ROWS_PER_SALT = 1000

# A task can sort or hash this many narrow rows in a few hundred megabytes of memory.
ROWS_PER_TASK = 500_000


class DuplicateKeyError(ValueError):
    """Raised when a lookup table has multiple rows for the same key."""


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_row_count(
    rows: DataFrame, by: list[str], n_rows: int | None = None
) -> DataFrame:
    """Repartition by a high-cardinality key, scaling the partition count with the row count.

    Spark sizes partitions by compressed bytes, which can leave one task with tens of millions of
    rows to sort or hash. Omitting ``n_rows`` triggers a count, so pass a plain scan in that case.
    """
    n_partitions = math.ceil(
        (rows.count() if n_rows is None else n_rows) / ROWS_PER_TASK
    )
    return rows.repartition(
        max(n_partitions, rows.sparkSession.sparkContext.defaultParallelism), *by
    )


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def shuffle_join(
    left: DataFrame, right: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join, for two potentially large tables with few rows per key."""
    return left.join(right.hint("merge"), on, how)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: list[str],
    *,
    spread_by: Column | str,
    how: str = "left",
    check_keys_of: str | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join a lookup ``table`` to ``rows``, handling skewed join keys.

    The table is broadcast if its measured size is small enough; otherwise a shuffle join is used.
    In that case, hot keys (those with more rows than an average partition) are salted by
    ``spread_by`` in proportion to their row count, and only their lookup rows are replicated.
    Measuring the size scans ``table``, so pass a plain scan or a materialized result. Hot key
    detection scans ``rows`` two more times; if that is expensive, pass a DataFrame with a similar
    key distribution as ``keys_from`` to scan instead.

    Duplicate keys in ``table`` cause join fan-out. Pass the table's name as ``check_keys_of`` to
    raise ``DuplicateKeyError`` instead.
    """
    if check_keys_of is not None:
        require_unique_keys(table, on, check_keys_of)
    if estimate_size_in_bytes(table) <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(table), on, how)

    key_col, n_salts_col, salt_col = (
        unique_column_name(name, rows, table) for name in ("_key", "_salts", "_salt")
    )
    key_hash = xxhash64(
        *(col(name).try_cast(rows.schema[name].dataType) for name in on)
    )
    hot_keys = _find_hot_keys(
        (rows if keys_from is None else keys_from).select(key_hash.alias("key"))
    )
    if not hot_keys:
        return shuffle_join(rows, table, on, how)
    hot_keys_df = broadcast(
        create_small_df(
            rows.sparkSession, hot_keys, f"{key_col} long, {n_salts_col} long"
        )
    )
    n_salts = coalesce(n_salts_col, lit(1))

    def add_salt(df: DataFrame, value: Column) -> DataFrame:
        with_salt_counts = df.withColumn(key_col, key_hash).join(
            hot_keys_df, key_col, "left"
        )
        return with_salt_counts.withColumn(salt_col, value).drop(key_col, n_salts_col)

    salted_rows = add_salt(rows, pmod(xxhash64(spread_by), n_salts))
    replicated_table = add_salt(table, explode(sequence(lit(0), n_salts - 1)))
    return shuffle_join(salted_rows, replicated_table, [*on, salt_col], how).drop(
        salt_col
    )


def with_group_aggregates(
    rows: DataFrame,
    on: list[str],
    *,
    spread_by: Column | str,
    **aggregates: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group aggregates to every row, as a skew-safe alternative to a window aggregation.

    Each aggregate is a pair of ``F.sum``, ``F.min`` or ``F.max`` and its argument. Groups are
    salted by ``spread_by`` and pre-aggregated, so the final aggregation sees one row per salt.
    ``rows`` is scanned twice. Rows with a null key are dropped.
    """
    salt_col = unique_column_name("_salt", rows)
    n_salts = 4 * get_shuffle_partitions(rows.sparkSession)
    salted_rows = rows.withColumn(salt_col, pmod(xxhash64(spread_by), lit(n_salts)))
    partial_aggs = salted_rows.groupBy(*on, salt_col).agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items())
    )
    group_window = Window.partitionBy(*on)
    final_aggs = partial_aggs.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return shuffle_join(salted_rows, final_aggs, [*on, salt_col]).drop(salt_col)


def require_unique_keys(table: DataFrame, on: list[str], source_name: str) -> None:
    """Raise ``DuplicateKeyError`` naming the source and its smallest duplicate key, if any."""
    key_counts = table.groupBy(struct(*on).alias("key")).count()
    if duplicate := key_counts.filter(col("count") > 1).orderBy("key").first():
        raise DuplicateKeyError(
            f"{source_name} has {duplicate['count']} rows for the key {duplicate['key'].asDict()}"
        )


def estimate_size_in_bytes(table: DataFrame) -> int:
    """Estimate the in-memory size of ``table`` by scanning its rows."""
    return (
        table.agg(F.sum(_estimate_value_bytes(struct("*"), table.schema))).first()[0]
        or 0
    )


def _find_hot_keys(keys: DataFrame) -> list[tuple[int, int]]:
    """Return ``(key, salt count)`` for keys with more rows than an average shuffle partition.

    The size of the result is bounded by the number of shuffle partitions.
    """
    rows_per_salt = max(
        keys.count() / get_shuffle_partitions(keys.sparkSession), MIN_ROWS_PER_SALT
    )
    hot_keys = keys.groupBy("key").count().filter(col("count") > rows_per_salt)
    return [
        tuple(row)
        for row in hot_keys.select("key", ceil(col("count") / rows_per_salt)).collect()
    ]


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    slot_bytes = lit(8).cast("long")
    match kind:
        case StringType() | BinaryType():
            size = slot_bytes + octet_length(value)
        case StructType():
            size = sum(
                (
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in kind
                ),
                slot_bytes,
            )
        case ArrayType():
            size = aggregate(
                value,
                slot_bytes,
                lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
            )
        case MapType():
            entry_type = (
                StructType().add("key", kind.keyType).add("value", kind.valueType)
            )
            size = _estimate_value_bytes(map_entries(value), ArrayType(entry_type))
        case _:
            return slot_bytes
    return coalesce(size, slot_bytes)
