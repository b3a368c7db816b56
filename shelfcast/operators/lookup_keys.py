"""Report duplicate keys in a lookup table and their effect on joins to series-days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, when

from shelfcast.functions.statistics import total
from shelfcast.operators.calendar import parse_calendar
from shelfcast.operators.joins import shuffle_join, repartition_by_row_count


def build_duplicate_key_report(
    source_name: str,
    source: DataFrame,
    entity_columns: list[str],
    time_column: str,
    series: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Build a one-row summary of key uniqueness and join coverage for ``source``.

    The join key is ``entity_columns`` from the series plus ``time_column`` from the calendar. A key
    is repeated if it has multiple rows, and conflicting if those rows differ. ``n_unmatched``
    counts series-days with no match, and ``n_extra_rows`` counts the rows that join fan-out would
    add. Series-days are never materialized: each key matches its series count times its day count.
    """
    join_key = [*entity_columns, time_column]
    key_counts = (
        repartition_by_row_count(source, join_key)
        .groupBy(*source.columns)
        .agg(count("*").alias("copies"))
        .groupBy(*join_key)
        .agg(F.sum("copies").alias("n_rows"), count("*").alias("n_versions"))
    )
    day_counts = (
        parse_calendar(calendar).groupBy(time_column).agg(count("*").alias("n_days"))
    )
    # Aggregate over time first, so only one row per entity is joined to the series counts.
    entity_stats = (
        key_counts.join(broadcast(day_counts), time_column, "left")
        .groupBy(*entity_columns)
        .agg(
            count("*").alias("n_keys"),
            count_if(col("n_rows") > 1).alias("n_repeated"),
            count_if(col("n_versions") > 1).alias("n_conflicting"),
            F.sum("n_days").alias("matched_days"),
            F.sum(col("n_days") * (col("n_rows") - 1)).alias("extra_days"),
        )
    )
    n_series = series.count()
    if entity_columns:
        series_counts = series.groupBy(*entity_columns).agg(
            count("*").alias("n_series")
        )
        entity_stats = shuffle_join(entity_stats, series_counts, entity_columns, "left")
    else:
        entity_stats = entity_stats.withColumn("n_series", lit(n_series))

    n_matched, n_extra = (
        total(col("n_series") * col(name)) for name in ("matched_days", "extra_days")
    )
    n_repeated = total("n_repeated")
    n_conflicting = total("n_conflicting")
    duplicate_status = when(n_repeated > 0, "copies").otherwise("unique")
    status = when(n_conflicting > 0, "conflict").otherwise(duplicate_status)
    return entity_stats.agg(
        lit(source_name).alias("source"),
        total("n_keys").alias("n_keys"),
        n_repeated.alias("n_repeated"),
        n_conflicting.alias("n_conflicting"),
        status.alias("status"),
        (n_series * calendar.count() - n_matched).alias("n_unmatched"),
        n_extra.alias("n_extra_rows"),
    )
