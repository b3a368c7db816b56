"""Weather features per state and day."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, collect_list, lit

from shelfcast.columns import WEATHER_FEATURES
from shelfcast.functions.keys import parse_day
from shelfcast.operators.joins import lookup_join


def deduplicate_weather(weather: DataFrame) -> DataFrame:
    """Parse ``d`` as a day number and drop duplicate weather rows."""
    return weather.select(
        "state_id", parse_day("d").alias("d"), *WEATHER_FEATURES
    ).distinct()


def join_weather(rows: DataFrame, weather: DataFrame, how: str = "inner") -> DataFrame:
    """Join the weather features on state and day, and add a ``has_weather`` flag.

    An inner join drops days missing from the weather table; a left join keeps and flags them.
    """
    observations = deduplicate_weather(weather).withColumn("has_weather", lit(True))
    joined = lookup_join(
        rows, observations, ["state_id", "d"], spread_by="item_id", how=how
    )
    return joined.withColumn("has_weather", col("has_weather").isNotNull())


def join_weather_days(
    series: DataFrame, weather: DataFrame, first_day: int, last_day: int
) -> DataFrame:
    """Add ``weather_days``: the days in the inclusive range with weather data for the state."""
    days_by_state = (
        deduplicate_weather(weather)
        .filter(col("d").between(first_day, last_day))
        .groupBy("state_id")
        .agg(collect_list("d").alias("weather_days"))
    )
    joined = lookup_join(series, days_by_state, ["state_id"], spread_by="item_id")
    return joined.withColumn("weather_days", coalesce("weather_days", array()))
