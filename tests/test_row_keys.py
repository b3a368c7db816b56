"""Tests for the key hashes used to sample training rows and their compact storage in blocks."""

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import length, xxhash64

from shelfcast.columns import DAY_KEY, SERIES_KEY
from shelfcast.models.blocks import row_hashes
from shelfcast.models.matrix import TrainingMatrix

COLUMN_EXPRS = [
    "'s' store_id",
    "string(id DIV 1000) item_id",
    "int(id % 1000) d",
    "id % 3 sales",
]


def test_row_hash_from_series_hash_and_day_matches_xxhash64(spark):
    df = spark.range(3000).selectExpr(*COLUMN_EXPRS)
    keys = df.select(xxhash64(*SERIES_KEY), "d", xxhash64(*DAY_KEY)).toArrow()
    series_hashes, days, expected = (
        np.asarray(column).astype(np.uint64) for column in keys.columns
    )
    np.testing.assert_array_equal(row_hashes(series_hashes, days), expected)


def test_stored_row_keys_use_less_than_one_byte_per_row(spark):
    df = spark.range(20_000, numPartitions=1).selectExpr(*COLUMN_EXPRS)
    with TrainingMatrix(df, ["d"], 10) as matrix:
        assert matrix.blocks.agg(F.sum(length("rows"))).first()[0] < 20_000
