"""Helpers for reading corpus tables and handling null or duplicate document ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from shelfcast.sources.files import Location


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or dataset at ``<folder>/<name>.parquet``."""
    return spark.read.parquet((Location(spark, folder) / f"{name}.parquet").path)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one ``doc_id`` and ``text`` row per id, for operators that need a unique key.

    Rows with a null id are dropped. For duplicate ids, the lexicographically greatest text is kept.
    The text column is shuffled only if duplicates exist.
    """
    valid = docs.select(col("doc_id").cast("long"), "text").filter(
        col("doc_id").isNotNull()
    )
    if valid.groupBy("doc_id").count().filter(col("count") > 1).count() == 0:
        return valid
    return valid.groupBy("doc_id").agg(F.max("text").alias("text"))


def with_text(docs: DataFrame, text: Column, **extra_columns: Column) -> DataFrame:
    """Replace the text column, add ``extra_columns``, and recompute ``n_chars`` if present."""
    updated_docs = docs.withColumns({"text": text, **extra_columns})
    if "n_chars" in docs.columns:
        return updated_docs.withColumn("n_chars", length("text").cast("long"))
    return updated_docs


def quoted_columns(docs: DataFrame) -> list[Column]:
    """Return the columns of ``docs``, backtick-quoted to escape special characters in names."""
    return [col("`{}`".format(name.replace("`", "``"))) for name in docs.columns]
