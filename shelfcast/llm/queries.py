"""Queries that run the corpus operators with production settings. Each takes ``(spark, data_dir)``.

``data_dir`` contains the tables ``documents`` (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``), ``labels`` (``doc_id``, ``quality``, ``toxic``) and ``benchmark`` (``item_id``,
``text``).
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
    when,
)

from shelfcast.llm.decontamination import find_contamination
from shelfcast.llm.documents import read_table
from shelfcast.llm.jaccard_join import JaccardJoin
from shelfcast.llm.line_dedup import remove_repeated_lines
from shelfcast.llm.mixing import Level, Recipe, mix_sources
from shelfcast.llm.pseudonyms import pseudonymize_documents
from shelfcast.llm.quality import QualityClassifier, score_quality
from shelfcast.llm.spans import total_span_length
from shelfcast.llm.toxicity import ToxicityModel, score_toxicity

SECRET_CONFIG_KEY = "spark.shelfcast.pseudonyms.secret"

# This key is public, so anyone can reverse its pseudonyms. Set SECRET_CONFIG_KEY in the Spark
# config for anything other than sample data.
SAMPLE_DATA_KEY = "public key for sample data"

# Sources in each curated domain. Unlisted sources fall into the "web" domain.
DOMAIN_SOURCES = {
    "books": ["src1", "src2", "src3"],
    "news": ["src4", "src5", "src6", "src7"],
    "forums": ["src8", "src9", "src10", "src11"],
}
DOMAIN_WEIGHTS = {"web": 0.45, "books": 0.25, "news": 0.2, "forums": 0.1}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}
OTHER_LANGUAGE_WEIGHT = 0.02


def load_reference_sql(query_name: str) -> str:
    """Load the packaged DuckDB SQL that defines the expected result of ``query_name``."""
    return (files(__package__) / f"{query_name}.sql").read_text()


def document_site() -> tuple[Column, Column]:
    """Return ``source`` and ``lang`` as proxies for host and path, since documents have no URL."""
    return col("source"), col("lang")


def training_recipe() -> Recipe:
    """Build a corpus-sized recipe that upweights curated domains and lower-resource languages."""
    source = col("source")
    domain_cases = (
        when(source.isin(sources), domain) for domain, sources in DOMAIN_SOURCES.items()
    )
    return Recipe(
        [
            Level(coalesce(*domain_cases, lit("web")), DOMAIN_WEIGHTS),
            Level("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
            Level("source"),
        ]
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pseudonymized text with the number and kinds of PII values replaced."""
    key = spark.conf.get(SECRET_CONFIG_KEY, SAMPLE_DATA_KEY)
    docs = pseudonymize_documents(read_table(spark, data_dir, "documents"), key)
    return docs.select(
        "doc_id", "text", size("pii_kinds").alias("n_replaced"), "pii_kinds"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A 20% ``held_out`` split is excluded from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    scored = score_toxicity(docs, ToxicityModel.fit(docs, labels.filter(~held_out)))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and site, and flag whether to keep it."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = score_quality(docs, QualityClassifier.fit(docs, labels), *document_site())
    return scored.select(
        "doc_id", "text_score", "host_prior", "path_prior", "quality", "keep"
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents sampled by the training recipe, one row per document and epoch."""
    return mix_sources(read_table(spark, data_dir, "documents"), training_recipe())


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).classes()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, counting matches of 10 or more words."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line windows from each text and count the lines removed."""
    deduplicated = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    n_removed = total_span_length(col("removed_spans")).alias("n_lines_removed")
    return deduplicated.select("doc_id", "text", "n_chars", n_removed)
