"""Five-stage pipeline that turns raw documents into a training data mix.

``sf_dir`` is a directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Each
stage consumes the previous stage's output. All stages except the last preserve the input columns,
including any extra ones, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.decontamination import decontaminate
from shelfcast.llm.documents import read_table
from shelfcast.llm.jaccard_join import drop_near_duplicates
from shelfcast.llm.line_dedup import dedup_lines
from shelfcast.llm.mixing import mix_sources
from shelfcast.llm.quality import QualityClassifier, filter_quality
from shelfcast.llm.queries import document_site, training_recipe
from shelfcast.sources.scratch import create_scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts."""
    classifier = QualityClassifier.fit(docs, read_table(spark, sf_dir, "labels"))
    return filter_quality(docs, classifier, *document_site())


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows and drop any documents left empty as a result."""
    return dedup_lines(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per group and rows with a null id."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or a shorter item in full."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample documents to match the target token shares by domain and language."""
    return mix_sources(docs, training_recipe())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is checkpointed as Parquet in shared scratch storage, so losing an executor
    does not recompute earlier stages. A checkpoint is deleted once the next one is complete.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet((folder / "documents.parquet").path)
        if previous_folder is not None:
            previous_folder.remove()
        docs = read_table(spark, folder.path, "documents")
        previous_folder = folder
    return docs
