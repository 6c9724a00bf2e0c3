"""Build a training mixture from raw documents: filter, deduplicate, decontaminate, mask and mix.

Each stage takes the Spark session, the previous stage's output documents and the input folder. All stages except
the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from chartmill.llm.decontamination import drop_contaminated
from chartmill.llm.near_duplicates import drop_near_duplicates
from chartmill.llm.queries import (
    TOXICITY_THRESHOLD,
    sample_training_mixture,
    get_toxicity_model,
)
from chartmill.llm.secret_scan import mask_secrets
from chartmill.llm.toxicity import drop_toxic
from chartmill.scratch import create_scratch_folder
from chartmill.sources.landing import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``. Keep null and empty texts."""
    return drop_toxic(docs, get_toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` for the affected documents. No documents are dropped."""
    return mask_secrets(docs, length="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture, with one row per document and epoch. Texts without words are excluded."""
    return sample_training_mixture(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_credentials),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed to shared storage as Parquet, so losing an executor only requires
    recomputing part of one stage. A stage's files are deleted once the next stage's output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        folder = create_scratch_folder(spark, name)
        result_df.write.parquet(folder.path)
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.schema(result_df.schema).parquet(folder.path)
        previous_folder = folder
    return docs
