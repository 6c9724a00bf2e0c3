"""Queries that apply each operator to a full table in an input folder, using production settings.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text), each as
``<name>.parquet``.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from chartmill.llm.chat import build_prefix_target_examples
from chartmill.llm.corpus import null_to_empty, word_count
from chartmill.llm.decontamination import measure_contamination
from chartmill.llm.html_text import extract_main_text
from chartmill.llm.mixing import WILDCARD, Mixture, sample_mixture
from chartmill.llm.near_duplicates import near_duplicate_classes
from chartmill.llm.quality import SIGNALS, remove_frequent_lines, with_text_signals
from chartmill.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from chartmill.llm.token_counts import count_tokens, load_vocabulary
from chartmill.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from chartmill.llm.warc import (
    assemble_captures,
    metadata_field,
    read_records,
    resolve_revisits,
    write_archives,
)
from chartmill.operators.joins import lookup_join
from chartmill.scratch import materialized, create_scratch_folder
from chartmill.sources.landing import read_table

TOXICITY_THRESHOLD = 0.7
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

# Sources for each curated domain. All other sources map to "web".
DOMAINS = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "reference": ("src8", "src9"),
}
# Upsample curated text and lower-resource languages, for at most two epochs.
TRAINING_MIXTURE = Mixture(
    levels=("domain", "lang", "source"),
    weights={
        ("web",): 50,
        ("books",): 15,
        ("news",): 20,
        ("reference",): 15,
        (WILDCARD, "en"): 45,
        (WILDCARD, "de"): 20,
        (WILDCARD, "fr"): 20,
        (WILDCARD, "es"): 15,
    },
    share=0.8,
    max_epochs=2,
)


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one formatted example per assistant reply, with the reply's span as the loss mask."""
    return build_prefix_target_examples(
        read_table(spark, data_dir, "conversations")
    ).filter("trainable")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the third of documents whose labels must not be used for training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def get_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a model on the labelled documents outside the holdout set. Conflicting labels resolve to toxic."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    with materialized(
        labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    ) as training_labels:
        return train_toxicity_model(
            lookup_join(docs, training_labels, ["doc_id"], spread_by=["text"])
        )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity ``score``, ``predicted`` label and ``held_out`` flag."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), get_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document secret counts by base kind, a digest of those spans, and all spans as ``kind:start:end``.

    Spans of base kinds cover the whole match, so an assignment's span runs from the name to the end of the value.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [*(replace(rule, whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    return find_secrets(read_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words matching benchmark passages, plus a count and digest of the matched items.

    ``n_near_items`` counts additional items with a passage that matches with words inserted or swapped.
    """
    metrics = measure_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = array_join(sort_array(col("items").cast("array<string>")), ",")
    return metrics.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
        size("near_items").cast("bigint").alias("n_near_items"),
    )


def sample_training_mixture(
    docs: DataFrame, mixture: Mixture = TRAINING_MIXTURE
) -> DataFrame:
    """Sample documents for the mixture, adding ``domain``, ``epoch`` and ``taken_tokens``. Words count as tokens."""
    domain_cases = (
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAINS.items()
    )
    return sample_mixture(
        docs.withColumn("domain", coalesce(*domain_cases, lit("web"))),
        mixture,
        word_count("text"),
    )


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents sampled for the training mixture, with their epochs and sampled token counts."""
    sampled = sample_training_mixture(read_table(spark, data_dir, "documents"))
    return sampled.select("doc_id", *TRAINING_MIXTURE.levels, "epoch", "taken_tokens")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text signals and whether it passes the quality filters (``kept``).

    ``base_failed`` flags text that is too short or too repetitive. Other documents are kept unless removing
    their source's boilerplate lines leaves them ``depleted``.
    """
    metrics = remove_frequent_lines(
        with_text_signals(read_table(spark, data_dir, "documents")), host="source"
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | is_repetitive
    quality_flags = base_failed.alias("base_failed"), (
        ~base_failed & ~col("depleted")
    ).alias("kept")
    return metrics.select(
        "doc_id",
        *SIGNALS,
        *quality_flags,
        "n_removed_lines",
        "n_removed_words",
        "depleted",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC, read the archives back, and summarise each page's assembled capture.

    For a revisit record, ``refers_to`` is the page that holds its payload. Without an ``archive_dir``, the files
    are temporary and last only for the lifetime of the application.
    """
    parent_dir = archive_dir or create_scratch_folder(spark, "archives").path
    warc_dir = write_archives(read_table(spark, data_dir, "pages"), parent_dir)
    captures = resolve_revisits(
        assemble_captures(read_records(spark, warc_dir, with_payloads=False))
    )
    return captures.select(
        metadata_field(col("metadata"), "page-id").cast("bigint").alias("page_id"),
        coalesce("original.response.payload_bytes", "response.payload_bytes").alias(
            "payload_bytes"
        ),
        coalesce("original.response.payload_digest", "response.payload_digest").alias(
            "payload_digest"
        ),
        "response.record_type",
        metadata_field(col("original.metadata"), "page-id")
        .cast("bigint")
        .alias("refers_to"),
        size("requests").alias("n_requests"),
        size("metadata").alias("n_metadata"),
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates. Each cluster's smallest id is its ``class_id`` and is flagged ``kept``."""
    clusters = near_duplicate_classes(read_table(spark, data_dir, "documents"))
    is_canonical = col("doc_id").eqNullSafe(col("class_id")).alias("kept")
    return clusters.select("doc_id", "class_id", "class_size", is_canonical)


def document_tokens(
    spark: SparkSession, data_dir: str, vocabulary: str = VOCABULARY
) -> DataFrame:
    """Return each document's UTF-8 byte and token counts, and whether it exceeds the context window."""
    docs = read_table(spark, data_dir, "documents")
    with_sizes = docs.select(
        "doc_id",
        "text",
        octet_length(null_to_empty("text")).cast("bigint").alias("n_bytes"),
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return count_tokens(with_sizes, load_vocabulary(vocabulary)).select(
        "doc_id", "n_bytes", "n_tokens", over_limit
    )
