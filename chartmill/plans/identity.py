"""Patient identity resolution: match patient documents to the patient registry and to each other."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    length,
    lit,
    md5,
    nullif,
    regexp_substr,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from chartmill.functions import fhir
from chartmill.functions.text import fold, levenshtein_similarity
from chartmill.functions.variants import elements_at, string_at
from chartmill.jobs import job
from chartmill.model import MRN_SYSTEM, PLACEHOLDER_MRN
from chartmill.operators.frames import with_columns_evaluated_once, get_latest_records
from chartmill.operators.graphs import cluster_by_shared_values, follow_successors
from chartmill.operators.joins import join_parent
from chartmill.operators.linkage import (
    Comparison,
    MatchKey,
    generate_candidate_pairs,
    link_records,
    match_probability,
)
from chartmill.plans.fhir import VERSION_ORDER, read_documents
from chartmill.scratch import materialize
from chartmill.sources.landing import read_table


def _spelling_similarity(left: Column, right: Column) -> Column:
    return when(
        left.isNotNull() & right.isNotNull(),
        greatest(2 * levenshtein_similarity(left, right) - 1, lit(0.0)),
    )


def _birth_date_similarity(left: Column, right: Column) -> Column:
    """Score birth date agreement, giving proportional credit to partial dates (year or year-month only)."""
    compatible = left.startswith(right) | right.startswith(left)
    return (
        compatible.cast("int") * least(length(left), length(right)) / len("yyyy-MM-dd")
    )


# These blocking keys tolerate a typo in either name, a changed family name, and a partial or missing birth date.
MATCH_KEYS = (
    MatchKey(("given", "born"), nearly="family"),
    MatchKey(("family", "born"), nearly="given"),
    MatchKey(("given", "born", "street", "postal_code")),
    MatchKey(("family", "given", "birth_year")),
    MatchKey(("family", "given", "street", "postal_code")),
)
COMPARISONS = (
    Comparison("family", _spelling_similarity, same=0.95, different=0.002),
    Comparison("given", _spelling_similarity, same=0.98, different=0.002),
    Comparison("born", _birth_date_similarity, same=0.99, different=0.00005),
    Comparison("gender", lambda left, right: left == right, same=0.99, different=0.5),
    Comparison("street", _spelling_similarity, same=0.7, different=0.01),
    Comparison(
        "postal_code", lambda left, right: left == right, same=0.8, different=0.05
    ),
)
# Odds of about a million to one. Matching names, gender and birth year meet this threshold if no field disagrees.
MIN_MATCH_WEIGHT = 20.0


def _valid_identifiers(document: Column) -> Column:
    """Return the identifiers usable for matching, excluding empty and placeholder values."""
    return F.filter(
        fhir.identifiers(document),
        lambda ident: (ident["system"] != "")
        & ~ident["value"].isin("", PLACEHOLDER_MRN),
    )


def _identity_keys(document: Column) -> Column:
    """Encode the valid identifiers and the resource id as collision-free string keys."""
    keys = transform(
        _valid_identifiers(document),
        lambda ident: concat_ws(
            ":", length(ident["system"]), ident["system"], ident["value"]
        ),
    )
    return array_compact(
        array_append(keys, concat(lit("id:"), fhir.resource_id(document)))
    )


@job
def fhir_match_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each document to the patient registry by medical record number (MRN).

    The status is ``matched``, ``unmatched``, ``ambiguous`` or ``no_number``. The placeholder MRN for unidentified
    patients never matches. ``patient_id`` is set only when there is exactly one candidate.
    """
    mrn_identifiers = F.filter(
        _valid_identifiers(col("document")), lambda ident: ident["system"] == MRN_SYSTEM
    )
    mrns = read_documents(spark, data_dir).select(
        "file_id", explode_outer(mrn_identifiers["value"]).alias("mrn")
    )
    patients_by_mrn = (
        read_table(spark, data_dir, "patients")
        .groupBy("mrn")
        .agg(count("*").alias("n_holders"), F.min("patient_id").alias("holder"))
    )
    n_candidates = coalesce(F.sum("n_holders"), lit(0))
    status = (
        when(count("mrn") == 0, "no_number")
        .when(n_candidates == 0, "unmatched")
        .when(n_candidates == 1, "matched")
        .otherwise("ambiguous")
    )
    return (
        join_parent(
            materialize(mrns), patients_by_mrn, ["mrn"], "left", spread_by=["file_id"]
        )
        .groupBy("file_id")
        .agg(
            status.alias("status"),
            n_candidates.alias("n_candidates"),
            when(n_candidates == 1, F.min("holder")).alias("patient_id"),
        )
    )


@job
def fhir_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by person using shared resource ids and identifiers, including transitive links.

    Empty identifiers and the placeholder MRN are ignored. The cluster id is the smallest file id in the cluster.
    """
    identity_keys = read_documents(spark, data_dir).select(
        "file_id", _identity_keys(col("document")).alias("marks")
    )
    return cluster_by_shared_values(identity_keys, "file_id", "marks")


@job
def fhir_replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each resource's ``replaced-by`` links to the surviving record, detecting cycles and dangling links.

    Only the latest version of each resource is used. ``hops`` is the number of links followed to reach ``final_id``.
    """
    document = col("document")
    versions = read_documents(spark, data_dir).select(
        fhir.resource_id(document).alias("resource_id"),
        fhir.version(document).alias("version"),
        "file_id",
        fhir.successor_id(document).alias("successor"),
    )
    latest = get_latest_records(
        versions.dropna(subset=["resource_id"]), ["resource_id"], VERSION_ORDER
    )
    return follow_successors(latest, "resource_id", "successor")


def _build_profiles(documents: DataFrame) -> DataFrame:
    """Explode documents to one row per name, given name and address, with a ``profile`` hash of the compared fields."""
    document = col("document")
    birth_date = regexp_substr(
        string_at(document, "$.birthDate"), lit(r"\A[0-9]{4}(-[0-9]{2}){0,2}")
    )
    keys = _identity_keys(document)
    # Fall back to the file id when a document has no identity keys, so that it is not paired with itself.
    keys = when(size(keys) > 0, sort_array(keys)).otherwise(
        array(concat(lit("file:"), "file_id"))
    )
    patients = documents.select(
        "file_id",
        keys.alias("marks"),
        birth_date.alias("born"),
        nullif(fold(string_at(document, "$.gender")), lit("unknown")).alias("gender"),
        elements_at(document, "$.name").alias("name"),
        elements_at(document, "$.address").alias("address"),
    )
    name, address = col("name"), col("address")
    exploded = patients.withColumn("name", explode(name)).withColumn(
        "address", explode_outer(address)
    )
    address_lines = transform(
        elements_at(address, "$.line"), lambda line: string_at(line)
    )
    fields = {
        "family": fold(string_at(name, "$.family")),
        "given": fold(string_at(col("given"))),
        "birth_year": F.left("born", lit(4)),
        "street": fold(array_join(address_lines, " ")),
        "postal_code": fold(string_at(address, "$.postalCode")),
    }
    normalized = exploded.withColumn(
        "given", explode(elements_at(name, "$.given"))
    ).withColumns(fields)
    profile_hash = md5(to_json(struct(*(field.column for field in COMPARISONS))))
    return normalized.drop("name", "address").withColumn("profile", profile_hash)


def find_probable_matches(
    documents: DataFrame, min_weight: float = MIN_MATCH_WEIGHT
) -> DataFrame:
    """Find document pairs with no shared identifier whose names, birth dates and addresses suggest the same person.

    Two documents match if any name and address combination from one scores at least ``min_weight`` bits against any
    from the other, independently of all other documents. Every matched document appears in a pair, and the pairs form
    the same connected components as the full set of matches. ``equal_fields`` lists the fields that match exactly.
    ``probability`` accounts for the size of the dataset and is informational only.
    """
    document_profiles = materialize(_build_profiles(documents))
    profiles = materialize(document_profiles.drop("file_id", "marks").distinct())

    left, right = col("left"), col("right")
    pairs = generate_candidate_pairs(profiles, "profile", MATCH_KEYS)
    scored_pairs = with_columns_evaluated_once(
        pairs, {field.column: field.weight() for field in COMPARISONS}
    )
    weight = sum(col(field.column) for field in COMPARISONS)
    equal_fields = (
        when(left[field.column] == right[field.column], field.column)
        for field in COMPARISONS
    )
    # Relatives may differ only in given name or birth date. Accept a changed family name only if the street agrees.
    is_plausible = (least("given", "born") >= 0) & (
        (col("family") >= 0) | (col("street") > 0)
    )
    matches = scored_pairs.filter(is_plausible & (weight >= min_weight)).select(
        left["profile"].alias("profile"),
        right["profile"].alias("other_profile"),
        struct(
            weight.alias("weight"), concat_ws(",", *equal_fields).alias("equal_fields")
        ).alias("evidence"),
    )
    linked = link_records(
        document_profiles.select(col("file_id").alias("id"), "marks", "profile"),
        materialize(matches),
    )
    return linked.select(
        col("id").alias("file_id"),
        col("other_id").alias("other_file_id"),
        "evidence.weight",
        match_probability(col("evidence.weight"), profiles.count()).alias(
            "probability"
        ),
        "evidence.equal_fields",
    )


@job
def fhir_probable_matches(
    spark: SparkSession, data_dir: str, *, min_weight: float = MIN_MATCH_WEIGHT
) -> DataFrame:
    """Score pairs of documents that share no identifier but probably describe the same person."""
    return find_probable_matches(read_documents(spark, data_dir), min_weight)
