"""Extract fields from a parsed FHIR Patient resource. Fields of the wrong JSON type are treated as missing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    get,
    length,
    lit,
    regexp_substr,
    struct,
    substr,
    transform,
    when,
)

from chartmill.functions.fields import parse_date
from chartmill.functions.variants import elements_at, string_at

_PATIENT_PREFIX = "Patient/"


def resource_id(document: Column) -> Column:
    """Return the resource id."""
    return string_at(document, "$.id")


def version(document: Column) -> Column:
    """Return ``meta.versionId`` as an integer, or 0 if it is not a string of one to nine digits."""
    digits = regexp_substr(
        string_at(document, "$.meta.versionId"), lit(r"\A[0-9]{1,9}\z")
    )
    return coalesce(digits.cast("int"), lit(0))


def identifiers(document: Column) -> Column:
    """Return the distinct ``(system, value)`` identifiers where both fields are strings. Never returns null."""

    def to_pair(element: Column) -> Column:
        return struct(
            string_at(element, "$.system").alias("system"),
            string_at(element, "$.value").alias("value"),
        )

    pairs = coalesce(transform(elements_at(document, "$.identifier"), to_pair), array())
    return array_distinct(
        F.filter(
            pairs, lambda pair: pair["system"].isNotNull() & pair["value"].isNotNull()
        )
    )


def preferred_name(document: Column) -> Column:
    """Return the first official name, falling back to the first name listed."""
    names = elements_at(document, "$.name")
    official_names = F.filter(
        names, lambda name: string_at(name, "$.use") == "official"
    )
    return coalesce(get(official_names, 0), get(names, 0))


def birth_date(document: Column) -> Column:
    """Return the birth date, or null if it is partial or invalid."""
    text = string_at(document, "$.birthDate")
    return when(length(text) == len("yyyy-MM-dd"), parse_date(text))


def successor_id(document: Column) -> Column:
    """Return the patient id from the first ``replaced-by`` link that references a Patient."""

    def get_replacement_id(link: Column) -> Column:
        reference = string_at(link, "$.other.reference")
        is_replaced_by = (
            string_at(link, "$.type") == "replaced-by"
        ) & reference.startswith(_PATIENT_PREFIX)
        return when(is_replaced_by, substr(reference, lit(len(_PATIENT_PREFIX) + 1)))

    return get(
        array_compact(transform(elements_at(document, "$.link"), get_replacement_id)), 0
    )
