"""A positional inverted index with exact and proximity phrase search. Uses only built-in Spark functions.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A term is a word's
64-bit hash, so all rows have a fixed width. Postings stay partitioned by document and are joined on document and
position; no step collects a term's posting list into a single partition.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    lead,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from chartmill.llm.corpus import KEY, alias_columns, null_to_empty, row_key
from chartmill.operators.joins import lookup_join
from chartmill.scratch import Materializer

# A phrase's matched words are tracked in a bigint bitmask, one bit per word.
MAX_PHRASE_WORDS = 63

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Positions are joined in buckets of 2^5, which bounds the join fan-out when a text repeats one word many times.
_POSITION_BUCKET_BITS = 5


def _split_words(text: Column | str) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(_WORD), 0)


def _hash_term(word: Column) -> Column:
    is_ascii = octet_length(word) == length(word)
    lowercase_slow_path = translate(
        word, string.ascii_uppercase, string.ascii_lowercase
    )
    return xxhash64(when(is_ascii, lower(word)).otherwise(lowercase_slow_path))


def _end_of_text_term() -> Column:
    return _hash_term(lit(""))


def text_to_terms(text: Column | str) -> Column:
    """Tokenize the text into an array of hashed terms."""
    return transform(_split_words(text), _hash_term)


def build_positional_postings(
    docs: DataFrame, vocabulary: DataFrame | None = None
) -> DataFrame:
    """Return ``term``, document key and zero-based ``position`` for each word, plus an end marker for each text.

    If a materialized ``vocabulary`` of distinct terms is given, only those terms and the end markers are indexed.
    A search for those terms needs no other postings.
    """
    words = posexplode(concat(_split_words("text"), array(lit("")))).alias(
        "position", "word"
    )
    exploded = docs.select(*alias_columns(row_key()), "text").select(*KEY, words)
    postings = exploded.select(_hash_term(col("word")).alias("term"), *KEY, "position")
    if vocabulary is None:
        return postings
    indexed_terms = vocabulary.select("term").union(
        docs.sparkSession.range(1).select(_end_of_text_term())
    )
    # Use an inner join: a semi join would be pushed below the projection, computing each hash twice.
    return lookup_join(postings, indexed_terms, ["term"], spread_by=[*KEY, "position"])


def document_lengths(postings: DataFrame) -> DataFrame:
    """Return the document key and ``n_words`` for every indexed row."""
    return postings.filter(col("term") == _end_of_text_term()).select(
        *KEY, col("position").alias("n_words")
    )


def _find_rarest_terms(
    postings: DataFrame, phrase_terms: DataFrame, store: Materializer
) -> DataFrame:
    """Return the ``term`` and ``offset`` of the two rarest words of each phrase whose words are all in the index."""
    frequencies = store(postings.groupBy("term").agg(count("*").alias("frequency")))
    terms_with_frequency = lookup_join(
        phrase_terms, frequencies, ["term"], "left", spread_by=["phrase"]
    )
    frequency_window = Window.partitionBy("phrase").orderBy(
        asc_nulls_first("frequency"), "offset"
    )
    next_term_cols = {
        f"next_{name}": coalesce(lead(name).over(frequency_window), name)
        for name in ("term", "offset")
    }
    ranked = terms_with_frequency.withColumns(
        {"rank": row_number().over(frequency_window), **next_term_cols}
    )
    rarest_terms = ranked.filter((col("rank") == 1) & col("frequency").isNotNull())
    return store(rarest_terms.select("phrase", "term", "offset", *next_term_cols))


def _intersect(
    probes: DataFrame, postings: DataFrame, slop: int, how: str
) -> DataFrame:
    """Join probes to the postings of their ``term`` within ``slop`` of position ``origin + offset``."""
    expected_position = col("origin") + col("offset")
    probe_buckets = sequence(
        shiftright(expected_position - slop, _POSITION_BUCKET_BITS),
        shiftright(expected_position + slop, _POSITION_BUCKET_BITS),
    )
    position_bucket = shiftright("position", _POSITION_BUCKET_BITS)
    join_keys = [*KEY, "term", "stretch"]
    bucketed_postings = postings.withColumn(
        "stretch", position_bucket
    ).withColumnsRenamed({name: f"found_{name}" for name in join_keys})
    conditions = [
        *(col(name) == col(f"found_{name}") for name in join_keys),
        F.abs(col("position") - expected_position) <= slop,
    ]
    return probes.withColumn("stretch", explode(probe_buckets)).join(
        bucketed_postings, conditions, how
    )


def _find_complete_matches(hits: DataFrame, slop: int) -> DataFrame:
    """Aggregate term hits by origin and return the start positions where the whole phrase matches within ``slop``."""
    position_delta = col("position") - col("offset") - col("origin")
    term_bit = call_function("shiftleft", lit(1).cast("bigint"), col("offset"))
    masks_by_delta = array(
        *(
            bit_or(when(position_delta == delta, term_bit).otherwise(0))
            for delta in range(-slop, slop + 1)
        )
    )
    origins = hits.groupBy(*KEY, "phrase", "length", "origin").agg(
        masks_by_delta.alias("ticked")
    )

    def evaluate_match(delta_index: int) -> Column:
        exact_mask = col("ticked")[delta_index]
        slop_mask = reduce(
            Column.bitwiseOR,
            (col("ticked")[delta_index + shift] for shift in range(slop + 1)),
        )
        start = (col("origin") + delta_index - slop).alias("start")
        is_complete = (exact_mask != 0) & (bit_count(slop_mask) == col("length"))
        return struct(
            start,
            is_complete.alias("complete"),
            (bit_count(exact_mask) == col("length")).alias("exact"),
        )

    starts = origins.select(
        *KEY, "phrase", "length", inline(array(*map(evaluate_match, range(slop + 1))))
    )
    matches = starts.filter("complete").drop("complete")
    return matches.distinct() if slop else matches


def search_phrases(
    postings: DataFrame, phrases: DataFrame, slop: int, store: Materializer
) -> DataFrame:
    """Find every occurrence of ``phrases``, given as distinct rows of a bigint ``phrase`` id and its ``terms``.

    Returns the document key, ``phrase``, ``length``, ``start`` and ``exact``. In a match, the i-th word of the
    phrase occurs at ``start + i`` or up to ``slop`` positions later, and at least one word is not shifted. The match
    is exact if no word is shifted. This allows insertions and transpositions, and a single occurrence can match a
    word that is repeated in the phrase.

    Candidate positions come from the posting list of each phrase's rarest term, shifted by the term's offset. The
    second-rarest term prunes most of them, so the long posting lists of common terms are read only for the
    remaining documents.
    """
    exploded = posexplode("terms").alias("offset", "term")
    phrase_terms = store(
        phrases.select("phrase", size("terms").alias("length"), exploded)
    )
    rarest_terms = _find_rarest_terms(postings, phrase_terms, store)
    posting_key = [*KEY, "position"]

    candidates = lookup_join(
        postings, rarest_terms, ["term"], spread_by=posting_key
    ).select(
        *KEY,
        "phrase",
        (col("position") - col("offset")).alias("origin"),
        col("next_term").alias("term"),
        col("next_offset").alias("offset"),
    )
    next_terms = rarest_terms.select(col("next_term").alias("term"))
    next_postings = lookup_join(
        postings, next_terms, ["term"], "left_semi", spread_by=posting_key
    )
    origins = store(
        _intersect(candidates, next_postings, slop, "left_semi")
        .select(*KEY, "phrase", "origin")
        .distinct()
    )

    remaining_postings = lookup_join(
        postings,
        store(origins.select(*KEY).distinct()),
        KEY,
        "left_semi",
        spread_by=["position"],
    )
    probes = lookup_join(origins, phrase_terms, ["phrase"], spread_by=[*KEY, "origin"])
    return store(
        _find_complete_matches(
            _intersect(probes, remaining_postings, slop, "inner"), slop
        )
    )
