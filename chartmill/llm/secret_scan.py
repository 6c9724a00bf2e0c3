"""Find and mask credentials, prefiltering texts per rule with a trigram index. Uses only built-in Spark functions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from chartmill.llm.corpus import (
    KEY,
    with_result_columns,
    join_results,
    alias_columns,
    row_key,
)
from chartmill.llm.trigrams import (
    MATCH_ALL,
    find_candidates,
    build_trigram_query,
    build_trigram_postings,
)
from chartmill.operators.joins import lookup_join
from chartmill.scratch import intermediates, materialize

_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class SecretRule:
    """A Java regex that must not match the empty string. Capture ``group`` holds the secret and must end the match.

    Matches are leftmost and non-overlapping; those whose secret is shorter than ``min_chars`` are then dropped.
    A span covers only the secret or, with ``whole_match``, also its matched prefix, such as a variable name.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    whole_match: bool = False


# Credential assignments, cloud access key ids and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_chars=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Documented formats of common keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@]+)(?=@)", group=1, min_chars=4),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def _match_lengths(rule: SecretRule) -> Column:
    """Return each match's ``secret`` and ``span`` lengths, and ``advance``: its end offset from the previous end."""
    matches, secrets = (
        regexp_extract_all("text", lit(rule.pattern), group)
        for group in (0, rule.group)
    )
    parts = arrays_zip(
        split("text", rule.pattern).alias("gap"),
        matches.alias("match"),
        secrets.alias("secret"),
    )

    def compute_lengths(part: Column) -> Column:
        advance = F.length(part["gap"]) + F.length(part["match"])
        span_length = F.length(part["match" if rule.whole_match else "secret"])
        return struct(
            advance.alias("advance"),
            F.length(part["secret"]).alias("secret"),
            span_length.alias("span"),
        )

    return transform(parts, compute_lengths)


def _find_verified_spans(
    texts: DataFrame, rules: Sequence[SecretRule], prefilters: Sequence[Column]
) -> DataFrame:
    """Run each rule on the texts that pass its prefilter. Return the key and ``spans`` of texts containing secrets."""
    match_flags = [
        flag & col("text").rlike(rule.pattern)
        for rule, flag in zip(rules, prefilters, strict=True)
    ]
    hits = texts.select(
        *KEY, "text", posexplode(array(*match_flags)).alias("rule", "matches")
    ).filter("matches")
    lengths = coalesce(
        *(
            when(col("rule") == index, _match_lengths(rule))
            for index, rule in enumerate(rules)
        )
    )
    matches = hits.select(
        *KEY, "rule", posexplode(lengths).alias("match_no", "lengths")
    )

    # Spark's regex extraction does not return offsets, so derive them from a running sum of the lengths.
    end = F.sum("lengths.advance").over(
        Window.partitionBy(*KEY, "rule").orderBy("match_no")
    )
    with_offsets = matches.repartition(*KEY).distinct().withColumn("end", end)
    secrets = with_offsets.filter(
        col("lengths.secret") >= lit([rule.min_chars for rule in rules])[col("rule")]
    )

    kinds = lit([rule.kind for rule in rules])
    span = struct((col("end") - col("lengths.span")).alias("start"), "rule", "end")
    spans = transform(
        sort_array(collect_list(span)),
        lambda s: struct(kinds[s["rule"]], s["start"], s["end"]),
    )
    return secrets.groupBy(*KEY).agg(spans.cast(_SPANS_TYPE).alias("spans"))


def _find_secret_spans(
    docs: DataFrame, rules: Sequence[SecretRule], postings: DataFrame | None
) -> DataFrame:
    if not rules:
        raise ValueError("at least one rule is needed")
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    indexed = [query for query in queries if query != MATCH_ALL]
    prefilters = [
        lit(True) if query == MATCH_ALL else col("satisfied")[indexed.index(query)]
        for query in queries
    ]
    with intermediates(docs.sparkSession) as store:
        candidates = store(
            find_candidates(
                build_trigram_postings(docs) if postings is None else postings, indexed
            )
        )
        texts = lookup_join(
            docs.select(*alias_columns(row_key()), "text"),
            candidates,
            KEY,
            "left",
            spread_by=KEY,
        )
        return materialize(
            _find_verified_spans(
                texts, rules, [flag.eqNullSafe(True) for flag in prefilters]
            )
        )


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Add ``spans`` with each secret's ``kind``, ``start`` and exclusive ``end``, as zero-based code point offsets.

    Each pattern is compiled to a Boolean trigram query and runs only on the texts that satisfy it. A rule without
    required trigrams, such as the hexadecimal key rule, scans every text. ``postings`` may be a precomputed result
    of :func:`build_trigram_postings` for these documents; otherwise only the required posting lists are built.

    Spans are sorted by start, then by rule order; spans from different rules may overlap. Null and empty texts
    have no spans. All rows and other columns are preserved, regardless of document ids.
    """
    joined, findings = join_results(docs, _find_secret_spans(docs, rules, postings))
    return with_result_columns(
        joined,
        docs.columns,
        {"spans": coalesce(findings["spans"], array().cast(_SPANS_TYPE))},
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each contiguous range of text covered by ``spans`` with ``mask``."""
    # With starts and ends sorted independently, a gap occurs exactly where an end is less than the next start.
    gap_starts = array_prepend(sort_array(spans["end"]), lit(0).cast("bigint"))
    gap_ends = array_append(spans["start"], F.length(text).cast("bigint"))
    bounds = arrays_zip(gap_starts.alias("start"), gap_ends.alias("end"))
    gaps = F.filter(
        bounds,
        lambda gap, index: (gap["start"] < gap["end"])
        | (index == 0)
        | (index == size(spans)),
    )

    def join_gaps_with_mask(utf32: Column) -> Column:
        def extract_gap_text(gap: Column) -> Column:
            data = substring(
                utf32,
                (4 * gap["start"] + 1).cast("int"),
                (4 * (gap["end"] - gap["start"])).cast("int"),
            )
            return decode(concat(lit("\ufeff".encode("utf-32-be")), data), "UTF-32")

        return array_join(transform(gaps, extract_gap_text), mask)

    # UTF-32 allows constant-time indexing; with UTF-8, every substring would scan from the start of the text.
    return transform(
        array(encode(make_valid_utf8(text), "UTF-32")), join_gaps_with_mask
    )[0]


def mask_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    mask: str = "[SECRET]",
    postings: DataFrame | None = None,
    length: str | None = None,
) -> DataFrame:
    """Replace the secrets detected by :func:`find_secrets` with ``mask``, preserving all rows and columns.

    Overlapping or adjacent secrets share one mask. If ``length`` names a column, it is updated to the code point
    count of each masked text. Rows without secrets, including those with null text, are unchanged.
    """
    joined, findings = join_results(docs, _find_secret_spans(docs, rules, postings))

    def update_if_matched(name: str, value: Column) -> dict[str, Column]:
        return {name: when(findings.isNull(), col(name)).otherwise(value)}

    masked = joined.withColumns(
        update_if_matched("text", _mask_spans(col("text"), findings["spans"], mask))
    )
    return with_result_columns(
        masked.withColumns(
            update_if_matched(length, F.length("text")) if length else {}
        ),
        docs.columns,
        {},
    )
