"""Quality rules: per-document text signals and per-host boilerplate line removal. Uses only built-in Spark functions.

Words are delimited by ASCII whitespace, and lines by line feeds.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    flatten,
    get,
    length,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from chartmill.llm.corpus import (
    KEY,
    with_result_columns,
    join_results,
    alias_columns,
    null_to_empty,
    row_key,
    word_count,
)
from chartmill.operators.frames import given, unique_column_name
from chartmill.operators.joins import lookup_join
from chartmill.scratch import intermediates, materialize

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by word trigrams that occur more than once. Sorting makes duplicates adjacent."""
    n_trigrams = size(words) - 2
    shifted_words = (
        F.slice(words, offset + 1, n_trigrams).alias(name)
        for offset, name in enumerate("abc")
    )
    trigrams = sort_array(
        arrays_zip(*shifted_words, sequence(lit(1), n_trigrams).alias("start"))
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def equals_previous(index: Column) -> Column:
            current = sorted_trigrams[index]
            previous = get(sorted_trigrams, index - 1)
            return (
                (current["c"] == previous["c"])
                & (current["b"] == previous["b"])
                & (current["a"] == previous["a"])
            )

        def get_word_positions(index: Column) -> Column:
            return array(
                *(
                    sorted_trigrams[index - lag]["start"] + offset
                    for lag in range(2)
                    for offset in range(3)
                )
            )

        duplicate_indices = F.filter(sequence(lit(0), n_trigrams - 1), equals_previous)
        return size(
            array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
        )

    return when(n_trigrams > 1, given(trigrams, count_covered_words)).otherwise(0)


def with_text_signals(docs: DataFrame) -> DataFrame:
    """Add the ``SIGNALS`` columns, computed over each full text without a shuffle. All are 0 for null or empty text.

    ``word_chars`` counts the code points in the ``n_words`` words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words in repeated
    word trigrams, including the first occurrence. All rows and other columns are preserved.
    """
    text = null_to_empty("text")
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))

    def compute_signals(words: Column) -> Column:
        values = (
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit("[#*$%&|<>]")),
            given(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            _count_repeated_words(words),
        )
        return struct(
            *(
                value.cast("bigint").alias(name)
                for name, value in zip(SIGNALS, values, strict=True)
            )
        )

    signals_col = unique_column_name(docs, "signals")
    with_signals = docs.withColumn(
        signals_col, given(regexp_extract_all(text, lit(r"\S+"), 0), compute_signals)
    )
    return with_result_columns(
        with_signals, docs.columns, {name: col(signals_col)[name] for name in SIGNALS}
    )


@dataclass(frozen=True)
class LineLimits:
    """Thresholds for detecting boilerplate lines and flagging documents as depleted after their removal.

    A line is removed if it occurs in more than ``max_documents`` of its host's documents, regardless of host size.
    Setting ``max_share`` retains lines in at most that fraction of them, so the threshold scales with the host.
    A document that loses words is depleted if fewer than ``min_words`` or ``min_word_share`` of them remain.
    """

    max_documents: int = 10
    max_share: float = 0.0
    min_words: int = 50
    min_word_share: float = 0.5


DEFAULT_LIMITS = LineLimits()


def _normalise_line(line: Column) -> Column:
    """Reduce a line to lowercased letters and a 0 per number, so comparisons ignore spacing, dates and counters."""
    # Unicode classes are slow to match, so strip spaces without a regex and short-circuit on the letters a-z.
    compact = lower(replace(line, lit(" ")))
    return regexp_replace(
        regexp_replace(compact, r"[^a-z](?<![\p{L}\p{M}\p{N}])", ""),
        r"\p{N}\p{N}*",
        "0",
    )


def _hash_lines(docs: DataFrame, host: Column | str) -> DataFrame:
    """Explode documents into one narrow row per line. The ``line`` hash is null if the normalised line is empty."""
    keyed = docs.select(
        *alias_columns(row_key(host)),
        xxhash64(host).alias("host"),
        null_to_empty("text").alias("text")
    )
    lines = keyed.withColumn("content", xxhash64("text")).select(
        *KEY,
        "host",
        "content",
        posexplode(split("text", "\n")).alias("line_no", "line")
    )
    line_hash = nullif(xxhash64(_normalise_line(col("line"))), xxhash64(lit("")))
    return lines.withColumns({"line": line_hash, "n_words": word_count("line")})


def remove_frequent_lines(
    docs: DataFrame, host: Column | str = "source", limits: LineLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Remove lines from ``text`` that occur in too many documents from the same ``host``.

    Adds ``n_removed_lines``, ``n_removed_words`` and ``depleted``, which flags documents to reject. Lines are
    compared by a 64-bit hash of their lowercased letters, with each number replaced by 0. Counts and joins use
    those hashes, and every step is either partitioned by document or pre-aggregated before the shuffle.

    Identical texts count as one document, so exact duplicates are not mistaken for boilerplate, and a line counts
    once per text. Lines without letters or digits are never removed. Rows with a null host form one group. A text
    with no removed lines, including null, is unchanged and never depleted. All rows and other columns are preserved.
    """
    with intermediates(docs.sparkSession) as store:
        lines = store(_hash_lines(docs, host))
        n_documents = count_distinct("content")
        line_counts = (
            lines.dropna(subset="line")
            .groupBy("host", "line")
            .agg(n_documents.alias("documents"))
        )
        frequent_lines = line_counts.filter(col("documents") > limits.max_documents)
        if limits.max_share:
            host_counts = store(
                lines.filter("line_no = 0")
                .groupBy("host")
                .agg(n_documents.alias("host_documents"))
            )
            with_host_counts = lookup_join(
                store(frequent_lines), host_counts, ["host"], spread_by=["line"]
            )
            frequent_lines = with_host_counts.filter(
                col("documents") > limits.max_share * col("host_documents")
            )

        removal_flags = store(
            frequent_lines.select("host", "line", lit(True).alias("removed"))
        )
        flagged_lines = lookup_join(
            lines, removal_flags, ["host", "line"], "left", spread_by=[*KEY, "line_no"]
        )
        # Duplicate rows share a key. Each has exactly one first line, so counting those gives the row count.
        n_rows = count_if(col("line_no") == 0)
        removal_stats = flagged_lines.groupBy(*KEY).agg(
            collect_set(when(col("removed"), col("line_no"))).alias("line_nos"),
            (F.sum(when(col("removed"), col("n_words"))) / n_rows)
            .cast("bigint")
            .alias("lost"),
            (F.sum("n_words") / n_rows).cast("bigint").alias("n_words"),
        )
        removals = materialize(removal_stats.filter(col("lost") > 0))

    joined, removal = join_results(docs, removals, host)

    def drop_flagged_lines(all_lines: Column) -> Column:
        retained_line_nos = array_except(
            sequence(lit(0), size(all_lines) - 1), removal["line_nos"]
        )
        return array_join(
            transform(retained_line_nos, lambda line_no: all_lines[line_no]), "\n"
        )

    remaining_words = removal["n_words"] - removal["lost"]
    is_depleted = (remaining_words < limits.min_words) | (
        remaining_words < limits.min_word_share * removal["n_words"]
    )
    result_columns = {
        "text": when(removal.isNull(), col("text")).otherwise(
            given(split("text", "\n"), drop_flagged_lines)
        ),
        "n_removed_lines": coalesce(array_size(removal["line_nos"]), lit(0)).cast(
            "bigint"
        ),
        "n_removed_words": coalesce(removal["lost"], lit(0)),
        "depleted": coalesce(is_depleted, lit(False)),
    }
    return with_result_columns(joined, docs.columns, result_columns)
