"""Detect benchmark contamination in training text with a positional index. Uses only built-in Spark functions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from chartmill.llm.corpus import (
    KEY,
    with_result_columns,
    join_results,
    alias_columns,
    row_key,
)
from chartmill.llm.phrase_index import (
    MAX_PHRASE_WORDS,
    document_lengths,
    build_positional_postings,
    search_phrases,
    text_to_terms,
)
from chartmill.operators.frames import with_columns_evaluated_once
from chartmill.operators.joins import join_parent
from chartmill.scratch import Materializer, intermediates, materialize

WINDOW_WORDS = 10


def _windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return ``item_id``, ``item_start``, ``terms`` and their hash ``phrase`` for each item's sliding windows."""
    items = with_columns_evaluated_once(
        benchmark.select("item_id", "text"), {"all": text_to_terms("text")}
    ).filter(size("all") > 0)
    starts = sequence(lit(0), greatest(size("all") - window_words, lit(0)))
    terms = F.slice("all", col("item_start") + 1, window_words)
    windows = items.withColumn("item_start", explode(starts))
    return windows.select(
        "item_id", "item_start", terms.alias("terms"), xxhash64(terms).alias("phrase")
    )


class _BenchmarkSearch:
    """Indexes the documents and searches for each distinct benchmark window once."""

    def __init__(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        window_words: int,
        slop: int,
        store: Materializer,
    ):
        if not 0 < window_words <= MAX_PHRASE_WORDS or slop < 0:
            raise ValueError(
                f"a window has 1 to {MAX_PHRASE_WORDS} words, and the slop is not negative"
            )
        self._windows = store(_windows(benchmark, window_words))
        vocabulary = store(
            self._windows.select(explode("terms").alias("term")).distinct()
        )
        self.postings = store(build_positional_postings(docs, vocabulary))
        self.matches = search_phrases(
            self.postings,
            self._windows.select("phrase", "terms").distinct(),
            slop,
            store,
        )

    def matches_by_item(self) -> DataFrame:
        return join_parent(
            self.matches,
            self._windows.drop("terms"),
            ["phrase"],
            spread_by=[*KEY, "start"],
        )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 2,
) -> DataFrame:
    """Find exact and near matches for each window of each ``benchmark`` row (``item_id``, ``text``).

    Returns ``doc_id``, ``start``, ``length``, ``exact``, ``item_id`` and ``item_start``, with zero-based word
    positions. A window is ``window_words`` consecutive words, or the whole item if shorter; items without words
    have no windows. See :func:`search_phrases` for ``slop``. Duplicate documents are reported once.
    """
    with intermediates(docs.sparkSession) as store:
        matches = _BenchmarkSearch(
            docs, benchmark, window_words, slop, store
        ).matches_by_item()
        with_doc_ids = matches.join(
            docs.select(*alias_columns(row_key()), "doc_id").distinct(), list(KEY)
        )
        return materialize(
            with_doc_ids.select(
                "doc_id", "start", "length", "exact", "item_id", "item_start"
            )
        )


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 2,
) -> DataFrame:
    """Add contamination metrics to each document, using the same matching as :func:`find_benchmark_matches`.

    ``n_words`` is the word count, ``n_hit`` counts the words covered by an exact match, and ``contaminated`` is true
    if there are any. ``items`` lists the ids of exactly matched items and ``near_items`` those matched only within
    the slop. Both are sorted.

    Null text has no words. Items with a null id count toward hits but are not listed, and duplicate item ids are
    listed once. An empty benchmark produces no hits. All input rows and their other columns are preserved.
    """
    with intermediates(docs.sparkSession) as store:
        search = _BenchmarkSearch(docs, benchmark, window_words, slop, store)
        end = col("start") + col("length")
        prior_matches = (
            Window.partitionBy(*KEY)
            .orderBy("start", "length")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        new_hit_count = greatest(
            end - greatest("start", F.max(end).over(prior_matches)), lit(0)
        )
        hits = search.matches.filter("exact").select(*KEY, new_hit_count.alias("n_hit"))

        stats = document_lengths(search.postings).unionByName(
            hits, allowMissingColumns=True
        )
        stats = stats.unionByName(
            search.matches_by_item().select(*KEY, "item_id", "exact"),
            allowMissingColumns=True,
        )
        exact_items = collect_set(when(col("exact"), col("item_id")))
        aggregations = {
            "n_words": F.max("n_words").cast("bigint"),
            "n_hit": coalesce(F.sum("n_hit"), lit(0)),
            "items": sort_array(exact_items),
            "near_items": sort_array(array_except(collect_set("item_id"), exact_items)),
            "contaminated": count("n_hit") > 0,
        }
        metrics = materialize(stats.groupBy(*KEY).agg(*alias_columns(aggregations)))
    joined, result = join_results(docs, metrics)
    return with_result_columns(
        joined, docs.columns, {name: result[name] for name in aggregations}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop rows matched by :func:`find_benchmark_matches`. The rest, including null and empty texts, are unchanged."""
    with intermediates(docs.sparkSession) as store:
        matched = materialize(
            _BenchmarkSearch(docs, benchmark, window_words, slop, store)
            .matches.select(*KEY)
            .distinct()
        )
    joined, result = join_results(docs, matched)
    return with_result_columns(joined.filter(result.isNull()), docs.columns, {})
