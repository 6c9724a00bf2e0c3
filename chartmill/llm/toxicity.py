"""Score toxicity by compression distance.

One Zstandard dictionary is trained on toxic text and one on ordinary (non-toxic) text. The compression gain of a
document window is the number of bytes saved by adding the toxic dictionary to the ordinary one. Gains above a
calibrated threshold count as evidence, which isotonic regression maps to a probability.

Toxic documents consist mostly of common words, so dictionaries trained on full documents would differ mainly by
noise. Each is therefore trained only on discriminative words: the toxic dictionary on toxic marker words, and the
ordinary dictionary on benign words that resemble them.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from heapq import nsmallest
from itertools import zip_longest
from statistics import median_low

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_min,
    array_size,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    length,
    lit,
    log,
    pmod,
    posexplode,
    regexp_extract_all,
    substring,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_digest, xxh3_64_intdigest

from chartmill.llm.corpus import with_result_columns, null_to_empty
from chartmill.llm.python_steps import apply_text_udf, tokenize_words
from chartmill.operators.joins import lookup_join
from chartmill.scratch import Materializer, intermediates

WINDOW_BYTES = 256
WINDOW_OVERLAP = 28
# Consecutive windows per passage. Only the top-scoring passage counts, so a long text does not dilute a toxic one.
PASSAGE_WINDOWS = 16
# Candidate gain thresholds for calibration, in bytes.
THRESHOLDS = np.arange(9)
LEVELS_PER_DOUBLING = 4
# The compressor's minimum match length, also used as the word stem length.
MATCH_BYTES = 6
# Minimum ratio of a marker's frequency in toxic documents to its frequency in ordinary ones.
MARKER_LIFT = 8
# Size of the bottom-k MinHash sketch used to detect near-duplicates.
SKETCH_HASHES = 8

# The prefix makes every window compressible; otherwise it would be stored raw and show no gain. The suffix pads
# the end of the input, where the compressor does not search for matches.
_LEAD, _TAIL = b"\x01" * 32, bytes(range(2, 10))


def _join_with_checksums(words: Iterable[bytes], separator: bytes = b"") -> bytes:
    """Join words, appending a checksum to each so that a full-word match saves more than a partial match."""
    return separator.join([b" " + word + xxh3_64_digest(word) for word in words])


@dataclass(frozen=True)
class Dictionaries:
    """Raw contents of the two trained dictionaries."""

    toxic: bytes
    ordinary: bytes

    def __reduce__(self):
        return type(self), (self.toxic, self.ordinary)

    @cached_property
    def _compressors(self) -> list[Callable[[bytes], bytes]]:
        """Baseline and toxic compressors. The baseline zeroes the toxic dictionary, so other matches cost the same."""
        # This strategy and target length disable literal compression, so every matched byte is a byte saved.
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_FAST,
            target_length=1,
            min_match=MATCH_BYTES,
            window_log=20,
            hash_log=18,
        )
        compressors = []
        for prefix in (bytes(len(self.toxic)), self.toxic):
            zstd_dict = zstandard.ZstdCompressionDict(
                bytes(8) + prefix + self.ordinary, zstandard.DICT_TYPE_RAWCONTENT
            )
            zstd_dict.precompute_compress(compression_params=params)
            compressors.append(zstandard.ZstdCompressor(dict_data=zstd_dict).compress)
        return compressors

    def window_gains(self, text: str) -> np.ndarray:
        """Return the bytes saved by the toxic dictionary for each overlapping window of the text."""
        compress_baseline, compress_toxic = self._compressors
        data = _join_with_checksums(tokenize_words(text))
        starts = range(
            0, max(len(data) - WINDOW_OVERLAP, 1), WINDOW_BYTES - WINDOW_OVERLAP
        )
        windows = (
            _LEAD + data[start : start + WINDOW_BYTES] + _TAIL for start in starts
        )
        return np.array(
            [
                len(compress_baseline(window)) - len(compress_toxic(window))
                for window in windows
            ]
        )

    def evidence(self, text: str) -> np.ndarray:
        """Return the top-scoring passage's excess gain over each of the ``THRESHOLDS``, as a log-scale level."""
        excess = np.maximum(self.window_gains(text) - THRESHOLDS[:, None], 0)
        n_windows = min(excess.shape[1], PASSAGE_WINDOWS)
        totals = excess.cumsum(axis=1)
        totals[:, n_windows:] -= totals[:, :-n_windows].copy()
        return np.ceil(
            LEVELS_PER_DOUBLING * np.log2(1 + totals.max(axis=1) / math.sqrt(n_windows))
        ).astype(np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    """Trained dictionaries, the window gain threshold, and the fraction of toxic texts at each evidence level."""

    dictionaries: Dictionaries
    threshold: int
    levels: tuple[int, ...]
    shares: tuple[float, ...]

    def score(self, text: str) -> float:
        """Return the probability that the text is toxic."""
        return float(
            np.interp(
                self.dictionaries.evidence(text)[self.threshold],
                self.levels,
                self.shares,
            )
        )


def _extract_features(word: bytes) -> tuple[bytes, bytes]:
    """Return the full word and its stem, which are identical for short words."""
    full_word = word + b" "
    return full_word, full_word[:MATCH_BYTES]


def _summarize_text(text: str) -> dict:
    """Return a text's distinct words and a MinHash sketch of its word trigrams for near-duplicate detection."""
    words = tokenize_words(text)
    shingles = map(b" ".join, zip_longest(words, words[1:], words[2:], fillvalue=b""))
    min_hashes = nsmallest(SKETCH_HASHES, set(map(xxh3_64_intdigest, shingles))) or [0]
    return {
        "sketch": [value >> 1 for value in min_hashes],
        "words": b" ".join(dict.fromkeys(words)),
    }


def _with_duplicate_clusters(examples: DataFrame, store: Materializer) -> DataFrame:
    """Return each distinct example's label, ``words`` and near-duplicate cluster id (``family``).

    ``shared`` is true if the cluster may contain other examples.
    """
    summary_type = pa.struct({"sketch": pa.list_(pa.int64()), "words": pa.binary()})
    summary = apply_text_udf(
        examples.sparkSession, _summarize_text, "text", summary_type
    )
    summaries = store(
        examples.select("toxic", summary.alias("summary"))
        .select("toxic", "summary.*")
        .distinct()
    )
    keyed = summaries.withColumn("least", array_min("sketch"))
    groups = keyed.groupBy("toxic", "least").agg(
        F.min("sketch").alias("pivot"), count("*").alias("n_texts")
    )
    pivots = store(groups.filter("n_texts > 1").drop("n_texts"))
    joined = lookup_join(keyed, pivots, ["toxic", "least"], "left", spread_by=["words"])

    # One common phrase can produce the same minimum hash. A text with little other overlap is keyed by its own hash.
    diff = array_except("sketch", "pivot")
    cluster_id = xxhash64(
        "least", when(2 * array_size(diff) >= array_size("sketch"), array_min(diff))
    )
    return joined.select(
        "toxic",
        "words",
        cluster_id.alias("family"),
        col("pivot").isNotNull().alias("shared"),
    )


def _select_toxic_markers(texts: DataFrame, limit: int) -> set[bytes]:
    """Select up to ``limit`` words and stems most associated with toxicity by a likelihood-ratio test on all rows."""
    class_counts = dict(texts.groupBy("toxic").agg(count_distinct("family")).collect())
    n_toxic = class_counts.get(True, 0)
    n_ordinary = class_counts.get(False, 0)
    if not n_toxic or not n_ordinary:
        return set()
    words = regexp_extract_all(
        concat(col("words").cast("string"), lit(" ")), lit("[^ ]+ "), 0
    )
    tokenized = texts.withColumn("wholes", words.cast("array<binary>"))
    stems = transform("wholes", lambda word: substring(word, 1, MATCH_BYTES))
    # Cast to strings, because Spark compares binary array elements pairwise.
    features = array_distinct(concat("wholes", stems).cast("array<string>"))
    exploded = tokenized.select(
        "toxic", "family", "shared", explode(features).alias("feature")
    )
    # Count each feature once per cluster. A singleton's features are already distinct, so they skip that shuffle.
    deduplicated = exploded.filter(~col("shared")).union(
        exploded.filter("shared").distinct()
    )
    counts = deduplicated.groupBy("feature").agg(
        count_if("toxic").alias("toxic"), count("*").alias("all")
    )

    toxic = col("toxic")
    ordinary = col("all") - col("toxic")
    prior = n_toxic / (n_toxic + n_ordinary)
    log_ratio = toxic * log(toxic / col("all") / prior)
    log_ratio += ordinary * log(greatest(ordinary, lit(1)) / col("all") / (1 - prior))
    # Correct for multiple testing: on the order of a hundred features are tested per toxic document.
    is_significant = log_ratio > math.log(100 * n_toxic)
    markers = counts.filter(
        is_significant & (toxic / n_toxic > MARKER_LIFT * ordinary / n_ordinary)
    )
    top_markers = markers.orderBy(log_ratio.desc(), "feature").limit(limit)
    return {
        bytes(feature)
        for (feature,) in top_markers.select(col("feature").cast("binary")).collect()
    }


def _sample_by_class(texts: DataFrame, sample_bytes: int) -> dict[bool, list[bytes]]:
    """Sample whole documents by hash and return their words, about ``sample_bytes`` per class."""
    hashed = texts.select(
        "toxic",
        "words",
        xxhash64("words").alias("hash"),
        length("words").alias("n_bytes"),
    )
    totals = dict(
        hashed.drop("words")
        .distinct()
        .groupBy("toxic")
        .agg(F.sum(col("n_bytes") + 1))
        .collect()
    )
    class_bytes = when(col("toxic"), totals.get(True, 1)).otherwise(
        totals.get(False, 1)
    )
    sampled = hashed.filter(
        (pmod("hash", class_bytes) < sample_bytes) & (col("n_bytes") <= sample_bytes)
    )
    rows = sorted(sampled.select("hash", "toxic", "words").distinct().collect())
    return {
        label: [bytes(row.words) for row in rows if row.toxic == label]
        for label in (True, False)
    }


def _train_dictionary_content(
    docs: Sequence[bytes], predicate: Callable[[bytes], bool], max_bytes: int
) -> bytes:
    """Train a dictionary on the words that satisfy ``predicate`` and return it without its entropy tables."""
    # Separate words with a zero byte so the trainer does not learn incidental word order.
    samples = [
        sample
        for words in docs
        if (sample := _join_with_checksums(filter(predicate, words.split()), b"\0"))
    ]
    try:
        dictionary = zstandard.train_dictionary(
            max_bytes, samples, k=64, d=8, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so fall back to the raw samples.
        return b"\0".join(samples)[:max_bytes]
    # The content follows the three initial repeat offsets (RFC 8878, section 5).
    return dictionary.partition(np.array([1, 4, 8], "<u4").tobytes())[2]


def _train_dictionaries(
    texts: DataFrame, sample_bytes: int, dictionary_bytes: int
) -> Dictionaries:
    markers = _select_toxic_markers(texts, limit=dictionary_bytes // MATCH_BYTES)
    samples = _sample_by_class(texts, sample_bytes)

    def extract_ngrams(data: bytes) -> set[bytes]:
        return {
            data[start : start + MATCH_BYTES]
            for start in range(len(data) - MATCH_BYTES + 1)
        }

    def is_marker(word: bytes) -> bool:
        return not markers.isdisjoint(_extract_features(word))

    toxic_content = _train_dictionary_content(
        samples[True], is_marker, dictionary_bytes
    )
    toxic_ngrams = extract_ngrams(toxic_content)

    @cache
    def is_hard_negative(word: bytes) -> bool:
        return not is_marker(word) and not toxic_ngrams.isdisjoint(
            extract_ngrams(b" " + word)
        )

    return Dictionaries(
        toxic_content,
        _train_dictionary_content(samples[False], is_hard_negative, dictionary_bytes),
    )


def _fit_isotonic(
    histogram: Iterable[tuple[int, int, int]],
) -> tuple[float, dict[int, float]]:
    """Fit an isotonic regression to (level, toxic count, total count) rows.

    Returns the log loss and the fitted probabilities by level.
    """
    pools: list[tuple[int, int, int, int]] = []
    for level, n_toxic, n_total in sorted(histogram):
        low = level
        while pools and pools[-1][2] * n_total >= n_toxic * pools[-1][3]:
            low, _, prev_toxic, prev_total = pools.pop()
            n_toxic = n_toxic + prev_toxic
            n_total = n_total + prev_total
        pools.append((low, level, n_toxic, n_total))

    loss = 0.0
    probability = 0.0
    probabilities = {0: 0.0}
    for low, high, n_toxic, n_total in pools:
        probability = max(probability, (n_toxic + 0.5) / (n_total + 1))
        loss -= n_toxic * math.log(probability) + (n_total - n_toxic) * math.log(
            1 - probability
        )
        probabilities |= {low: probability, high: probability}
    return loss, probabilities


def _calibrate_model(dictionaries: Dictionaries, examples: DataFrame) -> ToxicityModel:
    """Select the threshold with the lowest loss on all examples. Only a few hundred histogram rows are collected."""
    evidence = apply_text_udf(
        examples.sparkSession, dictionaries.evidence, "text", pa.list_(pa.int32())
    )
    scored = examples.select("toxic", evidence.alias("evidence"))
    levels = scored.select("toxic", posexplode("evidence").alias("threshold", "level"))
    histogram = (
        levels.groupBy("threshold", "level")
        .agg(count_if("toxic"), count("*"))
        .collect()
    )
    fits = [
        _fit_isotonic(row[1:] for row in histogram if row.threshold == threshold)
        for threshold in THRESHOLDS
    ]
    min_loss = min(loss for loss, _ in fits)
    best_threshold = median_low(
        threshold for threshold, (loss, _) in enumerate(fits) if loss == min_loss
    )
    return ToxicityModel(
        dictionaries,
        best_threshold,
        *zip(*fits[best_threshold][1].items(), strict=True),
    )


def train_toxicity_model(
    labelled: DataFrame, sample_bytes: int = 8 << 20, dictionary_bytes: int = 64 << 10
) -> ToxicityModel:
    """Train a model on rows of ``text`` and ``toxic`` (boolean or 0/1).

    Each dictionary holds at most ``dictionary_bytes`` and is trained on a sample of about ``sample_bytes`` per
    class. If there are more toxic markers than fit in a dictionary, the most significant are used.
    Word counts, the threshold and the calibration use all rows. A text, its exact duplicates and most of its
    near-duplicates form a cluster in which each word counts once, so a heavily duplicated toxic text does not turn
    its entire vocabulary into markers.

    Unlabelled rows are ignored. If a class is missing, every text gets the same score: 0 if there are no
    examples, otherwise the smoothed fraction of toxic examples.
    """
    spark = labelled.sparkSession
    examples = labelled.select(
        null_to_empty("text").alias("text"), col("toxic").cast("boolean")
    ).dropna()
    with intermediates(spark) as store:
        examples = store(examples)
        texts = _with_duplicate_clusters(examples, store)
        return _calibrate_model(
            _train_dictionaries(texts, sample_bytes, dictionary_bytes), examples
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1, computed only from the full ``text``. Requires no shuffle.

    Null and empty texts have no evidence and get the lowest score. All rows and other columns are preserved.
    """
    return with_result_columns(
        docs,
        docs.columns,
        {"score": apply_text_udf(docs.sparkSession, model.score, "text", pa.float64())},
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, score_threshold: float
) -> DataFrame:
    """Return the rows, unchanged, whose :func:`score_toxicity` score is below ``score_threshold``."""
    return docs.filter(
        apply_text_udf(docs.sparkSession, model.score, "text", pa.float64())
        < score_threshold
    )
