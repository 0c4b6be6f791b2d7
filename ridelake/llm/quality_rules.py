"""Document quality rules: two fixed thresholds, plus outlier detection per language and source.

Implemented entirely with DataFrame and SQL functions. Text statistics are computed per row, so the
text itself is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.batches import sanitize_text
from ridelake.llm.corpus import filter_preserving_columns
from ridelake.llm.robust_covariance import (
    chi_square_quantile,
    fit_ellipsoids,
    with_mahalanobis_distance,
)
from ridelake.operators.joins import join_dimension
from ridelake.workspace import store

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
COUNTS = (*BASE_COUNTS, "n_lines", "n_capitals", "n_nonletters")

# Maps each variance-stabilised statistic to its minimum standard deviation.
# Most clean texts have no symbols or repeats, so without this floor a single one would give an infinite distance.
_STATISTICS = {
    "ln((word_chars + 1) / (n_words + 1))": 0.10,
    "asin(sqrt(n_symbols / (word_chars + 1)))": 0.03,
    "asin(sqrt(n_nonletters / (word_chars + 1)))": 0.08,
    "asin(sqrt(n_capitals / (word_chars + 1)))": 0.08,
    "asin(sqrt(n_dup_lines / (n_lines + 1)))": 0.25,
    "asin(sqrt(n_repeat_words / (n_words + 1)))": 0.25,
}

_SPACE = r"\x20\x09-\x0D"
_WINDOW_WORDS = 3

# Low bits of an n-gram hash reserved for its position, enough to index every word of any Spark string.
_POSITION_BITS = 30


def measure(docs: DataFrame) -> DataFrame:
    """Add or replace the :data:`COUNTS` columns and ``text_hash`` for the full ``text``. Null counts as empty.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Of those,
    ``n_symbols`` counts ``#*$%&|<>``, ``n_capitals`` uppercase letters, and ``n_nonletters`` anything but
    letters and marks. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an
    earlier line. ``n_repeat_words`` counts words in a trigram that occurs more than once.
    """

    def build_counts(text: Column, words: Column, lines: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit("[#*$%&|<>]")),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _count_repeated_words(words),
            F.size(lines),
            F.regexp_count(text, F.lit(r"\p{Lu}")),
            F.regexp_count(text, F.lit(rf"[^\p{{L}}{_SPACE}\p{{M}}]")),
        )
        return F.struct(
            *(value.cast("long").alias(name) for name, value in zip(COUNTS, values))
        )

    def measure_text(text: Column) -> Column:
        words = F.regexp_extract_all(text, F.lit(f"[^{_SPACE}]+"), 0)
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
        return _evaluate_once(
            words,
            lambda words: _evaluate_once(
                lines, lambda lines: build_counts(text, words, lines)
            ),
        )

    count_cols = F.inline(F.array(_evaluate_once(sanitize_text("text"), measure_text)))
    return (
        docs.drop(*COUNTS)
        .withColumn("text_hash", F.xxhash64("text"))
        .select("*", count_cols)
    )


def apply_quality_rules(
    stats_df: DataFrame,
    confidence: float = 0.9999,
    support: float = 0.6,
    min_group_size: int = 30,
) -> DataFrame:
    """Add or replace ``base_failed``, ``distance`` and ``kept`` on the output of :func:`measure`.

    A document fails the base rules if it has fewer than 50 words (including null and empty text) or
    more than half of its words are in repeated trigrams. The rest are grouped by ``lang`` and ``source``,
    and a minimum covariance determinant estimate is fitted to the closest ``support`` fraction of each
    group. ``distance`` is the Mahalanobis distance from that estimate, or null if the base rules failed.
    A document is kept if it lies within the ``confidence`` ellipsoid of the fitted normal distribution.

    Identical texts and duplicate rows are deduplicated for fitting and get the same result. There is no
    maximum text length. Null is a valid language or source. Sources with fewer than ``min_group_size``
    texts in a language are pooled, and very small groups produce no outliers. Other columns are
    preserved, and empty input yields empty output.
    """
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    features_sql = ", ".join(
        f"{statistic} / {min_stddev}D" for statistic, min_stddev in _STATISTICS.items()
    )
    features_df = store(
        stats_df.drop("base_failed", "distance", "kept"), "measured"
    ).selectExpr(
        "struct(*) AS row",
        "text_hash",
        f"{base_failed} AS base_failed",
        f"array({features_sql}) AS vector",
        "to_json(array(string(lang), string(source))) AS own",
        "to_json(array(string(lang))) AS pool",
    )
    training_df = store(
        features_df.filter("NOT base_failed")
        .select("own", "pool", "text_hash", "vector")
        .distinct(),
        "texts",
    )
    large_sources = (
        training_df.groupBy("own").count().filter(F.col("count") >= min_group_size)
    )
    large_sources = store(
        large_sources.selectExpr("own", "own AS group"), "large-sources"
    )

    def assign_groups(df: DataFrame) -> DataFrame:
        joined_df = join_dimension(df, large_sources, ["own"], ["text_hash"])
        return joined_df.withColumns(
            {"group": F.coalesce("group", "pool"), "key": F.col("text_hash")}
        )

    ellipsoids = fit_ellipsoids(assign_groups(training_df), len(_STATISTICS), support)
    threshold = chi_square_quantile(confidence, len(_STATISTICS))
    return with_mahalanobis_distance(
        assign_groups(features_df), ellipsoids, len(_STATISTICS)
    ).selectExpr(
        "row.*",
        "base_failed",
        "if(base_failed, NULL, sqrt(squared_distance)) AS distance",
        f"NOT base_failed AND squared_distance <= {threshold}D AS kept",
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """Return the rows that pass :func:`apply_quality_rules`, with their original columns unchanged."""
    required_cols = ["text", "lang", "source"]
    return filter_preserving_columns(
        docs,
        required_cols,
        lambda df: apply_quality_rules(measure(df).drop("text")).filter("kept"),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, bound to a lambda variable so Spark does not re-evaluate it on every use."""
    return F.transform(F.array(value), func)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, in O(n log n) time.

    A cheap sort by hash narrows the n-grams to a few candidates, which are then sorted by their text
    to rule out hash collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def pack_hash_and_position(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), _POSITION_BITS) + start

    def resolve_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS), pack_hash_and_position
    )
    candidates = _entries_with_duplicate_keys(
        hashes, lambda entry: F.shiftright(entry, _POSITION_BITS)
    )
    duplicates = _entries_with_duplicate_keys(
        F.transform(candidates, resolve_ngram), lambda entry: entry["words"]
    )
    return F.when(
        F.size(words) > _WINDOW_WORDS,
        _evaluate_once(F.sort_array(duplicates["start"]), count_covered_words),
    ).otherwise(0)


def _entries_with_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. The key must be the entries' primary sort criterion."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(F.get(sorted_entries, i - 1)))
            | (key(entry) == key(F.get(sorted_entries, i + 1))),
        )

    return _evaluate_once(F.sort_array(entries), filter_adjacent_duplicates)
