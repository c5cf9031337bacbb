"""Quality rules with adaptive thresholds per language and source.

Typical values vary by group: German has long words, and source code has many symbols. Instead of
using fixed cutoffs, each document is checked against outlier bounds derived from its group's
interquantile range. Unlike percentile trimming, this drops nothing from a group without outliers.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    greatest,
    lit,
    max_by,
    size,
    stack,
    struct,
    try_divide,
    when,
)

from paytally.llm.filters import sketches
from paytally.llm.support.tables import scratch
from paytally.llm.support.tasks import text_udf, utf8_bytes
from paytally.llm.support.words import WordRule, window_coverage_mask
from paytally.operators.joins import join_lookup
from paytally.storage.shared import checkpoint_reliably

_WORD_RULE = WordRule()
_REPEAT_WINDOW = 3
_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
]
_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two count columns, used to detect outlier documents.

    Attributes:
        least_spread: minimum spread, used for groups whose values barely vary.
        two_sided: whether low values are also flagged as outliers.
    """

    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        """The ratio, or null if the text has no words."""
        return try_divide(self.numerator, self.denominator)


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 1.0, two_sided=True),
    "symbols": QualitySignal("n_symbols", "n_words", 0.05),
    "repeated_lines": QualitySignal("n_dup_lines", "n_lines", 0.2),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", 0.2),
}


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the base rules and the outlier bounds.

    Attributes:
        min_words, max_repeated_percent: base rule thresholds, applied to every group.
        bulk: the lower and upper quantiles that define a group's normal range.
        reach: how far the bounds extend beyond those quantiles, as a multiple of that range.
        min_documents: minimum sample size. A smaller source falls back to the merged sketch of its
            language, and a smaller language to that of the corpus.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    bulk: tuple[float, float] = (0.15, 0.85)
    reach: float = 2.0
    min_documents: int = 100
    signals: Mapping[str, QualitySignal] = field(default_factory=SIGNALS.copy)


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the counts, ``base_failed``, ``kept`` and ``outlying`` for each row.

    ``outlying`` lists the signals that are out of bounds; bounds are inclusive. The counts are:

    - ``n_words``: words split on ASCII whitespace, with ``word_chars`` as their total code points;
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by trigrams that occur more than once in the text.

    Null or empty text has all-zero counts and fails the base rules. A null ``lang`` or ``source``
    forms its own group. Every row contributes to the bounds, including duplicates and rows with
    null or duplicate ids. Empty input produces no rows, and other columns are ignored.
    """
    counts_df = checkpoint_reliably(_with_counts(documents, col("doc_id")))
    result_columns = "base_failed", "kept", "outlying"
    return (
        _apply_quality_rules(counts_df, rules)
        .select("doc_id", *_COUNT_COLUMNS, *result_columns)
        .drop("n_lines")
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns.

    Counts are computed twice, for the bounds and for filtering, to avoid storing or shuffling text.
    """
    counts_df = _with_counts(documents, struct("*").alias("document"))
    return _apply_quality_rules(counts_df, rules).filter("kept").select("document.*")


def _count(texts: Sequence[bytes]) -> Iterator[tuple[int, ...]]:
    words = _WORD_RULE.split(texts)
    window_ids = words.window_ids(_REPEAT_WINDOW, per_text=True)
    is_repeated = (window_ids >= 0) & (np.bincount(window_ids + 1)[window_ids + 1] > 1)
    repeated_counts = words.sums(window_coverage_mask(is_repeated, _REPEAT_WINDOW))
    word_bytes = words.sums(words.stops - words.starts)
    for text, n_words, n_bytes, n_repeated in zip(
        texts, words.counts, word_bytes, repeated_counts
    ):
        lines = [line for line in text.split(b"\n") if line.strip()]
        n_continuation_bytes = len(text) - len(
            text.translate(None, _CONTINUATION_BYTES)
        )
        n_symbols = len(text) - len(text.translate(None, _SYMBOLS))
        n_dup_lines = len(lines) - len(set(lines))
        yield n_words, n_bytes - n_continuation_bytes, n_symbols, n_dup_lines, n_repeated, len(
            lines
        )


def _with_counts(documents: DataFrame, passthrough_column: Column) -> DataFrame:
    count_udf = text_udf(
        documents.sparkSession,
        _count,
        ", ".join(f"{name} long" for name in _COUNT_COLUMNS),
    )
    group = struct("lang", "source").alias("group")
    counts_df = documents.select(
        passthrough_column, group, count_udf(utf8_bytes()).alias("counts")
    )
    return counts_df.select("*", "counts.*").drop("counts")


def _compute_outlier_bounds(counts_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the ``<signal>_low`` and ``<signal>_high`` bounds for each ``group``."""
    stack_args = [
        arg
        for name, signal in rules.signals.items()
        for arg in (lit(name), signal.value)
    ]
    signal_values = counts_df.filter(col("n_words") > 0).select(
        "group", stack(lit(len(rules.signals)), *stack_args).alias("signal", "value")
    )
    # Each group rolls up into three pools: corpus, language and itself. Longer keys are more specific.
    group_key = array(
        col("group.lang").cast("string"), col("group.source").cast("string")
    )
    pools = explode(array(*[F.slice(group_key, 1, length) for length in range(3)]))

    with scratch(counts_df.sparkSession) as save:
        group_sketches = save(
            sketches.sketch(signal_values, ["group", "signal"], "value")
        )
        pool_sketches = sketches.merge_sketches(
            group_sketches.withColumn("pool", pools), ["pool", "signal"]
        )
        probabilities = dict(zip(("low", "high"), rules.bulk))
        quantiles = sketches.quantiles(pool_sketches, ["pool", "signal"], probabilities)
        eligible_pools = save(
            quantiles.filter(
                (col("count") >= rules.min_documents) | (size("pool") == 0)
            )
        )
        groups = group_sketches.select("group").distinct()
        candidates = join_lookup(
            groups.withColumn("pool", pools), eligible_pools, ["pool"]
        )
        bounds = [
            bound
            for signal_name in rules.signals
            for bound in _closest_bounds(signal_name, rules)
        ]
        return checkpoint_reliably(candidates.groupBy("group").agg(*bounds))


def _closest_bounds(signal_name: str, rules: QualityRules) -> list[Column]:
    low, high = col("low"), col("high")
    margin = rules.reach * greatest(
        high - low, lit(rules.signals[signal_name].least_spread)
    )
    specificity = when(col("signal") == signal_name, size("pool"))
    return [
        max_by(low - margin, specificity).alias(f"{signal_name}_low"),
        max_by(high + margin, specificity).alias(f"{signal_name}_high"),
    ]


def _apply_quality_rules(counts_df: DataFrame, rules: QualityRules) -> DataFrame:
    def label_outlier(name: str, signal: QualitySignal) -> Column:
        too_low = lit(signal.two_sided) & (signal.value < col(f"{name}_low"))
        return when(too_low | (signal.value > col(f"{name}_high")), name)

    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    outlier_signals = array_compact(
        array(*[label_outlier(*item) for item in rules.signals.items()])
    )
    passed = ~base_failed & (size(outlier_signals) == 0)
    with_bounds = join_lookup(
        counts_df, _compute_outlier_bounds(counts_df, rules), ["group"], "left"
    )
    return with_bounds.withColumns(
        {"base_failed": base_failed, "kept": passed, "outlying": outlier_signals}
    )
