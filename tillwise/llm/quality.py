"""Quality filters with thresholds fitted to the corpus, per language and source.

Values that indicate low quality in prose are normal in source code, and German words are longer
than English ones. Each signal therefore gets interquartile range (IQR) fences from the document's
own group. The quartiles come from mergeable quantile sketches: every task sketches its rows, and
the per-source sketches are merged into language and corpus sketches. Evaluating the rules scans
the texts once and never shuffles them. All logic is in Spark SQL expressions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm import sketches
from tillwise.llm.documents import (
    replace_key_with_doc_id,
    document_key,
    text_or_empty,
    exclude_documents,
)
from tillwise.llm.expressions import WHITE_SPACE, let, split_words
from tillwise.sources.scratch import materialize

SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 3
# Grouping level as a bitmask: one bit each for source and language, set when it is rolled up.
SOURCE, LANGUAGE, CORPUS = 0, 1, 3


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts from ``compute_text_metrics``.

    ``least_spread`` is a floor on the IQR. Most documents in a group score exactly zero on
    several signals, and a single symbol must not make a document an outlier.
    """

    name: str
    count: str
    per: str
    least_spread: float
    is_two_sided: bool = False

    def value(self) -> Column:
        return F.try_divide(self.count, self.per)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the base rule and the outlier fences.

    A fence lies ``fence_width`` IQRs beyond a quartile. A source with fewer than
    ``min_group_size`` documents in a language falls back to that language's fences, and a language
    below that size to the corpus fences. Quartiles have a relative error of up to ``sketch_error``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence_width: float = 4.0
    min_group_size: int = 30
    sketch_error: float = 0.005
    signals: tuple[QualitySignal, ...] = (
        QualitySignal("word_length", "word_chars", "n_words", 0.5, is_two_sided=True),
        QualitySignal("symbols", "n_symbols", "n_words", 0.04),
        QualitySignal("capitals", "n_capitals", "word_chars", 0.06),
        QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.1),
        QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.1),
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each row's ``doc_id``, the ``compute_text_metrics`` columns and the rule results.

    ``base_failed`` flags too few words or too many repeated ones, including null or empty texts.
    ``outliers`` lists the signals outside their fences, which are inclusive. ``kept`` is true if
    neither applies. A null language or source forms its own group, and duplicate rows each count
    towards the quartiles. See the ``documents`` module for how other dirty rows are handled.
    """
    return replace_key_with_doc_id(_evaluate_rules(docs, rules))


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``assess_quality``, unchanged.

    A document listed under several languages or sources must pass under each.
    """
    rejected = _evaluate_rules(docs, rules).filter(~F.col("kept"))
    return exclude_documents(docs, materialize(rejected.select("document").distinct()))


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's ``document``, ``lang`` and ``source`` with the counts the signals use.

    Words are delimited by ASCII whitespace, and ``word_chars`` is their total length.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier one.
    ``n_repeat_words`` counts the words covered by any word trigram that occurs more than once.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    group_cols = [F.col(name).cast("string") for name in ("lang", "source")]
    non_blank = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(words, _count_repeated_words),
    }
    return (
        docs.select(
            document_key().alias("document"), *group_cols, text_or_empty().alias("text")
        )
        .withColumns({"words": split_words(text), "lines": non_blank})
        .withColumns({name: count.cast("bigint") for name, count in counts.items()})
        .drop("text", "words", "lines")
    )


def fit_fences(metrics: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``(level, lang, source, n_documents, fences)``, fitted on all non-blank documents.

    ``level`` is ``SOURCE`` for a source within a language, ``LANGUAGE`` or ``CORPUS``.
    ``fences`` holds the ``(low, high)`` bounds of each signal.
    """
    group_cols = ["level", "lang", "source"]
    quartiles = sketches.estimate_quantiles(
        _sketch_signals(metrics, rules), [*group_cols, "signal"], lower=0.25, upper=0.75
    )

    def build_fence(signal: QualitySignal) -> Column:
        lower, upper = F.col("lower"), F.col("upper")
        margin = rules.fence_width * F.greatest(
            upper - lower, F.lit(signal.least_spread)
        )
        low = lower - margin if signal.is_two_sided else F.lit(0.0)
        bounds = F.struct(low.alias("low"), (upper + margin).alias("high"))
        return F.max(F.when(F.col("signal") == signal.name, bounds)).alias(signal.name)

    return quartiles.groupBy(group_cols).agg(
        F.max("n").alias("n_documents"),
        F.struct(*map(build_fence, rules.signals)).alias("fences"),
    )


def _sketch_signals(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Build a quantile sketch for each ``(level, lang, source, signal)``."""
    values = (
        metrics.filter(F.col("n_words") > 0)
        .select(
            "lang",
            "source",
            *[signal.value().alias(signal.name) for signal in rules.signals],
        )
        .unpivot(["lang", "source"], None, "signal", "value")
    )
    source_sketches = materialize(
        sketches.build_sketches(
            values, ["lang", "source", "signal"], F.col("value"), rules.sketch_error
        )
    )
    all_sketches = source_sketches.withColumn("level", F.lit(SOURCE))
    for level, key in {LANGUAGE: ["lang", "signal"], CORPUS: ["signal"]}.items():
        rolled_up = sketches.merge_sketches(source_sketches, key).withColumn(
            "level", F.lit(level)
        )
        all_sketches = all_sketches.unionByName(rolled_up, allowMissingColumns=True)
    return all_sketches


def _evaluate_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    metrics = materialize(compute_text_metrics(docs))
    metrics_with_fences = _with_fences(
        metrics, materialize(fit_fences(metrics, rules)), rules
    )

    def label_outlier(signal: QualitySignal) -> Column:
        fence = F.col("fences")[signal.name]
        return F.when(~signal.value().between(fence["low"], fence["high"]), signal.name)

    too_short = F.col("n_words") < rules.min_words
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return metrics_with_fences.select(
        *metrics.columns,
        (too_short | too_repetitive).alias("base_failed"),
        F.array_compact(F.array(*map(label_outlier, rules.signals))).alias("outliers"),
    ).withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))


def _with_fences(
    metrics: DataFrame, fences: DataFrame, rules: QualityRules
) -> DataFrame:
    """Join each row to the ``fences`` of its most specific group that is large enough."""
    eligible = F.when(F.col("n_documents") >= rules.min_group_size, F.col("fences"))
    level = F.col("level")
    corpus_fences = fences.filter(level == CORPUS).select("fences").scalar()
    lang_fences = (
        fences.filter(level == LANGUAGE)
        .select("lang", eligible)
        .toDF("language", "wider")
    )
    group_key = F.struct("lang", "source").alias("group")
    resolved_fences = (
        fences.filter(level == SOURCE)
        .join(lang_fences, F.col("lang").eqNullSafe(F.col("language")))
        .select(group_key, F.coalesce(eligible, "wider", corpus_fences).alias("fences"))
    )
    return metrics.select("*", group_key).join(
        materialize(resolved_fences), "group", "left"
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are sorted by a 32-bit hash, and only the few that share a hash are compared by text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    candidates = _filter_duplicates_by_key(
        F.transform(starts, pack_hash_and_start), lambda x: F.shiftright(x, 32)
    )
    duplicates = _filter_duplicates_by_key(
        F.transform(candidates, unpack_ngram), lambda x: x["words"]
    )
    covered = F.transform(
        duplicates["start"], lambda pos: F.sequence(pos, pos + REPEAT_WINDOW - 1)
    )
    n_covered = F.size(F.array_distinct(F.flatten(covered)))
    return F.when(F.size(words) > REPEAT_WINDOW, n_covered).otherwise(0)


def _filter_duplicates_by_key(
    elements: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements with a duplicate ``key``. Their natural sort order must follow it."""

    def keep_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda x, i: (key(x) == key(F.get(ordered, i - 1)))
            | (key(x) == key(F.get(ordered, i + 1))),
        )

    return let(F.sort_array(elements), keep_adjacent_duplicates)
