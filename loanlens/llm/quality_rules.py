"""Quality rules with a guaranteed bound on the false rejection rate, in pure Spark SQL.

The cutoffs of all rules scale together over a fixed grid of levels, from lenient to strict. In
each stratum, every level gets an exact binomial test on labelled clean documents, with the null
hypothesis "this level rejects more than ``max_false_rejection`` of clean documents". Rejections
are monotonic in strictness, so fixed-sequence testing needs no correction across levels, and a
Bonferroni correction is applied across strata. With probability ``confidence``, the bound
therefore holds for all certified levels simultaneously, and any of them may be selected
(Angelopoulos et al., "Learn then Test"). The ``rung`` column holds the level; lower is stricter.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.distributions import beta_cdf
from loanlens.llm.columns import column, index_range, pin, sanitize_text
from loanlens.llm.scratch import ScratchSpace, ScratchTable

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
STRICTNESS_LEVELS = 50

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRule:
    """A SQL ratio of text metrics that is high for low-quality text, and its most lenient cutoff."""

    name: str
    ratio: str
    ceiling: float


RULES = (
    QualityRule("symbols_per_word", "try_divide(n_symbols, n_words)", 0.5),
    QualityRule("capital_share", "try_divide(n_capitals, word_chars)", 0.8),
    QualityRule("duplicate_line_share", "try_divide(n_dup_lines, n_lines)", 1.0),
    QualityRule("repeated_word_share", "try_divide(n_repeat_words, n_words)", 1.0),
    QualityRule("mean_word_length", "try_divide(word_chars, n_words)", 40.0),
)


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    stratum_col: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[QualityRule] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> tuple[DataFrame, DataFrame]:
    """Evaluate the rules on every document, and return the results and the calibrated cutoffs.

    Results have the id, ``stratum``, the columns of :func:`measure`, ``failed_rules`` and
    ``kept``. A document is kept unless it fails the base check or exceeds a cutoff of its stratum.
    The guarantee covers clean documents (label 1) that pass the base check. Strata with too few
    labels to certify any level are tested as one ``pooled`` stratum, and the guarantee applies to
    that pool. A stratum without labels or without a certified level gets only the base check.

    There is one result per input row, regardless of text length. Null and empty texts fail the
    base check, and null is treated as its own stratum. A value equal to its cutoff passes. Labels
    with a null id or value are ignored. Calibration deduplicates by id, using the lowest label and
    the worst-scoring text. Other columns are not read, and empty inputs give empty results.
    """
    scratch = ScratchSpace(docs.sparkSession, "quality-rules")
    input_df = docs.select(
        column(id_col).alias("id"),
        column(stratum_col).cast("string").alias("stratum"),
        sanitize_text(text_col).alias("text"),
    )
    metrics_df = scratch.store("measures", measure(input_df)).compact
    metrics_df = metrics_df.withColumn("stratum_key", F.xxhash64("stratum"))
    doc_labels_df = labels.groupBy(column(id_col).alias("id")).agg(
        (F.min(column(label_col)) == 1).alias("clean")
    )
    counts = scratch.store(
        "counts", _count_by_strictness(metrics_df, doc_labels_df.dropna(), rules)
    )
    cutoffs = scratch.store(
        "cutoffs", _calibrate_cutoffs(counts, max_false_rejection, 1 - confidence)
    )

    failed_rules = F.array(
        *(
            F.when(_strictest_passing_level(rule) > F.col("rung"), rule.name)
            for rule in rules
        )
    )
    joined_df = cutoffs.join_to(
        metrics_df.withColumnRenamed("stratum", "own"), ["stratum_key"], "left"
    )
    results_df = joined_df.select(
        F.col("id").alias(id_col),
        F.col("own").alias("stratum"),
        *(
            name
            for name in metrics_df.columns
            if name not in ("id", "stratum", "stratum_key")
        ),
        F.array_compact(failed_rules).alias("failed_rules"),
    ).withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    cutoff_cols = {
        rule.name: F.col("rung") * rule.ceiling / STRICTNESS_LEVELS for rule in rules
    }
    return results_df, cutoffs.df.withColumns(cutoff_cols).drop("stratum_key")


def measure(df: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` column with the metrics used by the rules.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines
    that duplicate an earlier one. ``n_repeat_words`` counts the words covered by trigrams that
    occur more than once. ``base_failed`` flags texts too short or repetitive to evaluate.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    passthrough_cols = [name for name in df.columns if name != "text"]
    df = pin(df, "words", F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0))
    df = pin(df, "windows", _sorted_trigrams(words))
    lines_df = df.withColumn(
        "lines", F.filter(F.split(text, "\n"), lambda x: x.rlike(_WORD_PATTERN))
    )
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return lines_df.select(
        *passthrough_cols,
        *(value.cast("bigint").alias(name) for name, value in metrics.items()),
    ).withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    n_trigrams = F.greatest(F.size(words) - 2, F.lit(0))
    shifted = (
        F.slice(words, i + 1, n_trigrams).alias(name) for i, name in enumerate("abc")
    )
    return F.sort_array(F.arrays_zip(*shifted, index_range(n_trigrams).alias("place")))


def _count_repeated_words(trigrams: Column) -> Column:
    def equals_next(i: Column) -> Column:
        current, following = trigrams[i], trigrams[i + 1]
        return (
            (current.c == following.c)
            & (current.b == following.b)
            & (current.a == following.a)
        )

    def get_word_positions(i: Column) -> Column:
        return F.array(
            *(trigrams[i + j].place + offset for j in (0, 1) for offset in range(3))
        )

    duplicate_indices = F.filter(index_range(F.size(trigrams) - 1), equals_next)
    return F.size(
        F.array_distinct(F.flatten(F.transform(duplicate_indices, get_word_positions)))
    )


def _strictest_passing_level(rule: QualityRule) -> Column:
    """Return the strictest passing level; level r has cutoff ``ceiling * r / STRICTNESS_LEVELS``."""
    level = F.ceil(
        F.coalesce(F.expr(rule.ratio), F.lit(0.0)) * (STRICTNESS_LEVELS / rule.ceiling)
        - 1e-9
    )
    return F.least(level, F.lit(STRICTNESS_LEVELS + 1))


def _count_by_strictness(
    metrics_df: DataFrame, labels: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    """Count labelled clean and junk documents that pass the base check, by stratum and severity."""
    severity = F.greatest(F.lit(1), *map(_strictest_passing_level, rules))
    return (
        metrics_df.filter("NOT base_failed")
        .groupBy("id", "stratum_key", "stratum")
        .agg(F.max(severity).alias("severity"))
        .join(labels, "id")
        .groupBy("stratum_key", "stratum", "severity")
        .agg(
            F.count_if("clean").alias("clean"),
            F.count_if(~F.col("clean")).alias("junk"),
        )
    )


def _calibrate_cutoffs(
    counts: ScratchTable, max_false_rejection: float, alpha: float
) -> DataFrame:
    """Select the certified level with the fewest errors per stratum, or the most lenient if tied."""
    stratum_alpha = alpha / max(
        counts.compact.select("stratum_key").distinct().count(), 1
    )
    min_clean_docs = math.log(stratum_alpha) / math.log1p(-max_false_rejection)
    is_pooled = F.sum("clean").over(Window.partitionBy("stratum_key")) < min_clean_docs
    grouped_df = counts.compact.withColumn("pooled", is_pooled).withColumn(
        "group", F.when(F.col("pooled"), 0).otherwise(F.col("stratum_key"))
    )

    is_rejected = (F.col("severity") > F.col("rung")).cast("int")
    n, k = F.col("n_clean"), F.col("n_clean_rejected")
    candidates_df = (
        grouped_df.withColumn(
            "rung", F.explode(F.sequence(F.lit(1), F.lit(STRICTNESS_LEVELS)))
        )
        .groupBy("pooled", "group", "rung")
        .agg(
            F.sum("clean").alias("n_clean"),
            F.sum(F.col("clean") * is_rejected).alias("n_clean_rejected"),
            F.sum(F.col("junk") * (1 - is_rejected)).alias("n_junk_kept"),
        )
        .withColumn(
            "p_value",
            F.when(k < n, beta_cdf(F.lit(1 - max_false_rejection), n - k, k + 1)),
        )
    )
    sort_key = F.struct(k + F.col("n_junk_kept"), -F.col("rung"))
    level_stats = F.struct(
        "rung", "n_clean", "n_clean_rejected", "n_junk_kept", "p_value"
    )
    best_levels_df = (
        candidates_df.filter(F.col("p_value") <= stratum_alpha)
        .groupBy("pooled", "group")
        .agg(F.min_by(level_stats, sort_key).alias("choice"))
    )
    strata_df = grouped_df.select(
        "stratum_key", "stratum", "pooled", "group"
    ).distinct()
    return strata_df.join(best_levels_df, ["pooled", "group"]).select(
        "stratum_key", "stratum", "pooled", "choice.*"
    )
