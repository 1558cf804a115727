"""Weight of evidence (WOE) and information value (IV) of features against a 0/1 target.

A bin's WOE is ln(share of defaults / share of non-defaults), so positive values mean higher risk.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions.basis import right_closed_bin
from loanlens.functions.sqltext import number, all_not_null
from loanlens.operators.quantiles import (
    approximate_quantiles,
    collect_quantiles,
    equal_frequency_probabilities,
)
from loanlens.operators.scaling import Levels
from loanlens.runtime import collect_bounded, create_local_df
from loanlens.sources.stored import Stored

# Conventional IV thresholds for predictive strength.
_IV_STRENGTH_SQL = """CASE WHEN iv < 0.02 THEN 'too_low' WHEN iv < 0.1 THEN 'weak'
                    WHEN iv <= 0.3 THEN 'moderate' WHEN iv > 0.3 THEN 'strong' END"""


@dataclass(frozen=True)
class Evidence(Stored):
    """Class counts, WOE and IV term for one non-empty bin.

    The WOE is infinite if a class is missing from this bin, or ``None`` if missing from all bins.
    """

    bin: int
    defaults: int
    non_defaults: int
    woe: float | None
    iv_term: float | None


@dataclass(frozen=True)
class Coding(Stored):
    """Binning scheme and per-bin WOE statistics for one feature.

    With ``edges``, bins are right-closed and the outer bins are unbounded. With ``levels``,
    each level is a bin. With neither, the integer value itself is the bin index.
    """

    feature: str
    edges: list[float] | None = None
    levels: Levels | None = None
    evidence: Sequence[Evidence] = ()

    def bin(self) -> Column:
        """Return the bin index, or null if the value is null or the feature has no bins."""
        if self.levels is not None:
            return self.levels.index()
        if self.edges is None:
            return F.col(self.feature).cast("int")
        if len(self.edges) < 2:
            return F.lit(None).cast("int")
        return right_closed_bin(self.feature, self.edges[1:-1])

    def weight(self, unseen: float | None) -> Column:
        """Return the bin's WOE, or ``unseen`` if it had no training rows. Nulls stay null."""
        fallback = F.expr(f"IF({all_not_null(self.feature)}, {number(unseen)}, NULL)")
        if not self.evidence:
            return fallback
        woe_entries = ", ".join(
            f"{stats.bin}, {number(stats.woe)}" for stats in self.evidence
        )
        return F.coalesce(F.expr(f"map({woe_entries})")[self.bin()], fallback)


@dataclass(frozen=True)
class WoeEncoder(Stored):
    """WOE encoder for multiple features, fitted in shared passes over the data."""

    codings: list[Coding]

    @classmethod
    def fit(cls, df: DataFrame, target: str, bins: Mapping[str, int | None]) -> Self:
        """Fit each feature on the rows where both it and the target are non-null.

        ``bins`` maps each feature to its number of exact quantile bins, or to ``None`` if it is
        categorical. Duplicate bin edges are dropped.
        """
        labelled_df = df.filter(all_not_null(target))
        probs = {
            name: equal_frequency_probabilities(count)
            for name, count in bins.items()
            if count
        }
        quantiles = collect_quantiles(labelled_df, probs) if probs else {}
        dtypes = dict(df.dtypes)

        def build_coding(name: str) -> Coding:
            if name in quantiles:
                return Coding(name, edges=sorted(set(quantiles[name]) - {None}))
            if dtypes[name] in ("boolean", "tinyint", "smallint", "int"):
                return Coding(name)
            return Coding(name, levels=Levels.fit(labelled_df, name))

        return cls._count(labelled_df, target, [build_coding(name) for name in bins])

    @classmethod
    def fit_approximate(
        cls, df: DataFrame, target: str, bins: Mapping[str, int]
    ) -> Self:
        """Fit in fewer passes using approximate quantiles. Bin counts are still exact.

        Every edge is an observed value. Duplicate edges are kept and produce empty bins.
        """
        labelled_df = df.filter(all_not_null(target))
        probs = {
            name: equal_frequency_probabilities(count) for name, count in bins.items()
        }
        quantile_rows = approximate_quantiles(labelled_df, probs).collect()
        codings = [Coding(row.feature, edges=row.quantiles) for row in quantile_rows]
        return cls._count(labelled_df, target, codings) if codings else cls([])

    @classmethod
    def _count(
        cls, labelled_df: DataFrame, target: str, codings: Sequence[Coding]
    ) -> Self:
        bins = F.posexplode(F.array(*(coding.bin() for coding in codings))).alias(
            "slot", "bin"
        )
        counts_df = (
            labelled_df.select(F.col(target).alias("label"), bins)
            .filter(all_not_null("bin"))
            .groupBy("slot", "bin")
            .agg(F.expr("count_if(label = 1)"), F.expr("count_if(label = 0)"))
        )
        counts_by_slot: list[list] = [[] for _ in codings]
        for slot, *bin_counts in sorted(collect_bounded(counts_df, "bins")):
            counts_by_slot[slot].append(bin_counts)
        return cls(
            [
                replace(c, evidence=_compute_woe(counts))
                for c, counts in zip(codings, counts_by_slot)
            ]
        )

    def neutralized(self) -> Self:
        """Return a copy with WOE 0 for single-class bins, as scorecards need finite weights."""

        def ensure_finite(stats: Evidence) -> Evidence:
            return (
                stats
                if stats.defaults and stats.non_defaults
                else replace(stats, woe=0.0)
            )

        return type(self)(
            [
                replace(c, evidence=[*map(ensure_finite, c.evidence)])
                for c in self.codings
            ]
        )

    def transform(self, df: DataFrame, unseen: float | None = None) -> DataFrame:
        """Add ``<feature>_woe`` columns, using ``unseen`` for bins with no training rows."""
        return df.withColumns(
            {f"{c.feature}_woe": c.weight(unseen) for c in self.codings}
        )

    def table(self, spark: SparkSession, include_empty: bool = False) -> DataFrame:
        """Return one row per feature and bin, with its edges or level, counts, WOE and IV term."""
        rows = []
        for coding in self.codings:
            stats_by_bin = {stats.bin: stats for stats in coding.evidence}
            bin_ids = (
                range(len(coding.edges) - 1)
                if include_empty and coding.edges
                else stats_by_bin
            )
            for i in bin_ids:
                stats = stats_by_bin.get(i, Evidence(i, 0, 0, None, None))
                lower, upper = coding.edges[i : i + 2] if coding.edges else (None, None)
                level = str(coding.levels.values[i]) if coding.levels else None
                metrics = (stats.defaults, stats.non_defaults, stats.woe, stats.iv_term)
                rows.append((coding.feature, i, lower, upper, level, *metrics))
        return create_local_df(
            spark,
            rows,
            "feature string, bin int, lower_edge double, upper_edge double, level string, "
            "defaults bigint, non_defaults bigint, woe double, iv_term double",
        )

    def information_values(self, spark: SparkSession) -> DataFrame:
        """Return the IV, predictive strength and rank of each feature that has bins."""
        rank_window = Window.orderBy(F.desc_nulls_last("iv"), "feature")
        return (
            self.table(spark)
            .coalesce(1)
            .groupBy("feature")
            .agg(
                F.expr("sum(defaults + non_defaults) AS n"),
                F.expr("int(count(*)) AS n_bins"),
                F.expr("sum(iv_term) AS iv"),
            )
            .withColumns(
                {
                    "strength": F.expr(_IV_STRENGTH_SQL),
                    "iv_rank": F.row_number().over(rank_window),
                }
            )
        )


def _compute_woe(counts: Sequence[Sequence[int]]) -> list[Evidence]:
    """Compute WOE and IV terms from one feature's (bin, defaults, non-defaults) counts."""
    total_defaults = sum(defaults for _, defaults, _ in counts)
    total_non_defaults = sum(non_defaults for _, _, non_defaults in counts)
    evidence = []
    for index, defaults, non_defaults in counts:
        woe = iv_term = None
        if total_defaults and total_non_defaults:
            bad = defaults / total_defaults
            good = non_defaults / total_non_defaults
            woe = (
                math.log(bad / good)
                if bad and good
                else math.copysign(math.inf, bad - good)
            )
            iv_term = (bad - good) * woe
        evidence.append(Evidence(index, defaults, non_defaults, woe, iv_term))
    return evidence
