"""Text quality labelling functions, and a model that learns their accuracies without ground truth."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from loanlens.llm.word_traits import WordFeatures
from loanlens.sources.stored import Stored

CLEAN, ABSTAIN, JUNK = 1, 0, -1

MAX_ITERATIONS = 1000
TOLERANCE = 1e-9

# Pseudo-counts of correct and incorrect votes. They identify which class is junk, and keep the
# estimates defined when a corpus contains only one class.
_PRIOR_ON_CLEAN = (19.0, 1.0)
_PRIOR_ON_JUNK = (3.0, 3.0)


@dataclass(frozen=True)
class LabellingFunction:
    """Thresholds a metric that is high for junk. Abstains between thresholds and on short texts."""

    name: str
    measure: Callable[[WordFeatures], np.ndarray]
    clean_below: float
    junk_above: float
    min_words: int = 5

    def vote(self, features: WordFeatures) -> np.ndarray:
        """Return ``CLEAN``, ``ABSTAIN`` or ``JUNK`` for each text."""
        metric = self.measure(features)
        conditions = [
            features.n_words < self.min_words,
            metric < self.clean_below,
            metric > self.junk_above,
        ]
        return np.select(conditions, [ABSTAIN, CLEAN, JUNK], ABSTAIN).astype(np.int8)


def _non_prose_ratio(t: WordFeatures) -> np.ndarray:
    return t.share(
        (t.symbols + t.digits > 0) | (t.punctuation > 2) | t.shouted | (t.letters == 0)
    )


def _non_letter_ratio(t: WordFeatures) -> np.ndarray:
    return 1 - t.words.totals(t.letters) / np.maximum(t.words.totals(t.length), 1)


def _non_short_word_ratio(t: WordFeatures) -> np.ndarray:
    return 1 - t.share((t.letters == t.length) & (t.length <= 3) & ~t.shouted)


def _heaps_exponent_deficit(t: WordFeatures) -> np.ndarray:
    """Return 1 minus the Heaps' law exponent, which is nearly independent of text length."""
    n_distinct = t.share_of_places(t.word_gaps == 0) * t.n_words
    return 1 - np.log(np.maximum(n_distinct, 1)) / np.log(np.maximum(t.n_words, 2))


def _local_repetition_ratio(t: WordFeatures) -> np.ndarray:
    return t.share_of_places((t.word_gaps == 1) | (t.word_gaps == 2))


LABELLING_FUNCTIONS = (
    LabellingFunction("unlike_prose", _non_prose_ratio, 0.2, 0.35),
    LabellingFunction("symbols", lambda t: t.share(t.symbols > 0), 0.05, 0.25),
    LabellingFunction("non_letters", _non_letter_ratio, 0.12, 0.22, min_words=20),
    LabellingFunction(
        "letterless_words", lambda t: t.share(t.letters == 0), 0.1, 0.3, min_words=20
    ),
    LabellingFunction(
        "piled_marks", lambda t: t.share(t.symbols + t.punctuation > 1), 0.1, 0.3
    ),
    LabellingFunction("shouting", lambda t: t.share(t.shouted), 0.1, 0.4),
    LabellingFunction(
        "no_function_words", _non_short_word_ratio, 0.88, 0.95, min_words=40
    ),
    LabellingFunction("stutter", _local_repetition_ratio, 0.08, 0.25, min_words=10),
    LabellingFunction(
        "repeated_phrases", lambda t: t.share_of_places(t.phrase_gaps > 0), 0.2, 0.5, 10
    ),
    LabellingFunction(
        "narrow_vocabulary", _heaps_exponent_deficit, 0.2, 0.3, min_words=20
    ),
)


def apply_labelling_functions(
    features: WordFeatures, labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS
) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labelling function."""
    return np.stack([labeller.vote(features) for labeller in labellers], axis=1)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class LabelModel(Stored):
    """A Dawid-Skene model: labellers are conditionally independent, with per-class error rates."""

    clean_share: float
    accuracy_on_clean: list[float]
    accuracy_on_junk: list[float]
    converged: bool

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Run expectation-maximisation on the distinct vote patterns and their counts."""
        p_clean = 1.0 - (patterns == JUNK).any(axis=1)
        for _ in range(MAX_ITERATIONS):
            previous = p_clean
            p_clean = cls._maximise(
                patterns, counts, p_clean, converged=False
            ).posterior(patterns)
            if converged := bool(np.abs(p_clean - previous).max(initial=0) < TOLERANCE):
                break
        return cls._maximise(patterns, counts, p_clean, converged)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each text is clean, given its votes."""
        clean_accuracy = np.array(self.accuracy_on_clean)
        junk_accuracy = np.array(self.accuracy_on_junk)
        return logistic(
            np.log(self.clean_share / (1 - self.clean_share))
            + (votes == CLEAN) @ np.log(clean_accuracy / (1 - junk_accuracy))
            + (votes == JUNK) @ np.log((1 - clean_accuracy) / junk_accuracy)
        )

    @classmethod
    def _maximise(
        cls,
        patterns: np.ndarray,
        counts: np.ndarray,
        p_clean: np.ndarray,
        converged: bool,
    ) -> "LabelModel":
        def estimate_accuracy(
            weights: np.ndarray, true_label: int, prior: tuple[float, float]
        ) -> list[float]:
            n_correct = weights @ (patterns == true_label)
            n_votes = weights @ (patterns != ABSTAIN)
            return ((n_correct + prior[0]) / (n_votes + sum(prior))).tolist()

        return cls(
            float((counts @ p_clean + 2) / (counts.sum() + 3)),
            estimate_accuracy(counts * p_clean, CLEAN, _PRIOR_ON_CLEAN),
            estimate_accuracy(counts * (1 - p_clean), JUNK, _PRIOR_ON_JUNK),
            converged,
        )
