"""Weak supervision for document quality: heuristic labellers vote, and a label model estimates their accuracies.

The label model follows Dawid and Skene (1979). Votes are conditionally independent given a document's latent class, and
each labeller has separate accuracies on good and bad documents. Expectation-maximisation estimates them from the
agreement between votes. It needs only the count of each vote pattern, and k labellers have at most 3^k patterns.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from blockflow.functions.expressions import let
from blockflow.llm.corpus import text_or_empty

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_LABELLERS = 12

# Per-class prior (pseudo-count and accuracy), used both as the initial estimate and for smoothing.
_PRIOR_VOTES, _PRIOR_ACCURACY = 4, 0.8
_MAX_ITERATIONS, _TOLERANCE = 1000, 1e-9


@dataclass(frozen=True)
class Labeller:
    """A labelling function that votes good for values in ``good``, bad outside ``tolerable``, and otherwise abstains.

    ``measure`` computes the value from the text and its array of words. The labeller abstains on a null value.
    """

    name: str
    measure: Callable[[Column, Column], Column]
    good: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self, value: Column) -> Column:
        """Return the vote for a value computed by ``measure``."""
        return (
            F.when(value.between(*self.good), GOOD)
            .when(~value.between(*self.tolerable), BAD)
            .otherwise(ABSTAIN)
        )


def _matches_per_word(
    pattern: str, min_words: int = 1
) -> Callable[[Column, Column], Column]:
    return lambda text, words: F.when(
        F.size(words) >= min_words, F.regexp_count(text, F.lit(pattern)) / F.size(words)
    )


def _vocabulary_growth(_: Column, words: Column) -> Column:
    """Compute Herdan's C: log(distinct words) / log(total words).

    Unlike the type-token ratio, it barely decreases with text length.
    """
    return F.try_divide(F.log(F.size(F.array_distinct(words))), F.log(F.size(words)))


def _repeated_word_ratio(_: Column, words: Column) -> Column:
    """Compute the fraction of words that are identical to the next word."""
    return F.try_divide(
        F.size(F.filter(words, lambda word, i: word == F.get(words, i + 1))),
        F.size(words),
    )


# Heuristics for detecting prose. They assume a cased script with space-separated words.
PROSE_LABELLERS = (
    Labeller(
        "symbols",
        _matches_per_word(r"[!#$%&*+<=>@^_{|}~]"),
        good=(0, 0.1),
        tolerable=(0, 0.25),
    ),
    Labeller(
        "plain_words",
        _matches_per_word(r" \p{Ll}++[.,;:]?+(?!\S)", 8),
        good=(0.55, 0.98),
        tolerable=(0.5, 0.995),
    ),
    Labeller(
        "function_words",
        _matches_per_word(r" \p{Ll}{1,3}+ \p{L}{4}", 30),
        good=(0.06, 0.5),
        tolerable=(0.03, 0.5),
    ),
    Labeller(
        "clauses",
        _matches_per_word(r"[.,;:?]\s\p{L}++ (?=\p{L})", 40),
        good=(0.04, 0.35),
        tolerable=(0.02, 0.45),
    ),
    Labeller(
        "sentences",
        _matches_per_word(r"[.?]\s\p{Lu}\p{Ll}*+ \p{Ll}", 80),
        good=(0.02, 0.3),
        tolerable=(0.01, 0.45),
    ),
    Labeller("vocabulary", _vocabulary_growth, good=(0.8, 1), tolerable=(0.7, 1)),
    Labeller("stutter", _repeated_word_ratio, good=(0, 0.05), tolerable=(0, 0.2)),
)


def votes(text: Column, labellers: Sequence[Labeller] = PROSE_LABELLERS) -> Column:
    """Return an array of each labeller's vote on ``text``. All vote bad if the text is null or has no words."""
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"give 1 to {MAX_LABELLERS} labellers")
    text = text_or_empty(text)

    def apply_labellers(words: Column) -> Column:
        vote_array = F.array(
            *[
                let(labeller.measure(text, words), labeller.vote)
                for labeller in labellers
            ]
        )
        return F.when(F.size(words) > 0, vote_array).otherwise(
            F.lit([BAD] * len(labellers))
        )

    return let(F.regexp_extract_all(text, F.lit(r"\S+"), 0), apply_labellers)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class LabelModel:
    """A Dawid-Skene model: the prior for the good class and each labeller's per-class accuracy when not abstaining."""

    share_good: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model to vote ``patterns`` weighted by ``counts``, using expectation-maximisation."""

        def estimate_accuracy(class_counts: np.ndarray, label: int) -> np.ndarray:
            n_correct = class_counts @ (patterns == label)
            n_votes = class_counts @ (patterns != ABSTAIN)
            return (n_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
                n_votes + _PRIOR_VOTES
            )

        model = cls(0.5, *np.full((2, patterns.shape[1]), _PRIOR_ACCURACY))
        posterior = model.posterior(patterns)
        for _ in range(_MAX_ITERATIONS):
            good_counts = counts * posterior
            model = cls(
                (good_counts.sum() + 1) / (counts.sum() + 2),
                estimate_accuracy(good_counts, GOOD),
                estimate_accuracy(counts - good_counts, BAD),
            )
            previous_posterior = posterior
            posterior = model.posterior(patterns)
            if np.abs(posterior - previous_posterior).max(initial=0) < _TOLERANCE:
                break
        return model

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a document is good, for each vote pattern."""
        sensitivity = self.accuracy_on_good
        specificity = self.accuracy_on_bad
        good_evidence = (patterns == GOOD) @ np.log(sensitivity / (1 - specificity))
        bad_evidence = (patterns == BAD) @ np.log(specificity / (1 - sensitivity))
        return sigmoid(
            math.log(self.share_good / (1 - self.share_good))
            + good_evidence
            - bad_evidence
        )
