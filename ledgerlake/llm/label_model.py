"""Weak supervision: estimate the accuracy of rules that vote or abstain, without labelled data.

Implements the two-class Dawid-Skene (1979) model. Rule votes are conditionally independent given
a document's true quality, and each rule has separate accuracies on good and bad documents.
Abstentions contribute no evidence.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

GOOD, ABSTAIN, BAD = 1, 0, -1

# Priors, weighted as this many documents. There are many kinds of low-quality text, so a rule is
# expected to pass nearly all good documents but to catch only some bad ones.
_PRIOR_PSEUDO_COUNT = 20
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_BAD = 0.3
# This lower bound prevents label switching when most of the corpus is low quality.
_MIN_ACCURACY_ON_GOOD = 0.9


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's accuracy on good and bad documents."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        pattern_counts: Mapping[tuple[int, ...], int],
        n_rules: int,
        max_iterations: int = 200,
    ) -> LabelModel:
        """Fit the model by expectation-maximisation on the document count per vote pattern."""
        model = cls._estimate([], n_rules)
        for _ in range(max_iterations):
            probs = map(model.probability, pattern_counts)
            expected_counts = [
                (votes, count * prob, count * (1 - prob))
                for (votes, count), prob in zip(pattern_counts.items(), probs)
            ]
            previous, model = model, cls._estimate(expected_counts, n_rules)
            if (
                max(abs(a - b) for a, b in zip(previous._values(), model._values()))
                < 1e-7
            ):
                break
        return model

    @classmethod
    def _estimate(
        cls,
        expected_counts: Sequence[tuple[tuple[int, ...], float, float]],
        n_rules: int,
    ) -> LabelModel:
        """Return the MAP estimate from the expected good and bad counts per pattern (M-step)."""
        on_good, on_bad = [], []
        for rule in range(n_rules):
            good, bad = (dict.fromkeys((GOOD, ABSTAIN, BAD), 0.0) for _ in range(2))
            for votes, good_count, bad_count in expected_counts:
                good[votes[rule]] += good_count
                bad[votes[rule]] += bad_count
            on_good.append(
                max(
                    _smoothed_rate(good[GOOD], good[BAD], _PRIOR_ON_GOOD),
                    _MIN_ACCURACY_ON_GOOD,
                )
            )
            # Clamp so that a vote can be uninformative but never evidence for the opposite class.
            on_bad.append(
                max(_smoothed_rate(bad[BAD], bad[GOOD], _PRIOR_ON_BAD), 1 - on_good[-1])
            )
        class_totals = (sum(row[index] for row in expected_counts) for index in (1, 2))
        return cls(
            _smoothed_rate(*class_totals, _PRIOR_GOOD_SHARE),
            tuple(on_good),
            tuple(on_bad),
        )

    def _values(self) -> tuple[float, ...]:
        return (self.good_share, *self.on_good, *self.on_bad)

    def _evidence(self, rule: int, vote: int) -> float:
        """Return a vote's log-likelihood ratio, which is added to the log odds of being good."""
        if vote == GOOD:
            return log(self.on_good[rule] / (1 - self.on_bad[rule]))
        return log((1 - self.on_good[rule]) / self.on_bad[rule]) if vote == BAD else 0.0

    def probability(self, votes: Sequence[int]) -> float:
        """Return the posterior probability that a document with these votes is good."""
        evidence = sum(self._evidence(rule, vote) for rule, vote in enumerate(votes))
        return 1 / (1 + exp(-evidence) * (1 - self.good_share) / self.good_share)

    def posterior(self, votes: Column) -> Column:
        """Return :meth:`probability` as a column expression over an array of votes."""
        evidence = lit(0.0)
        for rule in range(len(self.on_good)):
            evidence_by_vote = lit(
                [self._evidence(rule, vote) for vote in (BAD, ABSTAIN, GOOD)]
            )
            evidence += evidence_by_vote[votes[rule] - BAD]
        return 1 / (1 + F.exp(-evidence) * (1 - self.good_share) / self.good_share)


def _smoothed_rate(hits: float, misses: float, prior: float) -> float:
    return (hits + prior * _PRIOR_PSEUDO_COUNT) / (hits + misses + _PRIOR_PSEUDO_COUNT)
