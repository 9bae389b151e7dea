"""Unsupervised match scoring with the Fellegi-Sunter model, fitted by expectation-maximization.

Pairs with the same pattern of agreeing, disagreeing and missing fields are equivalent to the model.
Spark counts the patterns (at most 81) once, and EM iterates over those counts instead of the pairs.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubwright.functions.hashing import normalized
from hubwright.identity.candidates import CONTACT_ATTRIBUTES, PAIR_COLUMNS, agree
from hubwright.sources.tables import create_local_dataframe

WEIGHT_ATTRIBUTES = (*CONTACT_ATTRIBUTES, "lead_name")
FIELDS = (*CONTACT_ATTRIBUTES, "name")
NAME_PREFIX_LENGTH = 3
ITERATIONS = 20

AgreementPattern = Sequence[bool | None]


@dataclass(frozen=True)
class MatchWeights:
    """The match prior and per-field agreement probabilities for matches (m) and non-matches (u)."""

    share: float = 0.5
    m: tuple[float, ...] = (0.9,) * len(FIELDS)
    u: tuple[float, ...] = (0.1,) * len(FIELDS)

    def confidence(self, pattern: AgreementPattern) -> float:
        """Return the posterior probability that a pair with this pattern is a match."""
        match_joint = self.share * _likelihood(pattern, self.m)
        return match_joint / (
            match_joint + (1 - self.share) * _likelihood(pattern, self.u)
        )

    def improved(self, counts: Mapping[AgreementPattern, int]) -> "MatchWeights":
        """Return the weights after one EM iteration, with add-one smoothing."""
        matches = {
            pattern: n * self.confidence(pattern) for pattern, n in counts.items()
        }
        non_matches = {
            pattern: n * (1 - self.confidence(pattern)) for pattern, n in counts.items()
        }
        prior = sum(matches.values()) / sum(counts.values())
        return MatchWeights(
            prior, _agreement_rates(matches), _agreement_rates(non_matches)
        )

    def as_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (*field_rates, self.share) for field_rates in zip(FIELDS, self.m, self.u)
        ]
        return create_local_dataframe(
            spark, rows, "field STRING, m DOUBLE, u DOUBLE, share DOUBLE"
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> "MatchWeights":
        rows = sorted(df.collect(), key=lambda row: FIELDS.index(row.field))
        return cls(
            rows[0].share, tuple(row.m for row in rows), tuple(row.u for row in rows)
        )


def compare_fields(pairs: DataFrame) -> DataFrame:
    """Flag whether each field of a candidate pair agrees; null if it is missing on either side."""

    def name_prefix(side: str) -> Column:
        return F.substring(normalized(f"{side}.lead_name"), 1, NAME_PREFIX_LENGTH)

    return pairs.select(
        *PAIR_COLUMNS,
        *(agree(field).alias(field) for field in CONTACT_ATTRIBUTES),
        (name_prefix("lhs") == name_prefix("rhs")).alias("name"),
    )


def fit_weights(comparisons: DataFrame, iterations: int = ITERATIONS) -> MatchWeights:
    """Fit the weights to the result of `compare_fields`."""
    patterns = sorted(comparisons.groupBy(*FIELDS).count().collect(), key=repr)
    counts = {tuple(row[:-1]): row[-1] for row in patterns}
    weights = MatchWeights()
    for _ in range(iterations if counts else 0):
        weights = weights.improved(counts)
    return weights


def score(comparisons: DataFrame, weights: MatchWeights) -> DataFrame:
    """Compute `match_confidence` for each pair."""

    def joint_probability(prior: float, rates: Sequence[float]) -> Column:
        factors = (
            F.when(agrees, rate).when(~agrees, 1 - rate).otherwise(1.0)
            for agrees, rate in zip(map(F.col, FIELDS), rates)
        )
        return prod(factors, start=F.lit(prior))

    match_joint = joint_probability(weights.share, weights.m)
    non_match_joint = joint_probability(1 - weights.share, weights.u)
    return comparisons.select(
        *PAIR_COLUMNS,
        (match_joint / (match_joint + non_match_joint)).alias("match_confidence"),
    )


def _likelihood(pattern: AgreementPattern, rates: Sequence[float]) -> float:
    observed = (
        (agrees, rate) for agrees, rate in zip(pattern, rates) if agrees is not None
    )
    return prod(rate if agrees else 1 - rate for agrees, rate in observed)


def _agreement_rates(weights: Mapping[AgreementPattern, float]) -> tuple[float, ...]:
    def smoothed_rate(index: int) -> float:
        agreeing = sum(weight for pattern, weight in weights.items() if pattern[index])
        observed = sum(
            weight for pattern, weight in weights.items() if pattern[index] is not None
        )
        return (agreeing + 1) / (observed + 2)

    return tuple(map(smoothed_rate, range(len(FIELDS))))
