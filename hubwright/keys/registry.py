"""Store the history of key analyses and the decisions on their candidates.

All three tables are append-only. Suggesting a key never creates a hub; hubs must be declared in
`vault.model`.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubwright.functions.clock import utc_now, utc_literal
from hubwright.keys import advisors
from hubwright.keys.discovery import discover_keys
from hubwright.keys.review import parse_answers, build_review_requests
from hubwright.keys.settings import DiscoverySettings
from hubwright.sources.catalog import Schema

DECISIONS = ("CONFIRMED", "REJECTED")

_CANDIDATE_KEY_COLUMNS = ["table_name", "key_columns"]


@dataclass(frozen=True)
class Analysis:
    """A single key discovery run over the tables of a schema."""

    source_schema: str
    id: str = field(default_factory=lambda: str(uuid4()))
    time: datetime = field(
        default_factory=lambda: datetime.now(timezone.utc).replace(tzinfo=None)
    )

    def stamp(self, df: DataFrame) -> DataFrame:
        return df.select(
            F.lit(self.id).alias("analysis_id"),
            utc_literal(self.time).alias("analyzed_at"),
            F.lit(self.source_schema).alias("source_schema"),
            "*",
        )


class KeyRegistry:
    """Registry of key candidates, decisions and recommendations, stored in one schema."""

    def __init__(self, schema: Schema):
        self._candidates = schema.table("business_key_candidates")
        self._decisions = schema.table("business_key_decisions")
        self._recommendations = schema.table("business_key_recommendations")

    def analyze(
        self,
        source: Schema,
        table_names: Sequence[str],
        settings: DiscoverySettings = DiscoverySettings(),
    ) -> Analysis:
        """Discover the keys of catalog tables and store them as a new analysis."""
        return self.record(
            discover_keys(source.read(table_names), settings), source.name
        )

    def record(self, candidates: DataFrame, source_schema: str) -> Analysis:
        """Store the output of `discover_keys` as a new analysis."""
        analysis = Analysis(source_schema)
        self._candidates.append(
            analysis.stamp(candidates.withColumn("status", F.lit("SUGGESTED")))
        )
        return analysis

    def decide(
        self, status: str, table_name: str, key_columns: Sequence[str] | None = None
    ) -> None:
        """Confirm or reject a table's stored candidate, or all of them if `key_columns` is None.

        The decision applies to that key in every analysis until a later decision supersedes it.
        """
        if status not in DECISIONS:
            raise ValueError(f"A decision is {' or '.join(DECISIONS)}, not {status!r}")
        candidates = self._candidates.read().filter(F.col("table_name") == table_name)
        if key_columns is not None:
            candidates = candidates.filter(
                F.col("key_columns") == F.lit(list(key_columns))
            )
        # Every decision that matches a candidate appends rows, so the row count is monotonic.
        sequence_number = (
            self._decisions.read().count() if self._decisions.exists() else 0
        )
        self._decisions.append(
            candidates.select(
                *_CANDIDATE_KEY_COLUMNS,
                F.lit(status).alias("decision"),
                F.lit(sequence_number).cast("bigint").alias("position"),
                utc_now().alias("decided_at"),
            ).distinct()
        )

    def candidates(self) -> DataFrame:
        """Return the candidates from all analyses with their current status."""
        candidates = self._candidates.read()
        if not self._decisions.exists():
            return candidates
        latest_decision = F.max_by("decision", "position").alias("decision")
        current_decisions = (
            self._decisions.read().groupBy(*_CANDIDATE_KEY_COLUMNS).agg(latest_decision)
        )
        return (
            candidates.join(current_decisions, _CANDIDATE_KEY_COLUMNS, "left")
            .withColumn("status", F.coalesce("decision", "status"))
            .select(*candidates.columns)
        )

    def candidates_of(self, analysis_id: str) -> DataFrame:
        """Return the candidates from one analysis, ordered by table and rank."""
        candidates = self.candidates().filter(F.col("analysis_id") == analysis_id)
        return candidates.orderBy("table_name", "rank")

    def strong_candidates(self) -> DataFrame:
        """Return the STRONG candidates, ordered by table and descending score."""
        candidates = self.candidates().filter("classification = 'STRONG'")
        return candidates.orderBy("table_name", F.desc("score"))

    def recommend(self, analysis: Analysis, table_names: Iterable[str]) -> DataFrame:
        """Request and store a recommendation from the session's advisor for each analyzed table."""
        candidates = self.candidates().filter(F.col("analysis_id") == analysis.id)
        answers = advisors.answer(
            build_review_requests(candidates, table_names, analysis.source_schema)
        )
        return self.record_recommendations(analysis, parse_answers(answers, candidates))

    def record_recommendations(
        self, analysis: Analysis, recommendations: DataFrame
    ) -> DataFrame:
        """Append recommendations and return all those stored for the analysis."""
        self._recommendations.append(analysis.stamp(recommendations))
        return self._recommendations.read().filter(F.col("analysis_id") == analysis.id)
