"""Business key discovery: find, score and classify the best minimal keys of each table.

An exact distinct count shuffles a table's values, so column sets are pruned first: by existing
per-column counts at no extra cost, then by a cardinality sketch, and finally if they can no longer
rank among the top candidates. Each pass processes all tables together, and only one row of counts
per column set is collected to the driver.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from math import prod

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from hubwright.keys import screening
from hubwright.keys.profiling import (
    SNAPSHOT_COLUMN,
    Key,
    Snapshots,
    TableKey,
    compute_exact_profile,
    get_latest_snapshots,
    validate_keys_by_snapshot,
)
from hubwright.keys.settings import DiscoverySettings
from hubwright.sources.tables import Tables, create_local_dataframe, get_spark_session

# Score points for full uniqueness, per identifier-like column, per column and for full stability.
UNIQUENESS_WEIGHT = 100
NAME_WEIGHT = 10
KEY_SIZE_WEIGHT = -5
STABILITY_WEIGHT = 20
SCORE_DECIMALS = 9

# Candidates below this uniqueness ratio are WEAK, regardless of the search threshold.
REVIEW_RATIO = 0.999

_CANDIDATES_SCHEMA = """table_name STRING, key_columns ARRAY<STRING>, total_rows BIGINT,
                distinct_values BIGINT, identifier_like BOOLEAN, base_score DOUBLE"""
_STABILITY_SCHEMA = """table_name STRING, key_columns ARRAY<STRING>, snapshots BIGINT,
                stability_ratio DOUBLE"""


def discover_keys(
    tables: Tables, settings: DiscoverySettings = DiscoverySettings()
) -> DataFrame:
    """Return the ranked candidate keys of each table. All counts in the result are exact."""
    if settings.latest_snapshot_only:
        snapshots = get_latest_snapshots(tables)
    else:
        snapshots = Snapshots(tables, dict.fromkeys(tables))
    candidate_rows = [
        (
            name,
            key,
            *search.counts[key],
            search.name_count(key) > 0,
            search.base_score(key),
        )
        for name, search in _search_keys(snapshots.rows, settings).items()
        for key in search.best()
    ]
    candidates = create_local_dataframe(
        get_spark_session(tables), candidate_rows, _CANDIDATES_SCHEMA
    )
    stability = _compute_stability(
        tables, [(name, key) for name, key, *_ in candidate_rows], settings.threshold
    )
    return _score_candidates(
        candidates.join(stability, ["table_name", "key_columns"], "left"), snapshots
    )


@dataclass
class _TableSearch:
    """Search state for one table: keys validated by an exact count, and keys still pending."""

    settings: DiscoverySettings
    identifier_like: set[str]
    counts: dict[Key, tuple[int, int]]
    waiting: list[Key]

    def record(self, profile: Row) -> None:
        if (
            not profile.null_rows
            and profile.uniqueness_ratio >= self.settings.threshold
        ):
            self.counts[tuple(profile.key_columns)] = (
                profile.total_rows,
                profile.distinct_values,
            )

    def name_count(self, key: Key) -> int:
        return len(self.identifier_like.intersection(key))

    def base_score(self, key: Key) -> float:
        """Return the score excluding stability, or its upper bound for a key not yet counted."""
        row_count, distinct_count = self.counts.get(key, (1, 1))
        adjustment = NAME_WEIGHT * self.name_count(key) + KEY_SIZE_WEIGHT * len(key)
        return UNIQUENESS_WEIGHT * (distinct_count / row_count) + adjustment

    def best(self) -> list[Key]:
        """Return the top-ranked minimal keys validated so far."""
        return sorted(self._minimal(self.counts), key=self._order)[
            : self.settings.max_candidates
        ]

    def next_batch(self) -> list[Key]:
        """Dequeue just enough top-ranked pending keys to fill the candidate list, including ties.

        A key's pending subsets are batched with it, since a fully unique subset would rule it out.
        """
        top_keys = self.best()
        limit = self.settings.max_candidates
        pending_keys = sorted(self._minimal(self.waiting), key=self._order)
        if len(top_keys) == limit:
            pending_keys = [
                key
                for key in pending_keys
                if self._order(key) < self._order(top_keys[-1])
            ]
        top_scores = set(map(self.base_score, pending_keys[:limit]))
        selected_keys = [
            key
            for key in pending_keys[: self.settings.batch_size]
            if self.base_score(key) in top_scores
        ]
        batch = [
            key
            for key in self.waiting
            if any(set(key) <= set(other) for other in selected_keys)
        ]
        self.waiting = [key for key in self.waiting if key not in batch]
        return batch

    def _minimal(self, keys: Iterable[Key]) -> list[Key]:
        unique_keys = [
            set(key)
            for key, (row_count, distinct_count) in self.counts.items()
            if row_count == distinct_count
        ]
        return [
            key
            for key in keys
            if not any(unique_key < set(key) for unique_key in unique_keys)
        ]

    def _order(self, key: Key) -> tuple:
        return -round(self.base_score(key), SCORE_DECIMALS), len(key), key


def _search_keys(
    tables: Tables, settings: DiscoverySettings
) -> Mapping[str, _TableSearch]:
    searches = {name: _TableSearch(settings, set(), {}, []) for name in tables}
    columns = screening.rank_columns(tables, settings).collect()
    for column in columns:
        searches[column.table_name].record(column)
        if column.identifier_like:
            searches[column.table_name].identifier_like.add(column.column_name)

    keys_to_estimate = []
    for key_columns in screening.generate_composite_keys(
        columns, range(2, settings.max_columns + 1)
    ):
        name, key = screening.as_key(key_columns)
        max_cardinality = prod(key_column.distinct_values for key_column in key_columns)
        if any(key_column.null_rows for key_column in key_columns):
            continue
        if any(
            key_column.uniqueness_ratio >= settings.threshold
            for key_column in key_columns
        ):
            searches[name].waiting.append(key)
        elif max_cardinality / key_columns[0].total_rows >= settings.threshold:
            keys_to_estimate.append((name, key))
    for name, key in screening.shortlist_keys(
        screening.estimate_cardinality(tables, keys_to_estimate, settings), settings
    ):
        searches[name].waiting.append(key)

    while batch := [
        (name, key) for name in searches for key in searches[name].next_batch()
    ]:
        for profile in compute_exact_profile(tables, batch).collect():
            searches[profile.table_name].record(profile)
    return searches


def _compute_stability(
    tables: Tables, keys: Iterable[TableKey], threshold: float
) -> DataFrame:
    """Return each key's number of dated snapshots and the fraction in which the key is valid."""
    snapshot_keys = [
        (name, key) for name, key in keys if SNAPSHOT_COLUMN in tables[name].columns
    ]
    if not snapshot_keys:
        return create_local_dataframe(get_spark_session(tables), [], _STABILITY_SCHEMA)
    valid_ratio = F.count_if("valid") / F.count("*")
    return (
        validate_keys_by_snapshot(tables, snapshot_keys, threshold)
        .groupBy("table_name", "key_columns")
        .agg(F.count("*").alias("snapshots"), valid_ratio.alias("stability_ratio"))
    )


def _score_candidates(candidates: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Add the score, rank, classification and a human-readable reason."""
    key_size = F.size("key_columns")
    stability = F.col("stability_ratio")
    uniqueness = F.col("distinct_values") / F.col("total_rows")
    score = F.col("base_score") + STABILITY_WEIGHT * F.zeroifnull(stability)
    rank_window = Window.partitionBy("table_name").orderBy(
        F.round(score, SCORE_DECIMALS).desc(), key_size, "key_columns"
    )
    classification = (
        F.when((uniqueness == 1) & (stability.isNull() | (stability == 1)), "STRONG")
        .when(uniqueness >= REVIEW_RATIO, "REVIEW")
        .otherwise("WEAK")
    )
    stability_text = F.format_string(
        "valid in %s%% of %s snapshots", _format_percent(stability, 1), "snapshots"
    )
    reason = F.concat_ws(
        "; ",
        F.format_string("%s%% unique", _format_percent(uniqueness, 4)),
        F.lit("0 null rows"),
        F.when(stability.isNotNull(), stability_text),
        F.when(F.col("identifier_like"), "identifier-like column name"),
        F.when(
            key_size > 1, F.format_string("composite key with %s columns", key_size)
        ),
    )
    return candidates.select(
        "table_name",
        "key_columns",
        F.row_number().over(rank_window).alias("rank"),
        snapshots.date_of("table_name").alias("snapshot_date"),
        key_size.alias("key_size"),
        "total_rows",
        "distinct_values",
        F.lit(0).cast("bigint").alias("null_rows"),
        uniqueness.alias("uniqueness_ratio"),
        F.zeroifnull("snapshots").cast("int").alias("snapshot_count"),
        stability,
        classification.alias("classification"),
        score.alias("score"),
        reason.alias("reason"),
    )


def _format_percent(ratio: Column, decimals: int) -> Column:
    return F.bround(100 * ratio, decimals).cast(f"decimal(9,{decimals})").cast("string")
