"""Edge-case document fixtures shared by the corpus operator tests."""

import pytest
from pyspark.sql import functions as F

from hubwright.operators import skew
from tests.llm.samples import EDGE_CASE_TEXTS, DOCUMENTS_SCHEMA, generate_text

# Column names that the operators use internally.
CLASHING_NAMES = (
    "count row rank size score kept ids component passages content `a.b`".split()
)


@pytest.fixture(scope="session")
def with_clashing_columns():
    return lambda df: df.withColumns(
        {name.strip("`"): F.lit("x") for name in CLASHING_NAMES}
    )


@pytest.fixture(scope="session")
def corpus(frame, with_clashing_columns):
    """Return a factory for multi-partition (doc_id, text) DataFrames with clashing columns."""
    return lambda rows: with_clashing_columns(
        frame(DOCUMENTS_SCHEMA, *rows).repartition(3)
    )


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    """Return the edge-case texts and one very long text, keyed by document id."""
    return dict(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(0, 700_000, vocabulary=5000)], start=-3
        )
    )


@pytest.fixture(scope="session")
def odd_rows(odd_texts) -> list[tuple]:
    """Return the edge-case rows plus a duplicate row, an id with conflicting text and a null id."""
    return [
        *odd_texts.items(),
        (2, odd_texts[2]),
        (0, "a lesser text"),
        (None, "no id"),
    ]


@pytest.fixture
def small_groups_are_hot(monkeypatch, as_if_large):
    """Lower the skew thresholds so that joins salt every key with more than a few rows."""
    overrides = {"CENSUS_MIN_BYTES": 0, "CENSUS_FRACTION": 1.0, "ROWS_PER_SALT": 8}
    for name, value in overrides.items():
        monkeypatch.setattr(skew, name, value)
