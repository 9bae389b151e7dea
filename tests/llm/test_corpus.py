"""Tests for filtering documents by an id list, using broadcast ids, a bitmap or a shuffle join."""

import pytest
from pyspark.sql import functions as F

from hubwright.llm import corpus as selection
from hubwright.sources.scratch import materialize
from tests.comparing import get_query_plan, collect_sorted_tuples

IDS = [-(2**63), *range(-130, 130), 2**63 - 1]
LISTED_IDS = [-(2**63), *range(-129, 130, 3), 2**63 - 1]


@pytest.mark.parametrize(
    ("limit", "is_shuffled"),
    [(1000, False), (20, False), (2, True)],
    ids=["ids", "bits", "join"],
)
@pytest.mark.usefixtures("as_if_large")
def test_all_filter_strategies_return_same_rows(
    corpus, frame, monkeypatch, limit, is_shuffled
):
    monkeypatch.setattr(selection, "MAX_BROADCAST_IDS", limit)
    documents_df = corpus([(doc_id, "text") for doc_id in (None, *IDS)])
    documents_df = materialize(
        documents_df.withColumns({"block": F.lit(0), "bits": F.lit(-1)}), "rows"
    )
    keys_df = frame("doc_id BIGINT", *zip([*LISTED_IDS, 0, 500, None]))
    matched_df = selection.among(documents_df, keys_df)
    unmatched_df = selection.exclude_keys(documents_df, keys_df)
    assert ("hashpartitioning" in get_query_plan(unmatched_df)) == is_shuffled
    assert matched_df.dtypes == unmatched_df.dtypes == documents_df.dtypes
    assert collect_sorted_tuples(matched_df, "doc_id") == list(zip(LISTED_IDS))
    assert collect_sorted_tuples(unmatched_df, "doc_id") == list(
        zip([None, *sorted(set(IDS) - set(LISTED_IDS))])
    )


def test_string_keys_above_broadcast_limit_fall_back_to_join(frame, monkeypatch):
    monkeypatch.setattr(selection, "MAX_BROADCAST_IDS", 1)
    pages_df = frame("name STRING", *zip("abc"))
    keys_df = frame("name STRING", *zip("ac"))
    assert collect_sorted_tuples(selection.exclude_keys(pages_df, keys_df, "name")) == [
        ("b",)
    ]
