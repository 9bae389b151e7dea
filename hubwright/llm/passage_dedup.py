"""Passage-level deduplication using a sparse suffix array.

Only suffixes that start at a minimiser are kept, about one in eighteen. Those with a unique anchor
cannot match and are pruned using the hashes alone. The rest are combined with their surrounding
words, range-partitioned and sorted, so even a passage that appears in every document is spread
over many tasks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubwright.functions.columns import quote, quote_all
from hubwright.llm.arrays import to_list_array, lengths_to_offsets, parent_indices
from hubwright.llm.corpus import (
    among,
    select_texts_with_unique_ids,
    deduplicate_by_id,
    exclude_keys,
)
from hubwright.llm.suffix_array import (
    MATCH_COLUMNS,
    SUFFIX_COLUMNS,
    Minimisers,
    RepeatConfig,
    contexts,
    extend_matches,
    find_minimisers,
)
from hubwright.llm.tasks import Columns, map_batches
from hubwright.llm.words import Words
from hubwright.operators.skew import lookup_join
from hubwright.sources.scratch import materialize


def find_repeated_passages(
    documents: DataFrame, config: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Return (doc_id, passages) for each document that contains a repeated passage.

    `passages` are the maximal word ranges [first_word, end_word) covered by repeated windows.
    Words are compared by hash without normalisation, ignoring the whitespace between them. The
    occurrence of a window in the document with the smallest id is treated as the original.

    Null, empty and short texts have no repeats, and long texts are searched in full. Rows with a
    null id are dropped, and duplicate ids keep the greatest text. Other columns are ignored.
    Empty input produces empty output.
    """
    sort_keys = ["anchor", "after", "before", "doc_id", "place"]
    suffixes = _find_candidate_suffixes(select_texts_with_unique_ids(documents), config)
    suffix_array = suffixes.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    matches = map_batches(
        suffix_array, lambda block: extend_matches(block, config), MATCH_COLUMNS
    )
    repeated_ranges = _resolve_matches(materialize(matches, "matches"), config)
    return materialize(_merge_overlapping_ranges(repeated_ranges), "passages")


def remove_passages(
    documents: DataFrame, passages: DataFrame, count_as: str, keep_emptied: bool = True
) -> DataFrame:
    """Apply `deduplicate_by_id`, then remove the given passages from `text`.

    The `count_as` column holds the number of removed words. Whitespace around a passage is
    preserved. A text with no words left becomes empty, or is dropped if `keep_emptied` is false.
    Other columns, regardless of name, and other texts, including nulls, are unchanged.

    Materialize the result before filtering on `text`. Otherwise Catalyst inlines the removal
    expression into the filter, where it re-splits the text for each passage.
    """
    documents = deduplicate_by_id(documents).withColumn(count_as, F.lit(0).cast("long"))
    parts = F.regexp_extract_all(F.concat(F.lit(" "), "row.text"), F.lit(r"\s+|\S+"), 0)
    n_removed = F.aggregate(
        "passages",
        F.lit(0).cast("long"),
        lambda acc, passage: acc + passage["end_word"] - passage["first_word"],
    )
    has_words_left = n_removed < F.floor(F.size("parts") / 2)
    text = F.when(
        has_words_left, _text_outside_passages(F.col("passages"), F.col("parts"))
    ).otherwise("")
    keeps_first_word = F.get("passages", 0)["first_word"] > 0
    edited = (
        among(documents, passages)
        .select("doc_id", F.struct(*quote_all(documents.columns)).alias("row"))
        .join(passages.hint("shuffle_hash"), "doc_id")
        .withColumn("parts", parts)
        .filter(F.lit(keep_emptied) | keeps_first_word | has_words_left)
        .select(
            F.col("row")
            .withField("text", text)
            .withField(quote(count_as), n_removed)
            .alias("row")
        )
    )
    return exclude_keys(documents, passages).union(edited.select("row.*"))


def drop_repeated_passages(
    documents: DataFrame, config: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Remove repeated passages and drop documents that become empty as a result."""
    count_column = "_" * max(map(len, documents.columns)) + "removed"
    passages = find_repeated_passages(documents, config)
    return remove_passages(documents, passages, count_column, keep_emptied=False).drop(
        count_column
    )


def _find_candidate_suffixes(documents: DataFrame, config: RepeatConfig) -> DataFrame:
    """Return suffixes whose anchor recurs in another document, or anywhere if `within_documents`."""

    def extract_anchors(batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"])
        minimisers = find_minimisers(words.hashes(), words.offsets, config)
        offsets = lengths_to_offsets(
            np.bincount(minimisers.text, minlength=batch.num_rows)
        )
        return {
            "doc_id": batch["doc_id"],
            "anchors": to_list_array(minimisers.anchor, offsets),
        }

    def extract_suffixes(batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"])
        hashes = words.hashes()
        minimisers = find_minimisers(hashes, words.offsets, config)
        row_indices = parent_indices(batch["wanted"].value_lengths().to_numpy())
        selected = (
            np.searchsorted(minimisers.text, row_indices)
            + batch["wanted"].flatten().to_numpy()
        )
        minimisers = Minimisers(*(column[selected] for column in minimisers))
        return {
            "anchor": minimisers.anchor,
            **contexts(hashes, minimisers, config),
            "doc_id": batch["doc_id"].take(row_indices),
            "place": minimisers.place - words.offsets[row_indices],
        }

    doc_anchors = map_batches(
        documents, extract_anchors, "doc_id BIGINT, anchors ARRAY<BIGINT>"
    )
    doc_anchors = materialize(doc_anchors, "anchors")
    anchors = doc_anchors.select(
        "doc_id", F.posexplode("anchors").alias("number", "anchor")
    )
    anchors_to_count = (
        F.col("anchors") if config.within_documents else F.array_distinct("anchors")
    )
    anchor_counts = (
        doc_anchors.select(F.explode(anchors_to_count).alias("anchor"))
        .groupBy("anchor")
        .count()
    )
    recurring = anchor_counts.filter("count > 1").select("anchor")
    shared_anchors = lookup_join(
        anchors, materialize(recurring, "recurring-anchors"), ["anchor"], "left_semi"
    )
    candidates = shared_anchors.groupBy("doc_id").agg(
        F.collect_list("number").alias("wanted")
    )
    candidates = materialize(candidates, "wanted-suffixes")
    candidate_docs = among(documents, candidates).join(
        candidates.hint("shuffle_hash"), "doc_id"
    )
    return map_batches(candidate_docs, extract_suffixes, SUFFIX_COLUMNS)


def _resolve_matches(matches: DataFrame, config: RepeatConfig) -> DataFrame:
    """Return within-block matches, plus unresolved windows that occur earlier in another block.

    A run of one repeated word has the same window at every position, causing skew. Positions are
    therefore reduced to the earliest before the shuffle, then compared with it in a salted join.
    """
    order_key = (
        F.struct("doc_id", "first_word") if config.within_documents else F.col("doc_id")
    )
    unresolved = matches.dropna(subset=["open_window"])
    duplicate_windows = (
        unresolved.groupBy("open_window")
        .agg(F.min(order_key).alias("earliest"), F.max(order_key).alias("latest"))
        .filter("earliest < latest")
    )
    occurrences = lookup_join(
        unresolved, materialize(duplicate_windows, "contested-windows"), ["open_window"]
    )
    later_occurrences = occurrences.filter(order_key > F.col("earliest")).select(
        matches.columns
    )
    return matches.filter("open_window IS NULL").union(later_occurrences)


def _merge_overlapping_ranges(ranges: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping word ranges within each document."""
    window_spec = Window.partitionBy("doc_id").orderBy("first_word", "end_word")
    prev_max_end = F.max("end_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    passages = F.sort_array(F.collect_list(F.struct("first_word", "end_word")))
    return (
        ranges.withColumn("after_gap", F.col("first_word") > prev_max_end)
        .withColumn("passage", F.count_if("after_gap").over(window_spec))
        .groupBy("doc_id", "passage")
        .agg(
            F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word")
        )
        .groupBy("doc_id")
        .agg(passages.alias("passages"))
    )


def _text_outside_passages(passages: Column, parts: Column) -> Column:
    """Rebuild the text without the passages.

    `parts` is the text, prefixed with one space, split into alternating whitespace and words.
    """
    starts = F.array_prepend(
        F.transform(passages["end_word"], lambda index: 2 * index), 0
    )
    stops = F.transform(passages["first_word"], lambda index: 2 * index + 1)
    segments = F.zip_with(
        starts,
        F.array_append(stops, F.size(parts)),
        lambda start, stop: F.slice(parts, start + 1, stop - start),
    )
    return F.substr(F.array_join(F.flatten(segments), ""), F.lit(2))
