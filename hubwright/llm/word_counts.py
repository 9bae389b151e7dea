"""Exact corpus token counts and unigram scoring with add-one (Laplace) smoothing.

Each text is tokenized into ASCII-lowercased words followed by one end-of-text token.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubwright.llm.arrays import to_list_array, lengths_to_offsets
from hubwright.llm.corpus import select_texts_with_unique_ids
from hubwright.llm.tasks import Batches, Columns, map_batches, map_partitions
from hubwright.llm.words import Words
from hubwright.operators.skew import lookup_join
from hubwright.sources.scratch import materialize

# The end-of-text token is whitespace, so it cannot collide with a word.
END = "\n"

# The most frequent tokens are broadcast (20 MB at most). The rest are looked up with a join.
FREQUENT_TOKENS = 2**18
FREQUENT_TOKEN_BYTES = 64

# A task merges and flushes its per-batch counts once it has buffered this many rows.
PENDING_COUNTS = 1_000_000


@dataclass(frozen=True)
class TokenCounts:
    """Corpus token statistics. `counts` has one (token, count) row per distinct token."""

    counts: DataFrame
    total: int
    distinct: int


def tokenize_texts(texts: pa.Array) -> Words:
    return Words.lower_cased(texts).followed_by(END)


def count_tokens(documents: DataFrame) -> TokenCounts:
    """Count tokens across all documents, after dropping null IDs and deduplicating by ID."""

    def merge_counts(tables: list[pa.Table]) -> Columns:
        sums = pa.concat_tables(tables).group_by("token", use_threads=False)
        sums = sums.aggregate([("count", "sum")]).combine_chunks()
        return {"token": sums["token"].chunk(0), "count": sums["count_sum"].chunk(0)}

    def count_partition(batches: Batches) -> Iterator[Columns]:
        pending = []
        for batch in batches:
            tokens = tokenize_texts(batch["text"])
            counts = np.bincount(tokens.codes)
            table = pa.table({"token": tokens.vocabulary, "count": counts})
            pending.append(table.filter(counts > 0))
            if sum(map(len, pending)) >= PENDING_COUNTS:
                yield merge_counts(pending)
                pending = []
        if pending:
            yield merge_counts(pending)

    partial_counts = map_partitions(
        select_texts_with_unique_ids(documents),
        count_partition,
        "token STRING, count BIGINT",
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")), "tokens"
    )
    total, distinct = counts.agg(F.zeroifnull(F.sum("count")), F.count("*")).first()
    return TokenCounts(counts, total, distinct)


def score_with_add_one_smoothing(documents: DataFrame, model: TokenCounts) -> DataFrame:
    """Sum log10((count + 1) / (total + distinct + 1)) over each document's tokens.

    Returns (doc_id, n_tokens, n_known, base_score). Frequent tokens use a broadcast lookup, so only
    rare tokens are joined. Edge-case rows are handled as in `score_documents`.
    """
    short_tokens = model.counts.filter(F.octet_length("token") <= FREQUENT_TOKEN_BYTES)
    frequent = (
        short_tokens.orderBy(F.desc("count"), "token").limit(FREQUENT_TOKENS).toArrow()
    )
    frequent_bc = documents.sparkSession.sparkContext.broadcast(
        frequent.combine_chunks()
    )

    def score_frequent_tokens(batch: pa.RecordBatch) -> Columns:
        tokens = tokenize_texts(batch["text"])
        indices = pc.index_in(frequent_bc.value["token"], tokens.vocabulary)
        counts = np.zeros(len(tokens.vocabulary), np.int64)
        counts[indices.drop_null().to_numpy()] = frequent_bc.value["count"].filter(
            indices.is_valid()
        )
        log_counts = np.log10(counts + 1)[tokens.codes]
        is_rare = (counts == 0)[tokens.codes]
        rare_tokens = tokens.vocabulary.take(tokens.codes[is_rare])
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": tokens.lengths,
            "frequent_sum": np.add.reduceat(log_counts, tokens.offsets[:-1]),
            "rare": to_list_array(
                rare_tokens, lengths_to_offsets(is_rare)[tokens.offsets]
            ),
        }

    schema = "doc_id BIGINT, n_tokens BIGINT, frequent_sum DOUBLE, rare ARRAY<STRING>"
    partial_scores = map_batches(
        select_texts_with_unique_ids(documents), score_frequent_tokens, schema
    )
    partial_scores = materialize(
        partial_scores.withColumn("n_rare", F.size("rare")), "rare-tokens"
    )
    rare_scores = (
        lookup_join(
            partial_scores.select("doc_id", F.explode("rare").alias("token")),
            model.counts,
            ["token"],
        )
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_found"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_sum"),
        )
    )
    log_normalizer = F.col("n_tokens") * log10(model.total + model.distinct + 1)
    return partial_scores.join(rare_scores, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.col("n_rare") + F.zeroifnull("n_found")).alias(
            "n_known"
        ),
        (F.col("frequent_sum") + F.zeroifnull("rare_sum") - log_normalizer).alias(
            "base_score"
        ),
    )
