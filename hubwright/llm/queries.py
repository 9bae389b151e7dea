"""Corpus jobs over a directory of tables: `documents`, `labels`, `embeddings` and `pages`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubwright.llm.corpus import in_fold
from hubwright.llm.embedding_dedup import find_duplicate_vectors
from hubwright.llm.exact_dedup import find_exact_duplicates
from hubwright.llm.lexicon import Lexicon
from hubwright.llm.near_dedup import find_near_duplicates
from hubwright.llm.ngram_model import score_documents, train_model
from hubwright.llm.packing import pack_documents, explode_pieces
from hubwright.llm.passage_dedup import remove_passages, find_repeated_passages
from hubwright.llm.sentence_pieces import (
    SentencePieceModel,
    decode_pieces,
    encode_pieces,
)
from hubwright.llm.token_ids import WordEncoder, get_vocabulary_path
from hubwright.llm.toxicity import TOXICITY_THRESHOLD, learn_lexicon, score_toxicity
from hubwright.llm.warc_reader import read_warc, resolve_revisits
from hubwright.llm.warc_writer import PAGE_ID_FIELD, write_warc
from hubwright.llm.word_counts import score_with_add_one_smoothing
from hubwright.sources.scratch import materialize, create_working_folder
from hubwright.sources.tables import read_table

PACKING_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each piece."""
    return training_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def training_pieces(documents: DataFrame) -> DataFrame:
    """Pack the documents and return one row per piece, with its token ids and their checksum."""
    sequences = pack_documents(
        documents, WordEncoder(get_vocabulary_path(PACKING_VOCABULARY))
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_passages(
        documents, find_repeated_passages(documents), count_as="removed_words"
    )


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, then hash the token ids and the decoded text."""
    model = SentencePieceModel(get_vocabulary_path(PIECE_VOCABULARY))
    encoded = encode_pieces(read_table(spark, data_dir, "documents"), model)
    return decode_pieces(encoded, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.93."""
    return find_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a lexicon trained on two thirds of the labels."""
    documents = read_table(spark, data_dir, "documents")
    return score_toxicity(
        documents, learn_lexicon_from_labels(documents, data_dir)
    ).select(
        "doc_id",
        _is_holdout_label().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def learn_lexicon_from_labels(documents: DataFrame, data_dir: str) -> Lexicon:
    """Train a lexicon on the `labels` table, excluding the held-out third."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return learn_lexicon(documents, labels.filter(~_is_holdout_label()))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with an n-gram model and a unigram baseline trained on 6 of 7 folds."""
    documents = read_table(spark, data_dir, "documents")
    is_holdout = in_fold(2, 7)
    model = train_model(documents.filter(~is_holdout))
    baseline = score_with_add_one_smoothing(documents, model.tokens)
    return baseline.join(score_documents(documents, model), "doc_id").select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a similarity of at least 0.75."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each page's record metadata."""
    archives = write_warc(
        read_table(spark, data_dir, "pages"), create_working_folder(spark, "warc")
    )
    records = read_warc(archives).select(
        F.col("fields")[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to",
    )
    return resolve_revisits(materialize(records, "records")).select(
        "page_id",
        F.coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("original.payload_digest", "payload_digest").alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def _is_holdout_label() -> Column:
    return in_fold(1, 3)
