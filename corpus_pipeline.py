"""Pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All
stages except the last preserve their input columns, regardless of column names.

The filtering stages drop rows without a `doc_id` and deduplicate on it. Null text is treated as
empty but stays null, nulls in other columns have no effect, and long texts are not truncated.
Ties are broken by the smallest id. Every stage accepts an empty table.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubwright.llm.exact_dedup import drop_exact_duplicates
from hubwright.llm.near_dedup import drop_near_duplicates
from hubwright.llm.passage_dedup import drop_repeated_passages
from hubwright.llm.queries import learn_lexicon_from_labels, training_pieces
from hubwright.llm.toxicity import drop_toxic
from hubwright.session import build_session
from hubwright.sources.files import Folder
from hubwright.sources.scratch import materialize
from hubwright.sources.tables import read_table, table_path

# Marker file in the output directory that records which source directory the results came from.
SOURCE_NOTE = "_source"


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the `labels` table in `sf_dir`."""
    return drop_toxic(docs, learn_lexicon_from_labels(docs, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace, keeping the longest."""
    return drop_exact_duplicates(docs)


def minhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each long passage only in the first document containing it, and update `n_chars`."""
    deduplicated_df = drop_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return training_pieces(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("minhash_dedup", minhash_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def run_resumably(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like `run`, but checkpoint each stage's result to `<output>/<stage name>`.

    A checkpoint is published only once it is complete, and a rerun resumes after the last one, so
    an interrupted application loses at most one stage. The input tables must not change between
    runs, and an output directory initialized for a different source is rejected.
    """
    output_dir = Folder(spark, output)
    source_uri = Folder(spark, sf_dir).uri
    if not output_dir.exists(SOURCE_NOTE) and not output_dir.names():
        output_dir.write_text(SOURCE_NOTE, source_uri)
    if (
        not output_dir.exists(SOURCE_NOTE)
        or output_dir.read_text(SOURCE_NOTE) != source_uri
    ):
        raise FileExistsError(
            f"{output} holds something other than results for {source_uri}"
        )
    num_completed = max(
        (n for n, (name, _) in enumerate(STAGES, 1) if output_dir.exists(name)),
        default=0,
    )
    paths = [
        table_path(sf_dir, "documents"),
        *(f"{output_dir.path}/{name}" for name, _ in STAGES),
    ]
    for (name, stage), input_path in zip(STAGES[num_completed:], paths[num_completed:]):
        with output_dir.publishing(name) as staging_path:
            stage(spark, spark.read.parquet(input_path), sf_dir).write.parquet(
                staging_path
            )
    return spark.read.parquet(paths[-1])


def main() -> None:
    parser = ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="folder for each stage's result; give it again to resume"
    )
    args = parser.parse_args()
    run_resumably(build_session("corpus pipeline"), args.tables, args.output)


if __name__ == "__main__":
    main()
