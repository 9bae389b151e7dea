"""Exact deduplication by chunk signatures, using only built-in Spark functions.

Texts are split using content-defined chunking. Each distinct chunk gets an identifier, and a
text's signature is its list of chunk identifiers. Two texts are equal if and only if their
signatures are, because chunks are compared byte for byte whenever two texts' fingerprints match.

Only the chunks of these candidates are shuffled, once, after deduplication within each partition.
All other steps shuffle signatures, which are about 1% of the size of the text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubwright.llm.corpus import (
    among,
    select_texts_with_unique_ids,
    deduplicate_by_id,
    exclude_keys,
)
from hubwright.operators.skew import lookup_join
from hubwright.sources.scratch import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"

MIN_CHUNK_BYTES = 512
MAX_CHUNK_BYTES = 8192

# A chunk ends where the rolling hash (the lowest bits of the last eight bytes) matches this value.
BOUNDARY_BITS = "11010010"


def find_exact_duplicates(
    documents: DataFrame, fingerprint_bits: int = 64
) -> DataFrame:
    """Group texts that are identical after removing all ASCII whitespace.

    Returns (doc_id, keep_id, group_size, kept, text_sha256) for every document. Each group keeps
    the document whose original text has the most code points, breaking ties by smallest id.
    Lowering `fingerprint_bits` causes more hash collisions to resolve but never changes the result.

    Null text is treated as empty, and long texts simply have longer signatures. Rows with a null
    id are dropped, and duplicate ids are resolved by keeping the greatest text. Other columns are
    ignored. Empty input produces empty output.
    """
    signatures = _build_chunk_signatures(
        select_texts_with_unique_ids(documents), fingerprint_bits
    )
    signature_cols = ["fingerprints", "variants"]
    groups = signatures.groupBy(*signature_cols).agg(
        F.min(F.struct(-F.col("code_points"), "doc_id"))["doc_id"].alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return lookup_join(
        signatures, groups.filter("group_size > 1"), signature_cols, "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, with all their original columns."""
    duplicate_ids = (
        find_exact_duplicates(documents).filter(~F.col("kept")).select("doc_id")
    )
    return exclude_keys(
        deduplicate_by_id(documents), materialize(duplicate_ids, "copies")
    )


def chunk_content(content: Column) -> Column:
    """Split bytes into content-defined chunks, each a string with one Latin-1 character per byte.

    The rolling hash is implemented as a regex, so the JVM scans without creating a row per byte.
    """
    parity_patterns = {
        str(bit): "[" + "".join(rf"\x{byte:02x}" for byte in range(bit, 256, 2)) + "]"
        for bit in (0, 1)
    }
    boundary_pattern = "".join(parity_patterns[bit] for bit in BOUNDARY_BITS)
    min_prefix, max_prefix = (
        size - len(BOUNDARY_BITS) for size in (MIN_CHUNK_BYTES, MAX_CHUNK_BYTES)
    )
    chunk_pattern = f"(?s).{{{min_prefix},{max_prefix}}}?{boundary_pattern}|.{{1,{MAX_CHUNK_BYTES}}}"
    return F.regexp_extract_all(
        F.decode(content, "ISO-8859-1"), F.lit(chunk_pattern), 0
    )


def _normalise_texts(documents: DataFrame) -> DataFrame:
    return documents.select(
        "doc_id",
        F.length("text").alias("code_points"),
        F.regexp_replace("text", WHITE_SPACE, "").cast("binary").alias("content"),
    )


def _build_chunk_signatures(documents: DataFrame, fingerprint_bits: int) -> DataFrame:
    """Build each text's signature: chunk `fingerprints`, plus `variants` to resolve collisions."""

    def fingerprint(chunk: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(chunk), 64 - fingerprint_bits)

    chunk_array = chunk_content(F.col("content"))
    signatures = _normalise_texts(documents).select(
        "doc_id",
        "code_points",
        F.sha2("content", 256).alias("text_sha256"),
        F.transform(chunk_array, fingerprint).alias("fingerprints"),
    )
    signatures = materialize(signatures, "recipes")
    candidates = _normalise_texts(
        among(documents, _find_duplicate_candidates(signatures))
    )
    chunks = candidates.select(
        "doc_id", F.posexplode(chunk_array).alias("place", "chunk")
    )
    chunks = chunks.withColumn("fingerprint", fingerprint(F.col("chunk")))
    distinct_chunks = chunks.select("fingerprint", "chunk").distinct()
    collisions = materialize(
        distinct_chunks.groupBy("fingerprint").count().filter("count > 1"), "clashes"
    )
    empty_variants = F.array().cast("array<int>")
    if collisions.isEmpty():
        return signatures.withColumn("variants", empty_variants)
    variants = _resolve_fingerprint_collisions(
        chunks.join(collisions, "fingerprint", "left_semi")
    )
    with_variants = signatures.join(variants, "doc_id", "left")
    return with_variants.withColumn("variants", F.coalesce("variants", empty_variants))


def _find_duplicate_candidates(signatures: DataFrame) -> DataFrame:
    """Return the ids of possible duplicates. Texts with different fingerprints cannot be equal."""
    digests = signatures.select("doc_id", F.xxhash64("fingerprints").alias("digest"))
    duplicate_digests = materialize(
        digests.groupBy("digest").count().filter("count > 1"), "shared-recipes"
    )
    candidates = lookup_join(digests, duplicate_digests, ["digest"], "left_semi")
    return materialize(candidates.select("doc_id"), "lookalikes")


def _resolve_fingerprint_collisions(chunks: DataFrame) -> DataFrame:
    """Number the distinct chunks per fingerprint and return each text's variant ids in order."""
    chunks = materialize(chunks, "clashing-chunks")
    variant_id = F.row_number().over(Window.partitionBy("fingerprint").orderBy("chunk"))
    variant_lookup = (
        chunks.select("fingerprint", "chunk")
        .distinct()
        .withColumn("variant", variant_id)
    )
    ordered_variants = F.sort_array(F.collect_list(F.struct("place", "variant")))[
        "variant"
    ]
    chunk_variants = lookup_join(chunks, variant_lookup, ["fingerprint", "chunk"])
    return materialize(
        chunk_variants.groupBy("doc_id").agg(ordered_variants.alias("variants")),
        "variants",
    )
