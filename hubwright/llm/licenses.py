"""Per-file licence detection using only built-in Spark functions.

Notices are matched to licence templates by the cosine similarity of their TF-IDF vectors. The
vectors are sparse, so the dot product is a join on shared terms. A file without its own notice
inherits the licence of the nearest ancestor directory that has a licence file.
"""

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubwright.llm.corpus import deduplicate_by_id
from hubwright.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from hubwright.operators.skew import lookup_join
from hubwright.sources.scratch import materialize
from hubwright.sources.tables import create_local_dataframe

UNRECOGNISED = "NOASSERTION"

# Limits the broadcast template index to about two million rows.
MAX_TEMPLATE_CHARACTERS = 2_000_000

LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][\w.-]*?)?(\.(txt|md|rst|lesser|lib))?$"
)
SOURCE_FILE = r"(?i)\.(?!(txt|md|rst|lesser|lib)$)[a-z]+$"
LICENSE_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights reserved|public domain|redistribut|\bcc[ -]?(by|0)\b"
COMMENT_BLOCK = r"(?m)(?:^[ \t]*(?:#|//|/?\*|--|;|%)[^\n]*\n?)++"
BLANK_LINE = r"\n[ \t\r]*\n"
WORD = r"[0-9]+(?:\.[0-9]+)?|\p{L}+"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Assign each file (doc_id, path, text) a licence from `templates`, given as (name, text).

    Returns (doc_id, path, license, similarity, declared_in, inherited). `declared_in` is the path
    of the file that declares the licence. The last four columns are null if no licence applies. A
    licence file that matches no template yields `UNRECOGNISED` and still overrides those in
    ancestor directories. Ties are broken by longest template, then by licence name and path.

    Texts are scanned in full regardless of length. A null or empty text has no notice, and a null
    path has no directory. Rows with a null id are dropped, and duplicate ids keep the greatest
    text. Other columns are ignored. Empty input produces empty output.
    """
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Templates may hold {MAX_TEMPLATE_CHARACTERS} characters at most"
        )
    files = deduplicate_by_id(files.select("doc_id", "path", "text"))
    templates_df = create_local_dataframe(
        files.sparkSession, templates, "license STRING, wording STRING"
    )
    notices = materialize(_extract_notices(files), "notices")
    matches = _find_best_templates(
        notices, templates_df, len(templates), min_similarity
    )
    matched_notices = lookup_join(
        notices.select("doc_id", "notice"), matches, ["notice"]
    )
    best_per_file = matched_notices.groupBy("doc_id").agg(F.min("match").alias("match"))
    fallback = F.when(
        _is_license_file(),
        _build_match_struct(F.lit(UNRECOGNISED), F.lit(0.0), F.lit(0.0)),
    )
    declared = (
        files.select("doc_id", "path")
        .join(best_per_file, "doc_id", "left")
        .withColumn("match", F.coalesce("match", fallback))
        .withColumn("directory", _directory_parts(F.col("path")))
    )
    return _inherit_directory_licenses(materialize(declared, "declared"))


def _is_license_file() -> Column:
    return F.col("path").rlike(LICENSE_FILE) & ~F.col("path").rlike(SOURCE_FILE)


def _extract_notices(files: DataFrame) -> DataFrame:
    """Extract lines, paragraphs, comment blocks and whole licence files with licence keywords."""
    blocks = F.concat(
        F.split("text", "\n"),
        F.split("text", BLANK_LINE),
        F.regexp_extract_all("text", F.lit(COMMENT_BLOCK), 0),
        F.array(F.when(_is_license_file(), F.col("text"))),
    )
    notice_text = F.explode(
        F.array_distinct(
            F.filter(blocks, lambda block: block.rlike(LICENSE_KEYWORD_PATTERN))
        )
    )
    notices = files.filter(F.col("text").rlike(LICENSE_KEYWORD_PATTERN)).select(
        "doc_id", notice_text.alias("wording")
    )
    return notices.withColumn("notice", F.unhex(F.sha2("wording", 256)))


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute log-scaled unigram and bigram frequencies after deduplicating by `keys`."""
    words = F.regexp_extract_all(F.lower("wording"), F.lit(WORD), 0)
    next_words = F.slice("words", 2, F.size("words"))
    bigrams = F.zip_with(
        "words", next_words, lambda left, right: F.concat(left, F.lit(" "), right)
    )
    return (
        texts.dropDuplicates(list(keys))
        .select(*keys, words.alias("words"))
        .select(
            *keys, F.explode(F.concat("words", F.array_compact(bigrams))).alias("term")
        )
        .groupBy(*keys, "term")
        .agg((1 + F.log(F.count("*"))).alias("frequency"))
    )


def _build_template_index(templates_df: DataFrame, n_templates: int) -> DataFrame:
    """Build an inverted index of each term's IDF and its TF-IDF weight per template."""
    with_ids = templates_df.withColumn("template", F.xxhash64("license", "wording"))
    doc_frequency = F.count("*").over(Window.partitionBy("term"))
    weight = F.col("frequency") * F.col("rarity")
    norm = F.sqrt(F.sum(weight**2).over(Window.partitionBy("template")))
    posting = F.struct(
        "template", "license", "template_norm", weight.alias("template_weight")
    )
    return (
        _term_frequencies(with_ids, "template", "license")
        .withColumn("rarity", 1 + F.log(n_templates / doc_frequency))
        .withColumn("template_norm", norm)
        .groupBy("term", "rarity")
        .agg(F.collect_list(posting).alias("postings"))
    )


def _find_best_templates(
    notices: DataFrame, templates_df: DataFrame, n_templates: int, min_similarity: float
) -> DataFrame:
    """Find the best match for each distinct notice. IDF depends only on the templates."""
    index = F.broadcast(
        materialize(_build_template_index(templates_df, n_templates), "template-terms")
    )
    # Out-of-vocabulary terms are mostly names and years, so give them a moderate IDF.
    idf = F.coalesce("rarity", F.lit(1 + log(max(n_templates, 1)) / 2))
    terms = (
        _term_frequencies(notices, "notice")
        .join(index, "term", "left")
        .withColumn("weight", F.col("frequency") * idf)
        .withColumn(
            "norm",
            F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("notice"))),
        )
    )
    dot = F.sum(F.col("weight") * F.col("template_weight"))
    match = _build_match_struct(
        F.col("license"), F.col("similarity"), F.round("template_norm", 6)
    )
    return (
        terms.select("notice", "weight", "norm", F.inline("postings"))
        .groupBy("notice", "norm", "template", "license", "template_norm")
        .agg(
            F.round(dot / F.col("norm") / F.col("template_norm"), 6).alias("similarity")
        )
        .filter(F.col("similarity") >= min_similarity)
        .groupBy("notice")
        .agg(F.min(match).alias("match"))
    )


def _build_match_struct(
    name: Column, similarity: Column, template_norm: Column
) -> Column:
    """Build a struct that sorts better matches first."""
    rank = F.array(
        (name == ALL_RIGHTS_RESERVED).cast("double"), -similarity, -template_norm
    )
    return F.struct(
        rank.alias("rank"), name.alias("license"), similarity.alias("similarity")
    )


def _directory_parts(path: Column) -> Column:
    parts = F.array_remove(F.array_remove(F.split(path, "/"), ""), ".")
    return F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))


def _inherit_directory_licenses(declared: DataFrame) -> DataFrame:
    """Fill in missing licences from the nearest ancestor directory with a licence file."""
    declaration = F.struct("match", F.col("path").alias("declared_in"))
    directory_licenses = (
        declared.filter(_is_license_file())
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(F.min(declaration).alias("nearest"))
    )
    depth = F.explode(F.sequence(F.lit(0), F.size("directory")))
    ancestors = (
        declared.select("directory")
        .dropna()
        .distinct()
        .withColumn("depth", depth)
        .withColumn("ancestor", F.slice("directory", 1, "depth"))
    )
    nearest = (
        lookup_join(ancestors, directory_licenses, ["ancestor"])
        .groupBy("directory")
        .agg(F.max_by("nearest", "depth").alias("nearest"))
    )
    resolved = F.when(F.col("match").isNotNull(), declaration).otherwise(
        F.col("nearest")
    )
    return lookup_join(declared, nearest, ["directory"], "left").select(
        "doc_id",
        "path",
        resolved["match"]["license"].alias("license"),
        resolved["match"]["similarity"].alias("similarity"),
        resolved["declared_in"].alias("declared_in"),
        F.when(resolved.isNotNull(), F.col("match").isNull()).alias("inherited"),
    )
