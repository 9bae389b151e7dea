"""Build review requests for key candidates and parse the answers.

Requests contain only statistics and column names, never values from the tables.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubwright.functions.columns import record
from hubwright.functions.parsing import STRICT_JSON
from hubwright.sources.tables import create_local_dataframe

INSTRUCTION = """\
Decide which of the candidates below is the business key of the table.

Choose the smallest candidate that is stable across snapshots and that the source system issues \
as an identifier of the table's own records. Being unique is not enough: never choose a mutable \
attribute, such as a contact detail, a name, a balance or a time, and never choose load metadata. \
Choose only a candidate exactly as it is listed. Add a warning if there is just one snapshot to \
judge by. If no candidate suits, give an empty list and the decision NEEDS_REVIEW.

Answer with one JSON object that has recommended_columns (a list of column names), decision \
(RECOMMENDED or NEEDS_REVIEW), confidence (HIGH, MEDIUM or LOW), explanation (a sentence) and \
warnings (a list of sentences).

"""

CANDIDATE_FIELDS = {
    "columns": "ARRAY<STRING>",
    "key_size": "INT",
    "classification": "STRING",
    "score": "DOUBLE",
    "uniqueness_ratio": "DOUBLE",
    "null_rows": "BIGINT",
    "snapshot_count": "INT",
    "stability_ratio": "DOUBLE",
    "reason": "STRING",
}
ANSWER_SCHEMA = """recommended_columns ARRAY<STRING>, decision STRING, confidence STRING,
                   explanation STRING, warnings ARRAY<STRING>"""
ANSWER_JSON_SCHEMA = {
    "type": "object",
    "properties": {
        "recommended_columns": {"type": "array", "items": {"type": "string"}},
        "decision": {"type": "string", "enum": ["RECOMMENDED", "NEEDS_REVIEW"]},
        "confidence": {"type": "string", "enum": ["HIGH", "MEDIUM", "LOW"]},
        "explanation": {"type": "string"},
        "warnings": {"type": "array", "items": {"type": "string"}},
    },
    "required": [
        "recommended_columns",
        "decision",
        "confidence",
        "explanation",
        "warnings",
    ],
    "additionalProperties": False,
}
# Value of `answered_by` when the rule-based fallback is used instead of a model.
RULES = "rules"
# Prefix of the error message stored when an answer cannot be parsed.
MALFORMED_ANSWER = "Unexpected AI result JSON: "


def build_review_requests(
    candidates: DataFrame, table_names: Iterable[str], source_schema: str
) -> DataFrame:
    """Build one review request per table, including tables with no candidates."""
    candidate_entries = candidates.withColumnRenamed("key_columns", "columns").select(
        "table_name",
        record(rank="rank", facts=F.struct(*CANDIDATE_FIELDS)).alias("entry"),
    )
    tables = create_local_dataframe(
        candidates.sparkSession, zip(table_names), "table_name STRING"
    )
    prompt_prefix = F.lit(f"{INSTRUCTION}Table: {source_schema}.")
    prompt = F.concat(
        prompt_prefix, "table_name", F.lit("\n\nCandidates:\n"), "candidates_json"
    )
    return (
        candidate_entries.unionByName(tables, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            F.count("entry").cast("int").alias("candidate_count"),
            F.to_json(F.sort_array(F.collect_list("entry"))["facts"]).alias(
                "candidates_json"
            ),
        )
        .withColumn("prompt", prompt)
    )


def parse_answers(answers: DataFrame, candidates: DataFrame) -> DataFrame:
    """Parse answers (table_name, result, error_message) into recommendations.

    A failed or malformed answer affects only its own table. `offered` indicates whether the
    recommended key is one of the candidates, which detects hallucinated keys. Other columns pass
    through. Rule-based recommendations (see `answered_by`) get the status RULE_RECOMMENDED.
    """
    candidate_keys = candidates.groupBy("table_name").agg(
        F.collect_set("key_columns").alias("offers")
    )
    recommended_key = F.col("answer.recommended_columns")
    is_incomplete = F.isnull("answer.decision") | F.isnull(recommended_key)
    parse_error = F.concat(F.lit(MALFORMED_ANSWER), "result")
    error = F.coalesce("error_message", F.when(is_incomplete, parse_error))
    answered_by = (
        F.col("answered_by") if "answered_by" in answers.columns else F.lit(None)
    )
    status = (
        F.when(error.isNotNull(), "AI_ERROR")
        .when(
            (F.size(recommended_key) > 0) & (answered_by == RULES), "RULE_RECOMMENDED"
        )
        .when(F.size(recommended_key) > 0, "AI_RECOMMENDED")
        .otherwise("NEEDS_REVIEW")
    )
    return (
        answers.join(candidate_keys, "table_name", "left")
        .withColumn("answer", F.from_json("result", ANSWER_SCHEMA, STRICT_JSON))
        .select(
            *answers.drop("result", "error_message").columns,
            recommended_key.alias("recommended_bk"),
            F.col("answer.decision").alias("ai_decision"),
            "answer.confidence",
            "answer.explanation",
            "answer.warnings",
            error.alias("ai_error"),
            status.alias("status"),
            F.coalesce(F.array_contains("offers", recommended_key), F.lit(False)).alias(
                "offered"
            ),
        )
    )
