"""Advisors that answer review requests: a language model if configured, otherwise fixed rules.

Both return rows of (table_name, answered_by, result, error_message) for `review.parse_answers`.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass, field
from http.client import HTTPException
from urllib.request import Request, urlopen

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hubwright.functions.columns import record
from hubwright.keys.review import ANSWER_JSON_SCHEMA, CANDIDATE_FIELDS, RULES
from hubwright.session import map_in_parallel
from hubwright.sources.tables import create_local_dataframe

MODEL_SETTING = "spark.hubwright.model"

# Matches the column names of immutable identifiers assigned by a source system.
ISSUED_IDENTIFIER = r"(?i)(^|_)(id|sku|sequential|sequence)\z"

_ANSWERS = "table_name STRING, answered_by STRING, result STRING, error_message STRING"


@dataclass(frozen=True)
class ChatModel:
    """Client for a language model served by a chat completions endpoint."""

    url: str
    name: str
    token: str | None = field(default=None, repr=False)
    timeout_seconds: float = 120

    @classmethod
    def from_session(cls, spark: SparkSession) -> "ChatModel | None":
        """Build a client from `spark.hubwright.model.url`, `.name` and `.token` if a URL is set."""
        if url := spark.conf.get(f"{MODEL_SETTING}.url", None):
            token = spark.conf.get(f"{MODEL_SETTING}.token", None)
            return cls(url, spark.conf.get(f"{MODEL_SETTING}.name"), token)
        return None

    def __call__(self, prompt: str) -> str:
        body = {
            "model": self.name,
            "messages": [{"role": "user", "content": prompt}],
            "temperature": 0,
            "response_format": {
                "type": "json_schema",
                "json_schema": {
                    "name": "answer",
                    "strict": True,
                    "schema": ANSWER_JSON_SCHEMA,
                },
            },
        }
        request = Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if self.token:
            request.add_unredirected_header("Authorization", f"Bearer {self.token}")
        with urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]


def answer(requests: DataFrame) -> DataFrame:
    """Answer review requests with the session's model, or with the rules if none is configured."""
    model = ChatModel.from_session(requests.sparkSession)
    return (
        recommend_with_model(requests, model, model.name)
        if model
        else recommend_with_rules(requests)
    )


def recommend_with_model(
    requests: DataFrame, completion_fn: Callable[[str], str], model_name: str
) -> DataFrame:
    """Call the model once per table. Calls run on the driver because Spark may re-execute tasks."""

    def call_model(request: Row) -> tuple:
        try:
            return request.table_name, model_name, completion_fn(request.prompt), None
        except (OSError, HTTPException, ValueError, LookupError, TypeError) as error:
            return (
                request.table_name,
                model_name,
                None,
                f"{type(error).__name__}: {error}",
            )

    spark = requests.sparkSession
    prompts = requests.selectExpr("table_name", "prompt").collect()
    return create_local_dataframe(
        spark, map_in_parallel(spark, call_model, prompts), _ANSWERS
    )


def recommend_with_rules(requests: DataFrame) -> DataFrame:
    """Recommend the smallest, then highest-scoring, candidate that identifies the table's entity.

    All of its columns must be source-assigned identifiers, and one must be named after the entity
    or have no entity prefix: in an orders table, `customer_id` is a foreign key even if it is
    unique. Ties require manual review.
    """
    entity = F.regexp_extract(F.lower("table_name"), r"([^_.]+?)s?\z", 1)

    def is_entity_identifier(name: Column) -> Column:
        prefix = F.regexp_replace(F.lower(name), ISSUED_IDENTIFIER, "")
        return (prefix == "") | (F.substring_index(prefix, "_", -1) == entity)

    def is_eligible(key: Column) -> Column:
        is_source_assigned = F.forall(
            key["columns"], lambda name: name.rlike(ISSUED_IDENTIFIER)
        )
        return is_source_assigned & F.exists(key["columns"], is_entity_identifier)

    def with_rank(key: Column) -> Column:
        return record(
            rank=record(size=key["key_size"], shortfall=-key["score"]), key=key
        )

    fields = ", ".join(
        f"{name} {data_type}" for name, data_type in CANDIDATE_FIELDS.items()
    )
    eligible_keys = F.filter(
        F.from_json("candidates_json", f"array<struct<{fields}>>"), is_eligible
    )
    first = F.get("ranking", 0)
    second = F.get("ranking", 1)
    best_key = F.when(~first["rank"].eqNullSafe(second["rank"]), first["key"])
    return requests.withColumn(
        "ranking", F.sort_array(F.transform(eligible_keys, with_rank))
    ).select(
        "table_name",
        F.lit(RULES).alias("answered_by"),
        F.to_json(_build_recommendation(best_key)).alias("result"),
        F.lit(None).cast("string").alias("error_message"),
    )


def _build_recommendation(key: Column) -> Column:
    """Build the recommendation struct for `key`, which is null if no candidate was selected."""
    is_high_confidence = (key["classification"] == "STRONG") & (
        key["snapshot_count"] > 1
    )
    is_unique = key["uniqueness_ratio"] == 1
    warnings = F.array(
        F.when(key["stability_ratio"] < 1, "The key does not hold in every snapshot"),
        F.when(key["snapshot_count"] < 2, "One snapshot does not show stability"),
    )
    return record(
        recommended_columns=F.coalesce(key["columns"], F.array()),
        decision=F.when(key.isNull(), "NEEDS_REVIEW").otherwise("RECOMMENDED"),
        confidence=F.when(is_high_confidence, "HIGH")
        .when(is_unique, "MEDIUM")
        .otherwise("LOW"),
        explanation=F.coalesce(
            F.concat(
                F.lit("The smallest identifier of the table's own entity: "),
                key["reason"],
            ),
            F.lit(
                "No one candidate stands out as the identifier of the table's own entity"
            ),
        ),
        warnings=F.array_compact(warnings),
    )
