"""Supervised match model that distinguishes individuals within a household sharing contact details.

Each comparison of two identities yields agree, disagree or unknown. Training pairs are aggregated
by outcome pattern first, so the logistic regression iterates over a small weighted table
regardless of the number of pairs.
"""

from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubwright.functions.clock import utc_now
from hubwright.functions.text import null_if_empty, normalize_letters
from hubwright.identity import labels
from hubwright.identity.candidates import CONTACT_ATTRIBUTES, PAIR_COLUMNS, agree
from hubwright.session import run_in_parallel
from hubwright.sources.catalog import Schema
from hubwright.sources.tables import create_local_dataframe
from hubwright.vault.model import KeySource

MODEL_ATTRIBUTES = (*CONTACT_ATTRIBUTES, "name", "given_name", "family_name")

# Pairs whose left hash key ends in one of these digits (25% of pairs) form the test split.
TEST_SPLIT_DIGITS = "0123"
DEFAULT_MATCH_PROBABILITY = 0.5

_METRICS_SCHEMA = """test_pairs BIGINT, positive_share DOUBLE, mean_probability DOUBLE,
              area_under_roc DOUBLE"""


def with_name_parts(identities: DataFrame) -> DataFrame:
    """Replace the source name columns with a normalized `given` and `family` name or initial.

    "Last, First" is reordered, and a single-word name is treated as the family name.
    """
    reordered_name = F.regexp_replace("name", r"(?s)\A([^,]*+),(.*)", "$2 $1")
    given = F.coalesce(
        null_if_empty(F.substring_index(normalize_letters("given_name"), " ", 1)),
        F.when(F.size("words") > 1, F.get("words", 0)),
    )
    family = F.coalesce(
        null_if_empty(F.substring_index(normalize_letters("family_name"), " ", -1)),
        null_if_empty(F.element_at("words", -1)),
    )
    return (
        identities.withColumn("words", F.split(normalize_letters(reordered_name), " "))
        .withColumns({"given": given, "family": family})
        .drop("name", "given_name", "family_name", "words")
    )


def compare_pairs(pairs: DataFrame) -> DataFrame:
    """Compute each candidate pair's `outcomes` from attributes only, never ids or hash keys."""
    outcomes = F.array(
        *map(agree, CONTACT_ATTRIBUTES),
        *(
            compare(part)
            for part in ("given", "family")
            for compare in (_is_fuzzy_name_match, _has_same_initial)
        ),
        _email_starts_with_name("lhs", "rhs") & _email_starts_with_name("rhs", "lhs"),
    )
    return pairs.select(*PAIR_COLUMNS, outcomes.alias("outcomes"))


def label_pairs(comparisons: DataFrame, master: DataFrame) -> DataFrame:
    """Add `label` and `split`. A pair is labelled if both of its ids are in the customer master."""
    left_key, right_key = PAIR_COLUMNS
    person_identities = labels.identities_by_person(master, KeySource.hashed)
    master_ids = labels.get_distinct_identities(person_identities).withColumn(
        "is_listed", F.lit(True)
    )
    positives = (
        labels.build_ground_truth_pairs(person_identities)
        .select("a", "b", F.lit(1.0))
        .distinct()
    )
    split = (
        F.when(F.isnull("left_listed") | F.isnull("right_listed"), "unlabelled")
        .when(F.right(left_key, F.lit(1)).isin(*TEST_SPLIT_DIGITS), "test")
        .otherwise("train")
    )
    return (
        comparisons.join(master_ids.toDF(left_key, "left_listed"), left_key, "left")
        .join(master_ids.toDF(right_key, "right_listed"), right_key, "left")
        .join(positives.toDF(*PAIR_COLUMNS, "label"), list(PAIR_COLUMNS), "left")
        .select(
            *PAIR_COLUMNS,
            "outcomes",
            split.alias("split"),
            F.zeroifnull("label").alias("label"),
        )
    )


def train(labelled_pairs: DataFrame) -> LogisticRegressionModel | None:
    """Fit a model on the training split, or return None if it does not contain both classes."""
    train_pairs = labelled_pairs.filter("split = 'train'")
    (has_both_classes,) = train_pairs.agg(F.min("label") < F.max("label")).first()
    if not has_both_classes:
        return None
    patterns = train_pairs.groupBy("outcomes", "label").agg(
        F.count("*").alias("weight")
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=1e-3, maxIter=40, tol=1e-4
    )
    return regression.fit(_with_features(patterns))


def predict(comparisons: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Add `match_probability`. Use `LogisticRegressionModel.load` to load a saved model."""
    if model is None:
        return comparisons.withColumn(
            "match_probability", F.lit(DEFAULT_MATCH_PROBABILITY)
        )
    probability = vector_to_array(F.col("probability"))[1].alias("match_probability")
    return model.transform(_with_features(comparisons)).select(
        *comparisons.columns, probability
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC and calibration metrics for the test split."""
    test_pairs = predictions.filter("split = 'test'")
    stats = test_pairs.agg(F.count("*"), F.avg("label"), F.avg("match_probability"))
    pair_count, positive_share, mean_probability = stats.first()
    auc = None
    if pair_count and 0 < positive_share < 1:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="match_probability", numBins=0
        )
        auc = evaluator.evaluate(test_pairs)
    return create_local_dataframe(
        predictions.sparkSession,
        [(pair_count, positive_share, mean_probability, auc)],
        _METRICS_SCHEMA,
    )


def train_and_store(labelled_pairs: DataFrame, target: Schema) -> DataFrame:
    """Fit a model, save it and its test metrics to the target schema, and score all pairs.

    Each call saves a model under `match_models/` and appends a row with its path to
    `match_model_quality`.
    """
    model = train(labelled_pairs)
    predictions = predict(labelled_pairs, model)
    path = f"{target.folder}/match_models/{uuid4().hex}" if model else None
    metrics, _ = run_in_parallel(
        target.spark, lambda: evaluate(predictions), lambda: model and model.save(path)
    )
    metadata = {"model_path": F.lit(path).cast("string"), "trained_at": utc_now()}
    target.table("match_model_quality").append(metrics.withColumns(metadata))
    return predictions


def _with_features(comparisons: DataFrame) -> DataFrame:
    """Add a `features` vector with two indicators per comparison: agree and disagree."""

    def encode_outcome(outcome: Column) -> Column:
        return F.array(outcome.eqNullSafe(True), outcome.eqNullSafe(False)).cast(
            "array<double>"
        )

    features = array_to_vector(F.flatten(F.transform("outcomes", encode_outcome)))
    return comparisons.withColumn("features", features)


def _is_fuzzy_name_match(part: str) -> Column:
    """Check whether two names are within edit distance 1; null if either is only an initial."""
    left = F.col(f"lhs.{part}")
    right = F.col(f"rhs.{part}")
    return F.when(
        (F.length(left) > 1) & (F.length(right) > 1), F.levenshtein(left, right, 1) >= 0
    )


def _has_same_initial(part: str) -> Column:
    return F.substring(f"lhs.{part}", 1, 1) == F.substring(f"rhs.{part}", 1, 1)


def _email_starts_with_name(email_side: str, name_side: str) -> Column:
    """Check whether one identity's email starts with the other's given name."""
    return F.upper(f"{email_side}.email").startswith(F.col(f"{name_side}.given"))
