"""Row-level quality gate: valid Bronze rows are cast and stored, invalid ones quarantined as is.

The raw vault loads all Bronze rows regardless. The gate is for consumers that need validated data.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubwright.functions.columns import quote
from hubwright.functions.hashing import is_not_blank
from hubwright.functions.parsing import amount, cast_if_matching, exact_time
from hubwright.operators.grouping import union_all
from hubwright.session import map_in_parallel
from hubwright.sources.catalog import Schema
from hubwright.sources.tables import Tables

FAILED_COLUMNS = "_failed_columns"
REPORT_TABLE = "quality_report"


@dataclass(frozen=True)
class Rule:
    """A predicate for a column's non-null values and the conversion applied to accepted values."""

    holds: Callable[[Column], Column]
    stored_as: Callable[[Column], Column] = lambda value: value


def parsing_rule(parse: Callable[[Column], Column]) -> Rule:
    return Rule(
        lambda text: parse(F.trim(text)).isNotNull(), lambda text: parse(F.trim(text))
    )


def allowed_values_rule(*allowed: str) -> Rule:
    return Rule(lambda text: F.trim(text).isin(*allowed))


def between(min_value: float, max_value: float) -> Rule:
    return Rule(lambda value: value.try_cast("double").between(min_value, max_value))


TIME = parsing_rule(exact_time)
COUNT = parsing_rule(lambda text: cast_if_matching(text, "[0-9]{1,9}", "int"))
EMAIL = Rule(lambda text: F.trim(text).rlike(r"\A[^@\s]+@[^@\s]+\z"))

# Types and domains from the data dictionary. Keys and rescued values are checked in every table.
RULES = {
    "crm_customers": {
        "annual_income": between(25_000, 350_000),
        "email": EMAIL,
        "status": allowed_values_rule("ACTIVE", "INACTIVE", "PROSPECT"),
        "risk_score": between(0, 100),
    },
    "erp_customers": {
        "tax_category": allowed_values_rule("Normal", "Simples", "MEI"),
        "invoice_email": EMAIL,
    },
    "ecommerce_customers": {"email_address": EMAIL},
    "loyalty_customers": {
        "tier": allowed_values_rule("Bronze", "Silver", "Gold", "Platinum")
    },
    "erp_orders": {
        "order_purchase_timestamp": TIME,
        "order_approved_at": TIME,
        "order_delivered_carrier_date": TIME,
        "order_delivered_customer_date": TIME,
        "order_estimated_delivery_date": TIME,
    },
    "erp_payments": {
        "payment_sequential": COUNT,
        "payment_installments": COUNT,
        "payment_value": parsing_rule(amount),
    },
    "ecommerce_sellers": {"seller_rating": between(3.5, 5)},
}


def run_quality_gate(
    bronze: Tables, target: Schema, rules: Mapping[str, Mapping[str, Rule]] = RULES
) -> None:
    """Rebuild `<table>_accepted` and `<table>_quarantine` for each table, plus the quality report.

    Only the report aggregation shuffles, and malformed values never fail the job.
    """

    def validate_and_write(table_name: str) -> DataFrame:
        df = bronze[table_name]
        table_rules = rules.get(table_name, {})
        applicable_rules = {
            column: table_rules[column]
            for column in df.columns
            if column in table_rules
        }
        failure_conditions = _build_failure_conditions(df, applicable_rules)
        failed_columns = F.array(
            *(
                F.when(failure_conditions[column], column)
                for column in sorted(failure_conditions)
            )
        )
        validated_df = df.withColumn(FAILED_COLUMNS, F.array_compact(failed_columns))
        is_valid = F.size(FAILED_COLUMNS) == 0
        typed_columns = {
            column: rule.stored_as(F.col(quote(column)))
            for column, rule in applicable_rules.items()
        }
        accepted_df = (
            validated_df.filter(is_valid)
            .drop(FAILED_COLUMNS)
            .withColumns(typed_columns)
        )
        target.table(f"{table_name}_accepted").overwrite(accepted_df)
        target.table(f"{table_name}_quarantine").overwrite(
            validated_df.filter(~is_valid)
        )
        return _count_failures(
            read_validation_results(target, table_name), list(failure_conditions)
        )

    target.table(REPORT_TABLE).overwrite(
        union_all(map_in_parallel(target.spark, validate_and_write, bronze))
    )


def read_validation_results(target: Schema, table_name: str) -> DataFrame:
    """Read the stored validation result for each row of a Bronze table."""
    accepted_df, quarantined_df = target.read(
        [f"{table_name}_accepted", f"{table_name}_quarantine"]
    ).values()
    return union_all(
        df.select(
            F.lit(table_name).alias("table_name"),
            F.col(quote(df.columns[0])).alias("business_key"),
            F.col("_source_date").alias("source_date"),
            F.col("_ingested_at").alias("ingested_at"),
            (F.size(FAILED_COLUMNS) == 0).alias("accepted"),
            F.col(FAILED_COLUMNS).alias("failed_columns"),
        )
        for df in (quarantined_df, accepted_df.withColumn(FAILED_COLUMNS, F.array()))
    )


def _build_failure_conditions(
    df: DataFrame, rules: Mapping[str, Rule]
) -> dict[str, Column]:
    """Map each checked column to a condition that is true when it fails validation."""
    key = df.columns[0]
    conditions = {
        key: ~is_not_blank(quote(key)),
        "_rescued_data": F.isnotnull("_rescued_data"),
    }
    for column, rule in rules.items():
        value = F.col(quote(column))
        is_invalid = value.isNotNull() & ~rule.holds(value).eqNullSafe(True)
        conditions[column] = is_invalid | conditions.get(column, False)
    return conditions


def _count_failures(results_df: DataFrame, checked_columns: list[str]) -> DataFrame:
    """Count checked and failed rows per source date and column."""
    failed_count = F.array_contains("failed_columns", F.col("column_name")).cast(
        "int"
    ) * F.col("count")
    return (
        results_df.groupBy("table_name", "source_date", "failed_columns")
        .count()
        .withColumn("column_name", F.explode(F.lit(checked_columns)))
        .groupBy("table_name", "source_date", "column_name")
        .agg(
            F.sum("count").alias("rows_checked"),
            F.sum(failed_count).alias("rows_failed"),
        )
    )
