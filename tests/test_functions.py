"""Edge-case tests for column expressions. All names, numbers and corrupted text are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from hubwright.functions import business_rules as rules
from hubwright.functions import parsing, text
from hubwright.functions.clock import as_utc
from hubwright.functions.hashing import hash_key, identity_key
from hubwright.sources.landing import drop_date


@pytest.fixture
def check(frame):
    """Return a helper that asserts a single-column function maps each input to its expected output."""

    def assert_outputs(column_fn, data_type: str, cases: dict) -> None:
        actual_df = frame(f"value {data_type}", *zip(cases)).select(
            "value", column_fn("value")
        )
        assert dict(actual_df.collect()) == cases

    return assert_outputs


def sha256_hex(content: str) -> str:
    return sha256(content.encode()).hexdigest()


def test_identity_key_ignores_case_and_trims_spaces_but_not_tabs(check):
    expected_hash = "800daf1d516565f0768e00b03faa63185a9860916d2848e929a079bf2f56ad29"
    cases = {
        "CRM-100": expected_hash,
        " crm-100 ": expected_hash,
        "CRM-100\t": sha256_hex("CRM||CRM-100\t"),
    }
    cases |= {
        None: sha256_hex("CRM||^^"),
        " ": sha256_hex("CRM||"),
        "straße": sha256_hex("CRM||STRASSE"),
    }
    check(lambda column: identity_key("CRM", column), "STRING", cases)


def test_hash_key_uses_canonical_string_for_each_type(frame):
    df = frame(
        "a BOOLEAN, b DECIMAL(18,2), c DATE, d TIMESTAMP_NTZ, e INT",
        (
            True,
            Decimal("1.50"),
            date(2026, 7, 1),
            datetime(2026, 7, 1, 8, 0, 0, 120_000),
            None,
        ),
    )
    (actual_hash,) = df.select(hash_key(*df.columns)).first()
    assert actual_hash == sha256_hex(
        "TRUE||1.50||2026-07-01||2026-07-01 08:00:00.12||^^"
    )


def test_utc_conversion_is_independent_of_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    dst_overlap_timestamp = F.timestamp_seconds(1_793_511_000 + 3600 * F.col("id"))
    utc_timestamps = spark.range(2).select(as_utc(dst_overlap_timestamp)).collect()
    assert utc_timestamps == [
        (datetime(2026, 11, 1, 5, 30),),
        (datetime(2026, 11, 1, 6, 30),),
    ]


def test_encoding_repair_reverses_one_mojibake_layer_and_preserves_valid_text(check):
    double_mojibake = "SÃ£o".encode().decode("latin-1")
    unchanged = ["São Paulo", "ÁREA Â", "日本Ã", "SÃ£o 日本", "câmara", "", None]
    cases = {" SÃ£o Paulo": " São Paulo", double_mojibake: "SÃ£o"} | dict(
        zip(unchanged, unchanged)
    )
    check(text.repaired_text, "STRING", cases)


@pytest.mark.parametrize(
    ("standardize", "cases"),
    [
        (
            text.standard_phone,
            {"+55 (11) 90000-0001": "11900000001", "9000-0001": None},
        ),
        (
            text.standard_cpf,
            {"123.456.789-00": "12345678900", "0" * 11: None, "12" * 6: None},
        ),
        (
            text.standard_email,
            {" Ana@@X.test\t": "ana@x.test", "a@b@c": None, "@x": None},
        ),
    ],
)
def test_contact_standardization_is_idempotent(check, standardize, cases):
    idempotency_cases = {value: value for value in cases.values()}
    check(standardize, "STRING", cases | idempotency_cases)


def test_amount_parsing_is_strict(check):
    valid_cases = {
        " -3.5 ": Decimal("-3.50"),
        "999999999999.99": Decimal("999999999999.99"),
    }
    invalid_inputs = [
        "1,5",
        "1e3",
        "+1",
        ".5",
        "1.234",
        "12\n",
        "1234567890123",
        "١٢",
        "",
        None,
    ]
    check(parsing.amount, "STRING", valid_cases | dict.fromkeys(invalid_inputs))


def test_timestamp_parsing_is_strict(check):
    invalid_inputs = [
        "2026-02-30 10:00:00",
        "2026-7-5 10:00:00",
        "2026-07-25T10:00:00",
        "2026-07-25",
    ]
    valid_cases = {"2026-07-25 10:00:00": datetime(2026, 7, 25, 10)}
    check(parsing.exact_time, "STRING", valid_cases | dict.fromkeys(invalid_inputs))


def test_json_members_preserve_original_formatting(check):
    valid_cases = {
        '{"n": 1.50, "s": "a,\\"}", "z": null}': [
            ("n", "1.50"),
            ("s", 'a,"}'),
            ("z", None),
        ],
        '{"o": {"k": [1, 2.0]}}': [("o", '{"k": [1, 2.0]}')],
        "{}": [],
    }
    invalid_inputs = [
        "[1]",
        "null",
        "not json",
        '{"a":1} tail',
        "{'a':1}",
        '{"a":',
        "",
        None,
    ]
    check(parsing.json_members, "STRING", valid_cases | dict.fromkeys(invalid_inputs))


def test_drop_date_extracts_first_date_in_path(check):
    cases = {
        "/crm/2026/07/27/2026/08/01/x": date(2026, 7, 27),
        "/crm/2026/13/01/x": None,
    }
    check(drop_date, "STRING", cases | {"/crm/manual/x": None})


def test_customer_group_and_payment_terms_change_at_thresholds(check):
    def get_group_and_terms(total_spent):
        group = rules.customer_group(total_spent)
        return F.array(group, rules.payment_terms(group))

    cases = {
        None: ["Prospect", "PREPAID"],
        Decimal("999.99"): ["Retail", "NET15"],
        Decimal(1000): ["Silver", "NET30"],
        Decimal(5000): ["Gold", "NET45"],
        Decimal(15000): ["Corporate", "NET60"],
    }
    check(get_group_and_terms, "DECIMAL(18,2)", cases)


def test_loyalty_tier_changes_at_thresholds(check):
    cases = {
        -1: "Bronze",
        999: "Bronze",
        1000: "Silver",
        5000: "Gold",
        15000: "Platinum",
    }
    check(rules.loyalty_tier, "INT", cases)


def test_earned_points_are_truncated_toward_zero(check):
    cases = {Decimal("12.39"): 123, Decimal("-12.39"): -123, None: 0}
    check(rules.earned_points, "DECIMAL(18,2)", cases)


def test_credit_limit_applies_floor_bonus_and_cap(frame):
    cases = {
        (None, None): "3000.00",
        (Decimal(0), 21): "4500.00",
        (Decimal("1000.01"), 20): "3500.04",
        (Decimal("1000.01"), 21): "5250.05",
        (Decimal(10**15), 21): "250000.00",
    }
    df = frame("spent DECIMAL(18,2), orders INT", *cases)
    limits = df.select("*", rules.credit_limit("spent", "orders")).collect()
    assert {(spent, orders): str(limit) for spent, orders, limit in limits} == cases
