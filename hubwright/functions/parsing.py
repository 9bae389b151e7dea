"""Strict parsers for amount, timestamp and JSON strings. Invalid input yields null, not an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from hubwright.functions.business_rules import MONEY
from hubwright.functions.columns import ColumnOrName, as_column, record

# Source system amount format: up to 12 integer digits and 2 decimal places.
AMOUNT_PATTERN = r"-?[0-9]{1,12}([.][0-9]{1,2})?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_TOKEN = _JSON_STRING + r'|[{}\[\],]|[^"{}\[\],]++'
_JSON_MEMBER = rf"(?s)\A\s*({_JSON_STRING})\s*:\s*(.*\S)"


def cast_if_matching(text: Column, pattern: str, data_type: DataType | str) -> Column:
    """Cast the string if it fully matches the pattern; otherwise return null."""
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def amount(text: ColumnOrName, data_type: DataType | str = MONEY) -> Column:
    """Parse a monetary amount, allowing surrounding spaces but not commas, exponents or words."""
    return cast_if_matching(F.trim(text), AMOUNT_PATTERN, data_type)


def exact_time(text: ColumnOrName) -> Column:
    """Parse a timestamp in strict yyyy-MM-dd HH:mm:ss format."""
    return cast_if_matching(
        as_column(text).cast("string"), TIME_PATTERN, "timestamp_ntz"
    )


def json_members(text: ColumnOrName) -> Column:
    """Return a JSON object's top-level members as array<struct<name, value>>, or null if invalid.

    Strings are decoded and other values keep their original formatting. `from_json` would turn
    136.50 into 136.5, so it is used only for validation and members are parsed from the raw text.
    """
    initial_state = record(
        depth=F.lit(0),
        outside=F.lit(""),
        member=F.lit(""),
        members=F.array().cast("array<string>"),
    )
    tokens = F.regexp_extract_all(text, F.lit(_JSON_TOKEN), 0)
    is_object = F.from_json(text, "map<string,string>", STRICT_JSON).isNotNull()
    return F.when(
        is_object,
        F.aggregate(tokens, initial_state, _consume_json_token, _parse_json_members),
    )


def _consume_json_token(cut: Column, piece: Column) -> Column:
    """Advance the parser state by one token. A top-level comma or closing brace ends a member."""
    is_outside = cut["depth"] < 1
    ends_member = (cut["depth"] == 1) & piece.isin(",", "}")
    outside = cut["outside"]
    member = cut["member"]
    members = cut["members"]
    return record(
        depth=cut["depth"]
        + piece.isin("{", "[").cast("int")
        - piece.isin("}", "]").cast("int"),
        outside=F.when(is_outside, F.concat(outside, piece)).otherwise(outside),
        member=F.when(is_outside | ends_member, "").otherwise(F.concat(member, piece)),
        members=F.when(ends_member, F.array_append(members, member)).otherwise(members),
    )


def _parse_json_members(cut: Column) -> Column:
    def parse_member(member: Column) -> Column:
        return record(
            name=_parse_json_value(F.regexp_extract(member, _JSON_MEMBER, 1)),
            value=_parse_json_value(F.regexp_extract(member, _JSON_MEMBER, 2)),
        )

    members = F.filter(cut["members"], lambda member: member.contains('"'))
    has_no_trailing_content = cut["outside"].rlike(r"\A\s*\{\s*\z")
    return F.when(has_no_trailing_content, F.transform(members, parse_member))


def _parse_json_value(text: Column) -> Column:
    decoded = F.get(
        F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>"), 0
    )
    content = F.when(text.contains("\\"), decoded).otherwise(F.btrim(text, F.lit('"')))
    return F.when(text.startswith('"'), content).when(text != "null", text)
