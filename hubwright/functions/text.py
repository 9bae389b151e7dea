"""Text encoding repair and contact detail standardization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hubwright.functions.columns import ColumnOrName, any_of, as_column

# UTF-8 lead bytes of accented letters and typographic marks, decoded as Latin-1.
MOJIBAKE_MARKERS = ("Ã", "Â", "â")

PHONE_DIGITS = 11
CPF_DIGITS = 11

ACCENTED_LETTERS = "ÁÀÂÃÄÇÉÈÊËÍÌÎÏÑÓÒÔÕÖÚÙÛÜÝ"
UNACCENTED_LETTERS = "AAAAACEEEEIIIINOOOOOUUUUY"


def repaired_text(value: ColumnOrName) -> Column:
    """Repair one level of mojibake (UTF-8 decoded as Latin-1), leaving other text unchanged."""
    text = as_column(value)
    has_marker = any_of(text.contains(marker) for marker in MOJIBAKE_MARKERS)
    is_latin1 = text.rlike(r"\A[\x00-\xFF]*+\z")
    decoded = F.try_validate_utf8(F.encode(text, "ISO-8859-1").cast("string"))
    return F.coalesce(F.when(has_marker & is_latin1, decoded), text)


def concat_ws_or_null(separator: str, *parts: ColumnOrName) -> Column:
    """Concatenate the non-null parts as is, or return null if all are null."""
    return F.when(F.coalesce(*parts).isNotNull(), F.concat_ws(separator, *parts))


def null_if_empty(value: ColumnOrName) -> Column:
    return F.nullif(value, F.lit(""))


def standardize_name(*parts: ColumnOrName) -> Column:
    """Trim the name parts and concatenate the non-empty ones with single spaces."""
    return concat_ws_or_null(" ", *(null_if_empty(F.trim(part)) for part in parts))


def extract_digits(value: ColumnOrName) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def standard_phone(value: ColumnOrName) -> Column:
    """Return the area code and number without the country code, or null if too short."""
    return _extract_match(extract_digits(value), rf"[0-9]{{{PHONE_DIGITS}}}\z")


def standard_cpf(value: ColumnOrName) -> Column:
    """Return the CPF (tax ID) digits, or null for a wrong length or repeated-digit placeholder."""
    return _extract_match(
        extract_digits(value), rf"\A(?!([0-9])\1*+\z)[0-9]{{{CPF_DIGITS}}}\z"
    )


def standard_email(value: ColumnOrName) -> Column:
    """Lowercase an email, remove whitespace and collapse repeated '@'. Return null if malformed."""
    cleaned = F.lower(F.regexp_replace(value, r"\s+", ""))
    return _extract_match(F.regexp_replace(cleaned, "@@+", "@"), r"\A[^@]++@[^@]++\z")


def normalize_letters(value: ColumnOrName) -> Column:
    """Repair encoding, uppercase, strip accents and collapse non-letters to single spaces."""
    unaccented = F.translate(
        F.upper(repaired_text(value)), ACCENTED_LETTERS, UNACCENTED_LETTERS
    )
    return F.trim(F.regexp_replace(unaccented, r"\P{L}+", " "))


def _extract_match(value: Column, pattern: str) -> Column:
    return F.regexp_substr(value, F.lit(pattern))
