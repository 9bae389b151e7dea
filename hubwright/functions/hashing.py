"""Business key normalization and Data Vault hash keys."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubwright.functions.columns import ColumnOrName, as_column

# Field delimiter and null placeholder for hash inputs.
# Changing either invalidates stored hash keys.
DELIMITER = "||"
NULL_TOKEN = "^^"


def normalized(value: ColumnOrName) -> Column:
    """Cast the value to a trimmed, uppercase string."""
    return F.upper(_trimmed(value))


def is_not_blank(value: ColumnOrName) -> Column:
    """Check that the value is not null, empty or only spaces."""
    return F.isnotnull(value) & (_trimmed(value) != "")


def hash_input(*values: ColumnOrName) -> Column:
    """Build the input string for `hash_key`. It is shorter than the hash, so it shuffles faster."""
    return F.array_join(F.array(*map(normalized, values)), DELIMITER, NULL_TOKEN)


def digest(text: ColumnOrName) -> Column:
    """Return the SHA-256 hex digest of a `hash_input`.

    The result is never null. `coalesce` marks it non-nullable so Spark can compare hash keys with
    plain equality, which is required to join bucketed tables without a shuffle.
    """
    return F.coalesce(F.sha2(text, 256), F.lit(""))


def hash_key(*values: ColumnOrName) -> Column:
    """Hash the values, ignoring case and leading or trailing spaces."""
    return digest(hash_input(*values))


def identity_key(context: str, business_key: ColumnOrName) -> Column:
    """Hash a business key with its source system context to avoid cross-system collisions."""
    return hash_key(F.lit(context), business_key)


def matches_identity_keys(
    key: ColumnOrName, ids: Collection[str | None], contexts: Collection[str]
) -> Column:
    """Match the IDs' hash keys in any of the given contexts. Supports predicate pushdown."""
    target_keys = [
        identity_key(context, F.lit(value)) for value in ids for context in contexts
    ]
    return as_column(key).isin(target_keys)


def pack_hashes(df: DataFrame, *hash_columns: str) -> DataFrame:
    """Convert the given hash columns from hex strings to binary, skipping non-string columns.

    Hex does not compress during a shuffle, so this halves its shuffle size. Sort order is preserved.
    """
    hex_columns = [
        name for name, dtype in df.dtypes if name in hash_columns and dtype == "string"
    ]
    return df.withColumns({name: F.unhex(name) for name in hex_columns})


def unpack_hashes(df: DataFrame, *hash_columns: str) -> DataFrame:
    """Convert binary hash columns back to hex strings, reversing `pack_hashes`."""
    binary_columns = [
        name for name, dtype in df.dtypes if name in hash_columns and dtype == "binary"
    ]
    return df.withColumns({name: hash_to_hex(name) for name in binary_columns})


def hash_to_hex(binary_hash: ColumnOrName) -> Column:
    """Convert a binary hash to the lowercase hex format stored in the vault."""
    return F.lower(F.hex(binary_hash))


def _trimmed(value: ColumnOrName) -> Column:
    return F.trim(as_column(value).cast("string"))
