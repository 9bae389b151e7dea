"""Source exports: folders of UTF-8 CSV files with a header row and RFC 4180 quoting."""

from pyspark.sql import DataFrame, SparkSession

from hubwright.functions.columns import quote
from hubwright.functions.text import null_if_empty

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Unicode noncharacters, which do not occur in real text. With Spark's default `nullValue` (the
# empty string), a quoted empty value would be indistinguishable from a missing one.
_NULL_SENTINEL = "\ufdd0\ufdd1"


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write one CSV file per partition. Nulls become empty fields and empty strings are quoted."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv_export(
    spark: SparkSession, path: str, keep_empty: bool = False, multi_line: bool = True
) -> DataFrame:
    """Read all columns as strings, preserving leading zeros, whitespace and line breaks.

    Empty strings become null unless `keep_empty` is set. Values may span lines, so each file is
    read by a single task and large exports should be split into many files. If no value spans
    lines, disable `multi_line` so that Spark can split a single large file.
    """
    options = {
        "multiLine": multi_line,
        "enforceSchema": False,
        "nullValue": _NULL_SENTINEL,
    }
    df = spark.read.options(**_CSV_OPTIONS, **options).csv(path, inferSchema=False)
    if keep_empty:
        return df
    return df.withColumns({name: null_if_empty(quote(name)) for name in df.columns})
