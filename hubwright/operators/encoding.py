"""Text encoding repair for DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from hubwright.functions.columns import quote
from hubwright.functions.text import repaired_text


def repair_text_columns(df: DataFrame) -> DataFrame:
    """Repair mojibake (UTF-8 decoded as Latin-1) in every string column."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: repaired_text(quote(name)) for name in string_cols})
