"""Helpers for building column expressions."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quote(name: str) -> str:
    """Quote and escape an identifier, since names from source data may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    return [quote(name) for name in names]


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, list(conditions) or [F.lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, list(conditions) or [F.lit(True)])


def record(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names."""
    return F.named_struct(
        *(arg for name in fields for arg in (F.lit(name), fields[name]))
    )


def explode_records(records: Iterable[Column]) -> Column:
    """Explode structs into one row each, with the struct fields as columns."""
    return F.inline(F.array(*records))


def struct_array_literal(records: Iterable[Mapping], fields: str) -> Column:
    """Build a literal array of structs that is a single plan node regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(records))), f"array<struct<{fields}>>")


def map_lookup(key: ColumnOrName, mapping: Mapping) -> Column:
    """Look up a key in a small literal map, returning null if it is missing."""
    literal_map = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.try_element_at(literal_map, key)
