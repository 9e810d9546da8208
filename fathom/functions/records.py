"""Parsing of measurement files: 14 fields separated by commas, never quoted.

A line is a record if it has exactly 14 fields and the first is a whole number.  A field
that doesn't have its column's form is null; text keeps its case and inner spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .lines import stripped_line
from .values import trimmed_text

RECORD_FIELDS = {
    "sample_id": "bigint", "vessel": "string", "vessel_class": "string", "site": "string",
    "collected_at": "timestamp", "depth_m": "int", "temperature": "double", "salinity": "double", "ph": "double",
    "oxygen": "double", "nitrate": "double", "turbidity": "double", "quality": "int", "yield_kg": "double",
}
# the only forms in which values of each type are written
FORMS = {
    "bigint": r"\A-?[0-9]+\z",
    "int": r"\A-?[0-9]+\z",
    "double": r"\A-?[0-9]+(\.[0-9]+)?\z",
    "timestamp": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z",
}


def record_fields(line: Column) -> Column:
    """The fields of a line, without a byte-order mark, a trailing carriage return and spaces around them."""
    return F.transform(F.split(stripped_line(line), ",", -1), trimmed_text)


def is_record(fields: Column) -> Column:
    """Whether the fields are those of a record, and not of a header or a damaged line."""
    first = F.get(fields, F.lit(0))
    return (F.size(fields) == len(RECORD_FIELDS)) & F.coalesce(
        first.rlike(r"\A[0-9]+\z") & first.try_cast("bigint").isNotNull(), F.lit(False))


def record_columns(fields: Column) -> list[Column]:
    """The typed columns of a record."""
    out = []
    for place, (name, kind) in enumerate(RECORD_FIELDS.items()):
        text = F.get(fields, F.lit(place))
        value = text if kind == "string" else F.when(text.rlike(FORMS[kind]), text.try_cast(kind))
        if kind == "double":  # more digits than a double holds
            value = F.when(F.abs(value) < float("inf"), value)
        out.append(value.alias(name))
    return out
