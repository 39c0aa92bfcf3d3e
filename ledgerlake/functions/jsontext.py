"""Strict checks of JSON text, as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_json(value: Column) -> Column:
    """True when ``value`` is exactly one strict JSON value.

    The parser stops after the first value, so the text is put into an array
    with its own hash behind it.  Only if nothing in the text closes the array
    early are there two elements, the hash last.  Repeated keys are valid where
    ``spark.sql.variant.allowDuplicateKeys`` is set, as the jobs do."""
    digest = F.md5(value)
    wrapped = F.concat(F.lit("["), value, F.lit(',"'), digest, F.lit('"]'))
    return F.coalesce(F.try_parse_json(wrapped).isNotNull() & (F.json_array_length(wrapped) == 2)
                      & (F.get_json_object(wrapped, "$[1]") == digest), F.lit(False))
