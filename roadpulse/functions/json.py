"""Strict reading of JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(text: Column) -> Column:
    """Whether a text is exactly one JSON value, with nothing after it and in double quotes; false for null.

    The parser stops after the first value. Inside an array with a last element
    of our own, text that follows the value breaks the array or its length.
    """
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", _STRICT)
    return F.coalesce((F.size(wrapped) == 2) & (F.get(wrapped, 1) == "0"), F.lit(False))


def json_only(text: Column) -> Column:
    """The text if it is one JSON value, else null."""
    return F.when(is_json(text), text)
