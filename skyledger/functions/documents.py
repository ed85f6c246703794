"""Parsers for JSON documents and CSV lines stored in string columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_csv,
    from_json,
    get,
    isnotnull,
    lit,
    size,
    split,
    transform,
    when,
)

from skyledger.functions.base import ColumnOrName, evaluate_once, column
from skyledger.functions.text import null_if_missing

# Quotes inside a field are escaped by doubling; there is no other escape character.
CSV_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def parse_strict_json(
    text: ColumnOrName, schema: str, accept: Callable[[Column], Column] = isnotnull
) -> Column:
    """Parse exactly one well-formed JSON document that matches `schema` and satisfies `accept`; otherwise return null.

    On its own, `from_json` returns partial results for truncated documents and ignores trailing content. Wrapping the
    text in an envelope detects both cases, because the parser then fails to reach the end of the envelope.
    """
    envelope = concat(lit('{"documents":['), column(text), lit('],"whole":true}'))
    parsed = from_json(
        envelope,
        f"documents array<{schema}>, whole boolean, fault string",
        _STRICT_JSON,
    )

    def extract_document(result: Column) -> Column:
        documents = result["documents"]
        is_valid = result["whole"] & result["fault"].isNull() & (size(documents) == 1)
        return when(is_valid & accept(get(documents, 0)), documents[0])

    return evaluate_once(parsed, extract_document)


def parse_csv_fields(line: ColumnOrName, num_fields: int) -> Column:
    """Parse at least the first `num_fields` fields of a CSV line into an unquoted array, with missing values as null."""
    names = [f"field_{i}" for i in range(num_fields)]
    parsed = from_csv(line, ", ".join(f"{name} string" for name in names), CSV_QUOTING)
    unquoted = evaluate_once(parsed, lambda row: array(*(row[name] for name in names)))
    fields = when(column(line).contains('"'), unquoted).otherwise(split(line, ","))
    return transform(fields, lambda field: null_if_missing(field))
