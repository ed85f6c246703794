"""Column expressions for normalizing codes, descriptions and numbers in raw text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    greatest,
    length,
    lit,
    lpad,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    trim,
    upper,
    when,
)

from skyledger.functions.base import ColumnOrName, column, reusable

# The characters with the Unicode White_Space property.
_ASCII_SPACE = "\t\n\v\f\r "
WHITE_SPACE = _ASCII_SPACE + (
    "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value markers in CSV files written by spreadsheets and dataframe libraries.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

AIRCRAFT_CODE_WIDTH = 3


@reusable
def stripped(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    # Trimming scans the full character list at each end, so use the shorter list for the common ASCII case.
    is_ascii = length(text) == octet_length(text)
    return btrim(text, when(is_ascii, _ASCII_SPACE).otherwise(WHITE_SPACE))


@reusable
def cleaned(code: ColumnOrName) -> Column:
    """Normalize a carrier, airport or other code: trim, uppercase and convert blanks to null."""
    return nullif(upper(stripped(code)), lit(""))


def clean_value(code: str) -> str:
    """Trim and uppercase a Python string to match the normalization in `cleaned`."""
    return code.strip(WHITE_SPACE).upper()


@reusable
def null_if_missing(
    text: ColumnOrName, tokens: tuple[str, ...] = MISSING_TOKENS
) -> Column:
    """Replace values that exactly match one of `tokens` with null."""
    text = column(text)
    return when(~text.isin(*tokens), text)


def zero_pad(text: ColumnOrName, width: int) -> Column:
    """Left-pad text with zeros to `width`. Unlike `lpad`, this never truncates longer text."""
    return lpad(text, greatest(length(text), lit(width)), "0")


@reusable
def aircraft_code(text: ColumnOrName) -> Column:
    """Extract and zero-pad an aircraft code's digits: `A-61` gives `061`, `614.0` gives `6140`, no digits gives `000`."""
    digits = regexp_replace(
        coalesce(column(text).cast("string"), lit("")), "[^0-9]", ""
    )
    return zero_pad(digits, AIRCRAFT_CODE_WIDTH)


@reusable
def description_key(text: ColumnOrName) -> Column:
    """Normalize a description for matching: uppercase, collapse whitespace and convert null to an empty string."""
    return upper(trim(regexp_replace(coalesce(text, lit("")), r"(?U)\s+", " ")))


def fill_blank(text: ColumnOrName, fallback: ColumnOrName) -> Column:
    """Replace null or blank text with `fallback`."""
    return when(stripped(text) != "", column(text)).otherwise(column(fallback))


@reusable
def whole_number(text: ColumnOrName) -> Column:
    """Parse an int from text such as `01` or `2023.0`. Signs, fractions and more than nine digits give null."""
    return regexp_extract(stripped(text), r"^([0-9]{1,9})(?:\.0+)?$", 1).try_cast("int")


@reusable
def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values, which feeds use for failed measurements, with null."""
    return when(F.abs(number) < float("inf"), column(number))
