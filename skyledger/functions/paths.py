"""Column expressions for file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode

from skyledger.functions.base import ColumnOrName

# Matches the prefix of the task number or file counter in a name such as `part-00007-<uuid>-c000.csv`.
_PART_COUNTER_PREFIX = r"(/part-|-\p{XDigit}{12}[-.]c)"


def decode_file_uri(uri: ColumnOrName) -> Column:
    """Percent-decode the file URI reported by a scan, preserving literal plus signs."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def path_sort_key(path: ColumnOrName) -> Column:
    """Build a key that sorts paths component by component, comparing Spark part-file counters numerically."""
    padded = regexp_replace(path, rf"{_PART_COUNTER_PREFIX}(?=\d)", r"$1\0000000000")
    fixed_width = regexp_replace(padded, rf"{_PART_COUNTER_PREFIX}0*(\d{{10}})", "$1$2")
    return replace(fixed_width, lit("/"), lit("\0"))
