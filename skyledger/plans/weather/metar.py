"""Parse the fields that are only available in a report's raw METAR text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    transform,
)

from skyledger.functions.base import named_columns

# METAR groups: pressure in hundredths of an inch of mercury, and a cloud layer's cover and base in hundreds of feet.
_ALTIMETER_PATTERN = "A([0-9]{4})"
_CLOUD_LAYER_PATTERN = "(FEW|SCT|BKN|OVC|VV)([0-9]{3})(?:CB|TCU)?"


def _whole_word_pattern(pattern: str) -> Column:
    return lit(f" {pattern}(?= )")


def decode_metar(weather: DataFrame) -> DataFrame:
    """Extract each report's AUTO flag, altimeter setting and cloud layers, ignoring the free-text remarks."""
    padded_text = concat(
        lit(" "), regexp_replace("metar", r"(?U)[\s&&[^ ]]", " "), lit(" ")
    )
    without_remarks = weather.select(
        "report_id", substring_index(padded_text, " RMK ", 1).alias("body")
    )
    body = concat("body", lit(" "))
    cloud_bases = regexp_extract_all(body, _whole_word_pattern(_CLOUD_LAYER_PATTERN), 2)
    return without_remarks.select(
        "report_id",
        *named_columns(
            automatic=body.contains(" AUTO "),
            altimeter_inhg=get(
                regexp_extract_all(body, _whole_word_pattern(_ALTIMETER_PATTERN), 1), 0
            ).cast("int")
            / 100,
            layer_covers=regexp_extract_all(
                body, _whole_word_pattern(_CLOUD_LAYER_PATTERN), 1
            ),
            layer_bases_ft=transform(cloud_bases, lambda base: base.cast("int") * 100),
        ),
    )
