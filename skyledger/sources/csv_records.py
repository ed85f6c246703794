"""Parallel reader for CSV files of any size whose quoted fields contain line breaks.

Whether a line starts inside quotes depends on all preceding lines, so each line's end state is computed for both
possible start states. A line either preserves the quote state, toggles it, or resets it to a fixed value, and a running
count of toggles since the last reset gives the state at any line. Transitions compose across blocks the same way as
across lines, so the per-file window only processes one row per block.

A quote only opens a quoted field at the start of the field, so the one in `6" pipe` is a literal character.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    expr,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from skyledger.functions.base import ColumnOrName, column, named_columns
from skyledger.operators.lookup import computed_for_lookup, lookup
from skyledger.sources.lines import Files, read_lines

BLOCK_LINES = 20_000

# How to handle a line that ends inside quotes: continue the record on the next line (True), end the record
# anyway (False), or raise an error (None).
Multiline = bool | None

# Matches zero or more complete fields followed by an unclosed quoted field.
_UNCLOSED_QUOTE_PATTERN = (
    r"""^(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z"""
)
_INITIAL_QUOTE_STATES = {"outside": False, "inside": True}
_BLOCK_KEY = ["file_id", "block"]


def ends_inside_quotes(line: ColumnOrName) -> Column:
    """Return whether the first line of a record ends in an unclosed quoted field."""
    return column(line).contains('"') & column(line).rlike(_UNCLOSED_QUOTE_PATTERN)


def unclosed_quote_error(location: str) -> ValueError:
    """The error for a line that ends inside quotes when nobody said what that means."""
    return ValueError(
        f"{location} ends inside quotes. If its fields hold line breaks, read it as multiline"
    )


def read_records(
    spark: SparkSession,
    files: Files,
    multiline: Multiline = None,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Read the raw text of each record and header as `line`, with `file_id`, its starting `line_no`, and `filled_no`.

    `filled_no` is the 1-based record number within the file, skipping empty lines. With `multiline`, only LF terminates
    a line, line breaks inside quotes are preserved verbatim, and a file that ends inside quotes raises an error.
    """
    if multiline:
        return _joined(read_lines(spark, files, line_end="\n"), block_lines)
    lines = read_lines(spark, files)
    if multiline is None:
        if (
            unclosed := lines.filter(ends_inside_quotes("line"))
            .agg(F.min(struct("file_id", "line_no")))
            .first()[0]
        ):
            raise unclosed_quote_error(
                f"Line {unclosed['line_no']} of file {unclosed['file_id']}"
            )
    return lines


def _joined(lines: DataFrame, block_lines: int) -> DataFrame:
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("line_no")
    stays_inside_quotes = ~col("line").contains('"') | ends_inside_quotes(
        concat(lit('"'), "line")
    )
    transitions = {
        "after_outside": ends_inside_quotes("line"),
        "after_inside": stays_inside_quotes,
    }
    lines = _compose_state_transitions(
        lines.withColumns({"block": expr(f"line_no DIV {block_lines}"), **transitions}),
        block_window,
    )
    quote_states_df = lookup(
        lines, _compute_block_start_states(lines), _BLOCK_KEY
    ).selectExpr(
        "*",
        *(
            f"IF(enters_inside, {side}_inside, {side}_outside) AS open_{side}"
            for side in ("before", "after")
        ),
    )
    is_record_start = expr(_starts_record_sql("open_before"))
    numbered_df = quote_states_df.withColumns(
        {
            "filled_no": col("earlier_records")
            + count_if(is_record_start).over(block_window),
            "first_line": coalesce(
                F.max(when(is_record_start, col("line_no"))).over(block_window),
                "earlier_start",
            ),
        }
    )
    # Empty lines were filtered out, so restore those inside quotes from the gaps in the line numbers.
    line_gap_sql = "coalesce(get(lines, place + 1).line_no - own.line_no, 0)"
    record_text_sql = f"concat_ws('', transform(lines, (own, place) -> own.line || repeat('\\n', int({line_gap_sql}))))"
    record_key = ["file_id", "first_line", "filled_no"]
    multiline_groups = numbered_df.filter("open_before OR open_after").groupBy(
        *record_key
    )
    multiline_df = multiline_groups.agg(
        *named_columns(lines="array_sort(collect_list(struct(line_no, line)))")
    ).selectExpr(*record_key, record_text_sql)
    records = (
        numbered_df.filter(is_record_start & ~col("open_after"))
        .select(*record_key, "line")
        .union(multiline_df)
    )
    strip_cr_sql = (
        "IF(endswith(line, '\\r'), left(line, length(line) - 1), line) AS line"
    )
    return records.selectExpr(
        "file_id", "first_line AS line_no", "filled_no", strip_cr_sql
    )


def _compute_block_start_states(lines: DataFrame) -> DataFrame:
    """Compute each block's initial quote state, the count of preceding records, and the start line of the last one."""
    aggregations = {}
    for initial_state in _INITIAL_QUOTE_STATES:
        record_start_sql = _starts_record_sql(f"before_{initial_state}")
        aggregations[f"after_{initial_state}"] = (
            f"max_by(after_{initial_state}, line_no)"
        )
        aggregations[f"starts_{initial_state}"] = (
            f"struct(count_if({record_start_sql}) AS n, max(IF({record_start_sql}, line_no, NULL)) AS last)"
        )
    file_window = Window.partitionBy("file_id").orderBy("block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    blocks = _compose_state_transitions(
        lines.groupBy(*_BLOCK_KEY).agg(*named_columns(**aggregations)), file_window
    )
    state_columns = named_columns(
        enters_inside="before_outside",
        earlier_records=coalesce(F.sum("starts.n").over(preceding_window), lit(0)),
        earlier_start=F.max("starts.last").over(preceding_window),
        left_open=when(
            lead("block").over(file_window).isNull() & col("after_outside"),
            F.max("starts.last").over(file_window),
        ),
    )
    resolved_df = blocks.withColumn(
        "starts", expr("IF(before_outside, starts_inside, starts_outside)")
    )
    start_states_df = computed_for_lookup(
        resolved_df.select(*_BLOCK_KEY, *state_columns)
    )
    if (
        unclosed := start_states_df.filter("left_open IS NOT NULL")
        .agg(F.min(struct("file_id", "left_open")))
        .first()[0]
    ):
        raise ValueError(
            f"File {unclosed['file_id']} ends inside quotes, in the record from line {unclosed['left_open']}"
        )
    return start_states_df.drop("left_open")


def _compose_state_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row quote state transitions into cumulative transitions over the window.

    On input, `after_outside` and `after_inside` say whether a row ends inside quotes, given the state before that row.
    On output, they and the new `before_outside` and `before_inside` are relative to the state at the window's start.
    """
    is_toggle = expr("after_outside AND NOT after_inside")
    parity_df = transitions.withColumn(
        "turned", count_if(is_toggle).over(window) % 2 == 1
    )
    reset_state = expr(
        "IF(after_outside = after_inside, after_outside != turned, NULL)"
    )
    states_df = parity_df.withColumn(
        "settled", last(reset_state, ignorenulls=True).over(window)
    )
    after_columns = {
        f"after_{name}": expr(f"coalesce(settled, {state}) != turned")
        for name, state in _INITIAL_QUOTE_STATES.items()
    }
    before_columns = {
        f"before_{name}": lag(f"after_{name}", 1, state).over(window)
        for name, state in _INITIAL_QUOTE_STATES.items()
    }
    return (
        states_df.withColumns(after_columns)
        .withColumns(before_columns)
        .drop("turned", "settled")
    )


def _starts_record_sql(in_quotes_column: str) -> str:
    return f"NOT {in_quotes_column} AND line != '\\r'"
