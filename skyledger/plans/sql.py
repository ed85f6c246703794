"""Building blocks for stating each job's result in DuckDB's SQL, over views named like the lake's tables.

The statements are the plainest way to say what a job returns, with no regard for scale, and they share no code with
the jobs. The tests compare the two.
"""

HUBS = "('DFW', 'LGA', 'JFK', 'PHL', 'DCA', 'CLT', 'MIA', 'ORD', 'PHX', 'LAX')"
MISSING_TOKENS = """('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""
HAS_VALID_COORDINATES = "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def cleaned(code: str) -> str:
    return f"nullif(upper({strip_whitespace(code)}), '')"


def null_if_missing(text: str) -> str:
    return f"CASE WHEN {text} NOT IN {MISSING_TOKENS} THEN {text} END"


def finite_or_null(number: str) -> str:
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def padded(text: str, width: int) -> str:
    return f"(repeat('0', {width} - length({text})) || {text})"


def whole_number(text: str) -> str:
    return rf"try_cast(regexp_extract({strip_whitespace(text)}, '^(\d{{1,9}})(\.0+)?$', 1) AS INTEGER)"


def _bind_variable(value: str, name: str, body: str) -> str:
    """`body` with `name` standing for `value`."""
    return f"list_transform([{value}], lambda {name}: {body})[1]"


def parse_timestamp(text: str) -> str:
    layouts = {
        r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
        r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d": "%Y-%m-%d %H:%M",
        r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?": "%Y-%m-%d %H:%M:%S",
        r"\d{4}/\d\d?/\d\d?": "%Y/%m/%d",
        r"\d{4}/\d\d?/\d\d? \d\d?:\d\d": "%Y/%m/%d %H:%M",
        r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
        r"\d\d?/\d\d?/\d{4} \d\d?:\d\d": "%m/%d/%Y %H:%M",
        r"\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d [AP]M": "%m/%d/%Y %I:%M:%S %p",
        r"\d{8}": "%Y%m%d",
    }
    cases = " ".join(
        f"WHEN regexp_full_match(t, '{shape}') THEN try_strptime(replace(split_part(t, '.', 1), 'T', ' '), '{layout}')"
        for shape, layout in layouts.items()
    )
    return _bind_variable(
        _bind_variable(strip_whitespace(text), "t", f"CASE {cases} END"),
        "p",
        "CASE WHEN year(p) > 0 THEN p END",
    )


def flight_time(text: str) -> str:
    count = r"""CASE WHEN regexp_full_match(t, '\d+') THEN CASE WHEN length(t) IN (9, 10) THEN t
        WHEN length(t) IN (12, 13) THEN t[:-4] WHEN length(t) IN (18, 19) THEN t[:-10] END END"""
    return f"coalesce({parse_timestamp(text)}, make_timestamp({_bind_variable(strip_whitespace(text), 't', count)}::BIGINT * 1000000))"


def padded_clock(text: str) -> str:
    return padded(rf"nullif(regexp_extract({text}, '\d+'), '')", 4)


def clock(text: str) -> str:
    """The minute of the day."""
    digits = rf"coalesce(nullif(replace(regexp_extract({text}, '\d\d?:?\d\d'), ':', ''), ''), {padded_clock(text)})"
    hour = "c[:-3]::INTEGER"
    minute = "c[-2:]::INTEGER"
    minutes = f"CASE WHEN c = '2400' THEN 0 WHEN {hour} < 24 AND {minute} < 60 THEN {hour} * 60 + {minute} END"
    return _bind_variable(digits, "c", minutes)


def bucket(time: str) -> str:
    return (
        f"make_timestamp(round_even(floor(epoch({time})) / 900, 0)::BIGINT * 900000000)"
    )


def seconds_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def distance(start: str, end: str) -> str:
    """Nautical miles between two rows or structs with `lat` and `lon`."""
    haversine = f"""pow(sin(radians({end}.lat - {start}.lat) / 2), 2)
        + cos(radians({start}.lat)) * cos(radians({end}.lat)) * pow(sin(radians({end}.lon - {start}.lon) / 2), 2)"""
    return f"(2 * 3440.065 * asin(sqrt(CASE WHEN {haversine} > 1 THEN 1 ELSE {haversine} END)))"


def split_csv_line(line: str) -> str:
    """A list of the unquoted fields."""
    fields = f"""regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""
    return f"""list_transform({fields}, lambda f: IF(f LIKE '"%"', replace(f[2:-2], '""', '"'), f))"""


def select_from(columns: str, statement: str) -> str:
    return f"SELECT {columns} FROM ({statement})"
