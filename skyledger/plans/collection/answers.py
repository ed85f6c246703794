"""Parsing, deduplication and summary counts for service responses and their position records."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    from_json,
    json_tuple,
    posexplode,
    struct,
    transform,
    when,
)

from skyledger.functions.base import reusable
from skyledger.functions.documents import parse_strict_json
from skyledger.operators.columns import union_by_name
from skyledger.operators.dedupe import top_n_per_key, keep_first, keep_last
from skyledger.operators.lookup import lookup
from skyledger.operators.subtotals import with_subtotals
from skyledger.plans.collection.requests import (
    filter_valid_runs,
    with_request_signature,
)
from skyledger.plans.positions.records import (
    JSON_KEYS,
    POSITION_KEY,
    POSITION_JSON_SCHEMA,
    position_columns,
)
from skyledger.runtime.scratch import checkpointed
from skyledger.sources.service import (
    DEFAULT_WAIT_SECONDS,
    HTTP_OK,
    HTTP_TOO_MANY_REQUESTS,
    REQUEST_KEY,
)

# Maps a DataFrame of requests to one response per request, with the columns of `sources.service.RESPONSE_SCHEMA`.
Service = Callable[[DataFrame], DataFrame]

RECORD_ORDER = ("batch_no", "snapshot_epoch", "record_no")


def make_replay_service(responses: DataFrame) -> Service:
    """Create a service that replays each request's first logged response, or the second if the first was rate-limited."""
    request_window = Window.partitionBy(*REQUEST_KEY).orderBy("response_id")
    calls_df = top_n_per_key(responses, REQUEST_KEY, ["response_id"], 2, "call_no")
    attempts_df = calls_df.withColumn(
        "retried", first("status").over(request_window) == HTTP_TOO_MANY_REQUESTS
    ).filter("call_no = 1 OR retried")
    # Force a sort-merge join: JSON compresses so well that Spark would underestimate a large log and broadcast it.
    last_attempts_df = keep_last(attempts_df, REQUEST_KEY, ["call_no"]).hint("merge")

    def replay_responses(requests: DataFrame) -> DataFrame:
        joined_df = (
            with_request_signature(requests)
            .select(*REQUEST_KEY, "question")
            .join(last_attempts_df, list(REQUEST_KEY), "left")
        )
        response_exprs = (
            "retried IS TRUE AS retried",
            "0 AS waited_seconds",
            "status",
            "retry_after",
            "body",
        )
        return joined_df.selectExpr(*REQUEST_KEY, "question", *response_exprs)

    return replay_responses


@reusable
def is_finished() -> Column:
    """Return whether a call needs no retry, meaning it succeeded and its body is a single complete JSON object."""
    return (
        col("status").eqNullSafe(HTTP_OK)
        & parse_strict_json("body", "struct<unread:string>").isNotNull()
    )


def _parse_raw_records() -> Column:
    return parse_strict_json("body", "struct<data:array<string>>")["data"]


@reusable
def answer_records() -> Column:
    """Parse the `data` array of a successful, well-formed response; return null for any other response.

    Only bodies that do not match the schema are reparsed element by element, so one bad value does not affect the rest.
    """
    typed_records = parse_strict_json(
        "body", f"struct<data:array<{POSITION_JSON_SCHEMA}>>"
    )["data"]
    fallback_records = transform(
        _parse_raw_records(), lambda element: from_json(element, POSITION_JSON_SCHEMA)
    )
    return when(col("status") == HTTP_OK, coalesce(typed_records, fallback_records))


def unnest_responses(responses: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode responses to one row per record, with `keep_cols`, a 1-based `record_no` and the typed position columns."""
    exploded_records = posexplode(answer_records()).alias("place", "record")
    return responses.select(*keep_cols, exploded_records).select(
        *keep_cols, expr("place + 1 AS record_no"), *position_columns("record.")
    )


def unnest_raw_responses(
    responses: DataFrame, keep_cols: Sequence[str], id_key: str
) -> DataFrame:
    """Like `unnest_responses`, but for any record schema: return the raw JSON as `record`, with string key columns."""
    exploded_records = posexplode(_parse_raw_records()).alias("place", "record")
    key_cols = json_tuple("record", id_key, JSON_KEYS["ts"]).alias(*POSITION_KEY)
    records_df = responses.filter(col("status") == HTTP_OK).select(
        *keep_cols, exploded_records
    )
    return records_df.select(
        *keep_cols, expr("place + 1 AS record_no"), "record", key_cols
    )


def with_dedupe_setting(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep the responses that belong to valid `runs` and add each run's `dedupe` flag."""
    return lookup(
        responses,
        filter_valid_runs(runs).select("run_id", "dedupe"),
        ["run_id"],
        "inner",
    )


def dedupe_within_runs(records: DataFrame) -> DataFrame:
    """Keep the first record per run, track and time, with a `copies` count. Runs with `dedupe` off keep all records."""
    keyed_df = records.withColumn("_apart", when(~col("dedupe"), struct(*RECORD_ORDER)))
    deduped_df = keep_first(
        keyed_df.drop("dedupe"),
        ["run_id", *POSITION_KEY, "_apart"],
        RECORD_ORDER,
        copies="count(*)",
    )
    return deduped_df.drop("_apart")


def ingest_counts(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Count requests, retries, failures, and records before and after deduplication per request, batch, run and overall."""
    record_keys = transform(
        answer_records(), lambda record: struct(record["track_id"], record["timestamp"])
    )
    parsed_df = checkpointed(
        with_dedupe_setting(responses, runs)
        .withColumn("found", record_keys)
        .drop("body", "question")
    )
    request_counts_df = parsed_df.selectExpr(
        *REQUEST_KEY,
        "1 AS requests",
        "int(retried) AS retried",
        f"int(NOT status <=> {HTTP_OK}) AS failed",
        "coalesce(array_size(found), 0) AS records",
    )
    records_df = parsed_df.select(
        *REQUEST_KEY, "dedupe", posexplode("found").alias("record_no", "record")
    )
    keyed_df = records_df.select(
        *REQUEST_KEY, "dedupe", "record_no", *position_columns("record.", POSITION_KEY)
    )
    deduped_counts_df = dedupe_within_runs(keyed_df).selectExpr(
        *REQUEST_KEY, "1 AS kept"
    )
    levels = {"request": REQUEST_KEY, "batch": REQUEST_KEY[:2], "run": REQUEST_KEY[:1]}
    return with_subtotals(union_by_name([request_counts_df, deduped_counts_df]), levels)


def find_pending_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return requests with no finished call in the log, with their `calls` count, latest `reason` and `wait_seconds`."""
    calls_df = responses.select(
        *REQUEST_KEY,
        "response_id",
        "status",
        "retry_after",
        is_finished().alias("finished"),
    )
    last_calls_df = keep_last(
        calls_df,
        REQUEST_KEY,
        ["response_id"],
        calls="count(*)",
        finished="bool_or(finished)",
    )
    pending_df = requests.join(last_calls_df, list(REQUEST_KEY), "left").filter(
        "finished IS NOT TRUE"
    )
    return pending_df.selectExpr(
        *requests.columns,
        "coalesce(calls, 0) AS calls",
        f"""CASE WHEN calls IS NULL THEN 'never_sent' WHEN status = {HTTP_TOO_MANY_REQUESTS} THEN 'rate_limited'
                 WHEN status = {HTTP_OK} THEN 'bad_body' ELSE 'error' END AS reason""",
        f"IF(status = {HTTP_TOO_MANY_REQUESTS}, coalesce(retry_after, {DEFAULT_WAIT_SECONDS}), 0) AS wait_seconds",
    )
