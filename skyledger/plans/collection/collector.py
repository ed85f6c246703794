"""The position collection job."""

import math
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from skyledger.operators.lookup import computed_for_lookup
from skyledger.plans.collection.answers import (
    RECORD_ORDER,
    Service,
    dedupe_within_runs,
    is_finished,
    unnest_responses,
    unnest_raw_responses,
    with_dedupe_setting,
)
from skyledger.plans.collection.requests import (
    invalid_runs,
    build_request_grid,
    with_request_signature,
)
from skyledger.plans.positions.records import round_trip_position_json
from skyledger.plans.results import JobResult, finished
from skyledger.runtime.files import entries, working_folder
from skyledger.runtime.measures import observe_metric
from skyledger.runtime.scratch import checkpointed_with, get_checkpoint_dir
from skyledger.sources.outputs import write_and_reload_text, write_parquet
from skyledger.sources.service import RESPONSE_SCHEMA, REQUEST_KEY
from skyledger.sources.stored import InsertOnlyTable

_REQUEST_IDENTITY_COLUMNS = [*REQUEST_KEY, "question"]


def send_pending_requests(
    requests: DataFrame, service: Service, path: str, wave_size: int | None = None
) -> JobResult:
    """Send the requests not marked as finished in the response table at `path`, and append their responses to it.

    Returns the stored responses for these requests only. A response is reused only if its routes, filters and time
    match. Responses are committed in waves of about `wave_size` requests, so an interruption loses at most one wave.
    Without `wave_size`, all requests are sent in one wave, which suits a service where repeated calls are free.
    """
    response_table = InsertOnlyTable(
        requests.sparkSession, path, f"{RESPONSE_SCHEMA}, finished boolean", ()
    )
    planned_df = computed_for_lookup(with_request_signature(requests))
    pending_df, pending_count = checkpointed_with(
        planned_df.join(
            response_table.read().filter("finished"), _REQUEST_IDENTITY_COLUMNS, "anti"
        ),
        "count(*)",
    )
    attempt_id = uuid.uuid4().hex
    for wave_index, wave_df in enumerate(
        _split_into_waves(
            pending_df,
            (
                math.ceil(pending_count / wave_size)
                if wave_size
                else min(pending_count, 1)
            ),
        )
    ):
        response_table.append(
            f"{attempt_id}-{wave_index}",
            service(wave_df).withColumn("finished", is_finished()),
        )
    return finished(
        "Snapshot requests",
        response_table.read().join(planned_df, _REQUEST_IDENTITY_COLUMNS, "semi"),
        requests_sent=pending_count,
    )


def _split_into_waves(requests: DataFrame, num_waves: int) -> Iterator[DataFrame]:
    """Hash-partition requests into waves in a single pass, so each wave reads only its own partition."""
    if num_waves <= 1:
        yield from [requests] * num_waves
        return
    spark = requests.sparkSession
    partitioned_df = requests.withColumn(
        "wave", pmod(xxhash64(*REQUEST_KEY), num_waves)
    ).repartition("wave")
    with working_folder(spark, get_checkpoint_dir(spark), "waves") as staging_dir:
        partitioned_df.write.partitionBy("wave").mode("append").parquet(staging_dir)
        for partition_dir in entries(spark, staging_dir):
            yield spark.read.schema(requests.schema).parquet(
                f"{staging_dir}/{partition_dir}"
            )


def run_collection(
    runs: DataFrame,
    routes: DataFrame,
    service: Service,
    output_dir: str,
    wave_size: int | None = None,
    id_key: str | None = None,
    ordered: bool = False,
) -> JobResult:
    """Execute the runs, writing `answers`, `invalid_runs` and `positions` (JSON Lines) under `output_dir`.

    Rerunning with the same directory sends only pending requests, and `positions` contains only the records for the
    given runs and routes. Records are written as typed positions or, if `id_key` names their track ID field, as the
    raw JSON from the service. Deduplicating on a key that no record has raises `ValueError`. `ordered` sorts the
    records by run, batch, time and index within the response.
    """
    invalid_count = write_parquet(invalid_runs(runs), f"{output_dir}/invalid_runs")
    send_result = send_pending_requests(
        build_request_grid(runs, routes), service, f"{output_dir}/answers", wave_size
    )
    responses_df = with_dedupe_setting(send_result.table.filter("finished"), runs)
    keep_cols = [*REQUEST_KEY, "dedupe"]
    records_df = (
        unnest_raw_responses(responses_df, keep_cols, id_key)
        if id_key
        else unnest_responses(responses_df, keep_cols)
    )
    if (
        id_key
        and records_df.filter("track_id IS NOT NULL").isEmpty()
        and not records_df.filter("dedupe").isEmpty()
    ):
        raise ValueError(
            f"No record has the key {id_key}, so all aircraft would count as one. The answers are kept"
        )
    deduped_df = dedupe_within_runs(records_df)
    if ordered:
        deduped_df = deduped_df.orderBy("run_id", *RECORD_ORDER)
    deduped_df, get_received_count = observe_metric(
        deduped_df, "coalesce(sum(copies), 0)"
    )
    if id_key:
        positions_df, written_count = write_and_reload_text(
            deduped_df.select("record"), f"{output_dir}/positions"
        )
    else:
        positions_df, written_count = round_trip_position_json(
            deduped_df.drop("copies"), f"{output_dir}/positions"
        )
    return finished(
        "Position collection",
        positions_df,
        invalid_runs=invalid_count,
        **send_result.figures,
        records=get_received_count(),
        kept=written_count,
    )
