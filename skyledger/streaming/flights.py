"""Streaming jobs over flight on-time performance records."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, shiftright, struct, to_date, xxhash64

from skyledger.defaults import LATE_MINUTES
from skyledger.functions.base import named_columns, quoted
from skyledger.functions.times import bucket, seconds_interval
from skyledger.operators.columns import union_by_name
from skyledger.operators.dedupe import keep_last
from skyledger.operators.lookup import computed_for_lookup, lookup
from skyledger.plans.delays.punctuality import DEPARTURE_DELAY
from skyledger.plans.flights.enrich import assign_aircraft
from skyledger.plans.flights.extracts import FLIGHT_SCHEMA, read_flight_files
from skyledger.plans.flights.legs import LEG_KEY, LEG_KEY_SCHEMA, build_flight_legs
from skyledger.plans.weather.attach import (
    ENDPOINTS,
    join_time_bucket,
    get_weather_column_mapping,
    with_flight_buckets,
)
from skyledger.plans.weather.reports import BUCKET_KEY, filter_usable_reports
from skyledger.runtime.scratch import checkpointed
from skyledger.sources.csv_records import Multiline
from skyledger.sources.lines import logical_file_path
from skyledger.sources.stored import InsertOnlyTable, VersionedTable
from skyledger.streaming.job import (
    Period,
    TableJob,
    batch_number,
    period_start,
    get_affected_partitions,
)


def watch_files(
    spark: SparkSession, input_dir: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream the `path` of each new file in a directory. Files must be moved in atomically.

    A backlog is processed in micro-batches of up to `max_files_per_trigger` files.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.format("binaryFile").schema(schema)
    return reader.load(
        input_dir, recursiveFileLookup=True, maxFilesPerTrigger=max_files_per_trigger
    ).select("path")


class ExtractEnrichment(TableJob):
    """Repairs each new on-time extract from `watch_files`, enriches it with aircraft and appends it to `flights`.

    `aircraft_lookup` is the result of `build_aircraft_lookup`; see `read_records` for `multiline`. A rejected file
    fails the job before any of its batch is written. Restarting with `multiline` set retries that batch first.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        aircraft_lookup: DataFrame,
        multiline: Multiline = None,
    ):
        super().__init__(spark, base_dir)
        self._route_months = aircraft_lookup
        self._multiline = multiline
        enrichment_fields = (
            "flight_year int, month_num int, aircraft_type string, description string"
        )
        schema = f"file string, row_no bigint, {FLIGHT_SCHEMA}, {enrichment_fields}"
        self._flights = InsertOnlyTable(spark, f"{base_dir}/flights", schema, ())

    def prepare(self, new_files: DataFrame) -> DataFrame:
        # Deduplicate because the parts of one logical file may arrive in different batches.
        return new_files.select(
            logical_file_path("path").alias("file")
        ).dropDuplicates()

    def store(self, batch_df: DataFrame, delivery_id: str) -> None:
        # Header repair needs a file's first lines, so the stream carries only paths and each file is read in full here.
        files = {row["file"]: row["file"] for row in batch_df.collect()}
        if files:
            records = read_flight_files(self.spark, files, multiline=self._multiline)
            enriched = assign_aircraft(
                records.withColumnRenamed("file_id", "file"), self._route_months
            )
            self._flights.append(delivery_id, enriched)

    def read(self) -> DataFrame:
        return self._flights.read().drop("delivery")


def _make_deduplicator(
    keys: Sequence[str], order_col: str
) -> Callable[[DataFrame], DataFrame]:
    return lambda versions: keep_last(versions, keys, [order_col])


def _resolve_latest_versions(
    table: VersionedTable, versions: DataFrame, keys: Sequence[str], block_key: Column
) -> DataFrame:
    """Return the current version of each row. `block_key` is an expression over `keys` that groups similar keys.

    Most rows are never updated, so only their keys are shuffled, unless another key in the block has multiple versions.
    """
    duplicate_keys = (
        versions.groupBy(*keys)
        .agg(*named_columns(versions="count(*)"))
        .filter("versions > 1")
    )
    updated_blocks = computed_for_lookup(
        duplicate_keys.select(block_key.alias("block")).distinct()
    )
    unchanged, to_resolve = (
        lookup(versions, updated_blocks, {"block": block_key}, how)
        for how in ("anti", "semi")
    )
    return unchanged.unionByName(table.current(to_resolve))


def _station_day() -> dict[str, Column]:
    """Return the station-day join key. Unlike buckets, station-days stay few enough to broadcast at any batch size."""
    return {"station": col("station"), "day": to_date("valid")}


class FlightBoard(TableJob):
    """Maintains the latest record of each leg in `legs` and the daily counts per origin in `board`.

    Each origin and day in a batch is recomputed from its legs, so superseded records no longer count toward the totals.
    """

    _DAY = ("origin", "fl_date")
    _COUNTS = {
        "legs": "count(*)",
        "cancellations": "count_if(status = 'cancelled')",
        "diversions": "count_if(status = 'diverted')",
        "late_departures": f"count_if({DEPARTURE_DELAY} >= {LATE_MINUTES})",
        "late_minutes": f"sum(IF({DEPARTURE_DELAY} >= {LATE_MINUTES}, dep_delay, 0))",
    }

    def __init__(self, spark: SparkSession, base_dir: str, period: Period = "day"):
        super().__init__(spark, base_dir)
        self._period = period
        legs_schema = f"{LEG_KEY_SCHEMA}, record_id bigint, status string, dep_delay int, period date"
        count_fields = ", ".join(f"{name} bigint" for name in self._COUNTS)
        board_schema = (
            f"origin string, fl_date date, {count_fields}, batch bigint, period date"
        )
        self._legs = VersionedTable(
            spark,
            f"{base_dir}/legs",
            legs_schema,
            ("period",),
            _make_deduplicator(LEG_KEY, "record_id"),
        )
        self._board = VersionedTable(
            spark,
            f"{base_dir}/board",
            board_schema,
            ("period",),
            _make_deduplicator(self._DAY, "batch"),
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        return records

    def store(self, batch_df: DataFrame, delivery_id: str) -> None:
        period = period_start("fl_date", self._period).alias("period")
        legs = build_flight_legs(batch_df, "dep_delay").select(
            *LEG_KEY, "record_id", "status", "dep_delay", period
        )
        legs, affected_partitions = self._legs.add(delivery_id, legs)
        changed_keys = computed_for_lookup(legs.select(*self._DAY).distinct())
        current_legs = self._legs.current(
            lookup(
                self._legs.read(affected_partitions), changed_keys, self._DAY, "semi"
            )
        )
        daily_counts = current_legs.groupBy(*self._DAY, "period").agg(
            *named_columns(**self._COUNTS)
        )
        self._board.add(
            delivery_id, daily_counts.withColumn("batch", batch_number(delivery_id))
        )

    def read(self) -> DataFrame:
        return self._board.read_current().drop("batch", "period")


class FlightWeather(TableJob):
    """Maintains weather `buckets` and weather-enriched `flights` from a flight stream and a weather stream.

    Either stream may lag: late weather produces new versions of the stored flights in its buckets. Both streams feed
    one query so that the tables have a single writer. `measurement_types` maps each measurement to its data type.
    """

    _FLIGHT = {
        "record_id": "bigint",
        "origin": "string",
        "dest": "string",
        "dep_round": "timestamp_ntz",
        "arr_round": "timestamp_ntz",
        "period": "date",
    }

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        measurement_types: Mapping[str, str],
        period: Period = "day",
    ):
        super().__init__(spark, base_dir)
        self._period = period
        # Store each measurement's source report ID so that the first report wins regardless of arrival order.
        self._sources = {name: f"{name}_report_id" for name in measurement_types}
        weather_types = {
            column: measurement_types[name]
            for column, name in get_weather_column_mapping(measurement_types).items()
        }
        key_types = {"station": "string", "valid": "timestamp_ntz", "period": "date"}
        flight_types = {**self._FLIGHT, **weather_types, "batch": "bigint"}
        bucket_types = {
            **key_types,
            **measurement_types,
            **dict.fromkeys(self._sources.values(), "bigint"),
        }
        self._flights = self._table(
            "flights", flight_types, _make_deduplicator(["record_id"], "batch")
        )
        self._buckets = self._table("buckets", bucket_types, self._first_values)

    def _table(
        self,
        name: str,
        column_types: Mapping[str, str],
        resolve_versions: Callable[[DataFrame], DataFrame],
    ) -> VersionedTable:
        schema = ", ".join(
            f"{quoted(column)} {dtype}" for column, dtype in column_types.items()
        )
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", schema, ("period",), resolve_versions
        )

    def prepare(self, flights: DataFrame, weather: DataFrame) -> DataFrame:
        bucketed_flights = with_flight_buckets(flights).withColumn(
            "period", period_start("fl_date_ts", self._period)
        )
        reports = filter_usable_reports(weather).withColumn("valid", bucket("valid"))
        return union_by_name(
            [
                bucketed_flights.select(struct(*self._FLIGHT).alias("flight")),
                reports.selectExpr("struct(*) AS report"),
            ]
        )

    def store(self, batch_df: DataFrame, delivery_id: str) -> None:
        batch_df = checkpointed(batch_df)
        flights, reports = (
            batch_df.filter(f"{struct_col} IS NOT NULL").select(f"{struct_col}.*")
            for struct_col in ("flight", "report")
        )
        report_id_exprs = {
            id_col: expr(f"IF({quoted(name)} IS NULL, NULL, report_id)")
            for name, id_col in self._sources.items()
        }
        # Shuffle the reports once, before adding columns, both to aggregate them and to write few files per period.
        reports = reports.repartitionByRange(*BUCKET_KEY)
        reports = reports.withColumns(
            {**report_id_exprs, "period": period_start("valid", self._period)}
        )
        buckets, _ = self._buckets.add(
            delivery_id, self._first_values(reports), rebalance=False
        )
        affected_flights = checkpointed(
            flights.unionByName(self._stored_flights_in(buckets).distinct())
        )
        self._flights.add(
            delivery_id,
            self._attach(affected_flights).withColumn(
                "batch", batch_number(delivery_id)
            ),
            rebalance=False,
        )

    def _first_values(self, df: DataFrame) -> DataFrame:
        value_aggs = {
            name: f"min_by({quoted(name)}, {quoted(id_col)})"
            for name, id_col in self._sources.items()
        }
        report_id_aggs = {
            id_col: f"min({quoted(id_col)})" for id_col in self._sources.values()
        }
        return df.groupBy(*BUCKET_KEY, "period").agg(
            *named_columns(**value_aggs, **report_id_aggs)
        )

    def _stored_flights_in(self, buckets: DataFrame) -> DataFrame:
        station_days = computed_for_lookup(
            buckets.select(*named_columns(**_station_day())).distinct()
        )
        # A flight near the end of a period's last day falls in the first bucket of the next period.
        stored_flights = self._flights.read(
            get_affected_partitions(
                buckets, self._period, "valid", col("valid") - seconds_interval(1)
            )
        )
        endpoints = lookup(
            self._by_end(stored_flights), station_days, _station_day(), "semi"
        )
        return lookup(
            endpoints, buckets.select(*BUCKET_KEY), BUCKET_KEY, "semi"
        ).select(*self._FLIGHT)

    def _attach(self, flights: DataFrame) -> DataFrame:
        station_days = computed_for_lookup(
            self._by_end(flights).select(*named_columns(**_station_day())).distinct()
        )
        versions = lookup(
            self._buckets.read(
                get_affected_partitions(station_days, self._period, "day")
            ),
            station_days,
            _station_day(),
            "semi",
        )
        buckets = _resolve_latest_versions(
            self._buckets, versions, BUCKET_KEY, xxhash64(*_station_day().values())
        )
        return join_time_bucket(
            flights, buckets.drop("period", *self._sources.values())
        )

    def _by_end(self, flights: DataFrame) -> DataFrame:
        """Unpivot flights to one row per endpoint (departure or arrival) with its bucket key, dropping null keys."""
        stack_args = ", ".join(
            f"{endpoint}_round, {airport_col}"
            for endpoint, airport_col in ENDPOINTS.items()
        )
        return flights.selectExpr(
            *self._FLIGHT, f"stack(2, {stack_args}) AS (valid, station)"
        ).dropna(subset=BUCKET_KEY)

    def read(self) -> DataFrame:
        record_id_block = shiftright("record_id", 6)
        return _resolve_latest_versions(
            self._flights, self._flights.read(), ["record_id"], record_id_block
        ).drop("batch", "period")
