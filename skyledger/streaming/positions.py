"""Streaming jobs over API responses and aircraft positions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    floor,
    isnull,
    lit,
    pmod,
    timestamp_micros,
)

from skyledger.defaults import HUBS
from skyledger.functions.base import named_columns
from skyledger.functions.geo import distance_nm, on_the_globe
from skyledger.functions.text import cleaned
from skyledger.functions.times import (
    as_instant,
    epoch_seconds,
    from_epoch_seconds,
    seconds_interval,
)
from skyledger.operators.columns import union_by_name, nullify_non_finite
from skyledger.operators.dedupe import keep_first, keep_last
from skyledger.operators.lookup import computed_for_lookup, lookup
from skyledger.plans.airports import airport_coordinates
from skyledger.plans.collection.answers import is_finished, unnest_responses
from skyledger.plans.positions.records import (
    HAS_POSITION_KEY,
    POSITION_KEY,
    POSITION_SCHEMA,
)
from skyledger.plans.positions.selection import normalize_route_columns
from skyledger.runtime.scratch import checkpointed
from skyledger.sources.service import HTTP_OK
from skyledger.sources.stored import (
    InsertOnlyTable,
    MergeTable,
    VersionedTable,
    append_delivery,
)
from skyledger.streaming.job import (
    Period,
    TableJob,
    period_start,
    get_affected_partitions,
)


class ResponseIngest(TableJob):
    """Parses API responses into `positions`, deduplicating on track and timestamp however late a duplicate arrives.

    Failed and malformed responses go to `quarantine/calls`, and records without a key to `quarantine/records`.
    """

    def __init__(self, spark: SparkSession, base_dir: str, period: Period = "day"):
        super().__init__(spark, base_dir)
        self._period = period
        schema = f"{POSITION_SCHEMA}, response_id bigint, record_no int, period date"
        self._positions = InsertOnlyTable(
            spark, f"{base_dir}/positions", schema, ("period",)
        )

    def prepare(self, responses: DataFrame) -> DataFrame:
        return responses

    def store(self, batch_df: DataFrame, delivery_id: str) -> None:
        reason = expr(f"IF(status = {HTTP_OK}, 'malformed body', 'failed call')")
        invalid_responses = batch_df.filter(~is_finished()).withColumn("reason", reason)
        append_delivery(
            invalid_responses, f"{self.folder}/quarantine/calls", delivery_id
        )
        records = checkpointed(unnest_responses(batch_df, ["response_id"]))
        append_delivery(
            records.filter(f"NOT ({HAS_POSITION_KEY})"),
            f"{self.folder}/quarantine/records",
            delivery_id,
        )
        deduplicated = keep_first(
            records.filter(HAS_POSITION_KEY), POSITION_KEY, ["response_id", "record_no"]
        )
        self._positions.insert_new(
            delivery_id,
            deduplicated.withColumn("period", period_start("ts", self._period)),
            POSITION_KEY,
        )

    def read(self) -> DataFrame:
        return self._positions.read().drop("period", "delivery")


class WatermarkDeduplication(TableJob):
    """Appends to `positions`, deduplicating on track and timestamp with state bounded by `watermark_delay`.

    A record at least that much older than the newest record of an earlier batch is dropped as late, since it can no
    longer be checked for duplicates. Each batch logs its late count in `batches`. Streaming deduplication has no
    map-side combine, so a salted first pass spreads each key's duplicates across `num_salts` tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        watermark_delay: str = "2 hours",
        num_salts: int = 64,
    ):
        super().__init__(spark, base_dir)
        self._salts = num_salts
        self._memory = watermark_delay
        self._positions = InsertOnlyTable(
            spark, f"{base_dir}/positions", f"position_id bigint, {POSITION_SCHEMA}", ()
        )
        self._batches = InsertOnlyTable(
            spark, f"{base_dir}/batches", "horizon_micros bigint, late bigint", ()
        )

    def prepare(self, positions: DataFrame) -> DataFrame:
        events = nullify_non_finite(positions.filter(HAS_POSITION_KEY)).withColumn(
            "instant", as_instant("ts")
        )
        deduplicated = (
            events.withColumn("salt", pmod(F.hash("position_id"), self._salts))
            .withWatermark("instant", self._memory)
            .dropDuplicates(["track_id", "instant", "salt"])
            .dropDuplicates(["track_id", "instant"])
            .drop("instant", "salt")
        )
        # Also emit every record's event time without the watermark, so that dropped late records can be counted.
        return union_by_name([deduplicated, events.selectExpr("instant AS arrived")])

    def store(self, batch_df: DataFrame, delivery_id: str) -> None:
        batch_df = checkpointed(batch_df)
        previous_batches = self._batches.read().filter(col("delivery") != delivery_id)
        watermark = timestamp_micros(
            lit(previous_batches.agg(F.max("horizon_micros")).first()[0])
        )
        is_on_time = watermark.isNull() | (as_instant("ts") > watermark)
        self._positions.append(
            delivery_id, batch_df.filter(isnull("arrived") & is_on_time).drop("arrived")
        )
        next_watermark = f"unix_micros(max(arrived) - INTERVAL '{self._memory}')"
        late_count = count_if(col("arrived") <= watermark)
        self._batches.append(
            delivery_id,
            batch_df.agg(
                *named_columns(horizon_micros=next_watermark, late=late_count)
            ),
        )

    @property
    def dropped_as_late(self) -> int:
        """Total number of late records dropped across all runs that used this directory."""
        return self._batches.read().selectExpr("coalesce(sum(late), 0)").first()[0]

    def read(self) -> DataFrame:
        return self._positions.read().drop("delivery")


class LatestPositions(TableJob):
    """Maintains each aircraft's latest position in `latest`. A batch appends rows only for the aircraft it contains.

    The streaming state is one row per aircraft.
    """

    output_mode = "update"

    _FIELDS = {
        "position_id": "bigint",
        "track_id": "string",
        "ts": "timestamp_ntz",
        "flight": "string",
        "lat": "double",
        "lon": "double",
        "alt": "int",
        "speed": "int",
    }

    def __init__(self, spark: SparkSession, base_dir: str, shards: int = 4):
        super().__init__(spark, base_dir)
        self._shards = shards
        fields = ", ".join(f"{name} {dtype}" for name, dtype in self._FIELDS.items())
        schema = f"registration string, {fields}, records_seen bigint, shard int"
        self._latest = VersionedTable(
            spark, f"{base_dir}/latest", schema, ("shard",), self._newest
        )

    def prepare(self, positions: DataFrame) -> DataFrame:
        latest_position = (
            f"max_by(struct({', '.join(self._FIELDS)}), struct(ts, ~position_id))"
        )
        return (
            positions.withColumn("registration", cleaned("registration"))
            .filter(
                on_the_globe() & expr("ts IS NOT NULL AND registration IS NOT NULL")
            )
            .groupBy("registration")
            .agg(*named_columns(newest=latest_position, records_seen="count(*)"))
            .select("registration", "newest.*", "records_seen")
            .withColumn("shard", pmod(F.hash("registration"), self._shards))
        )

    def store(self, batch_df: DataFrame, delivery_id: str) -> None:
        self._latest.add(delivery_id, batch_df)

    def _newest(self, versions: DataFrame) -> DataFrame:
        return keep_last(versions, ["registration"], ["records_seen"])

    def read(self) -> DataFrame:
        return self._latest.read_current().drop("shard")


class RouteTraffic(TableJob):
    """Maintains counts of airborne aircraft per route in `traffic`, over one-hour windows sliding every 30 minutes.

    Exact distinct counts with unbounded lateness require every observation. These are stored in `sightings` rather than
    in streaming state, and only the routes and windows affected by a batch are recomputed.
    """

    _SLIDE_SECONDS = 1800
    _GROUP = ("window_start", "origin", "dest")

    def __init__(self, spark: SparkSession, base_dir: str, period: Period = "day"):
        super().__init__(spark, base_dir)
        self._period = period
        route_fields = "origin string, dest string"
        sightings_schema = (
            f"{route_fields}, track_id string, ts timestamp_ntz, alt int, period date"
        )
        traffic_schema = f"window_start timestamp_ntz, {route_fields}, tracks bigint, fixes bigint, max_alt int, period date"
        self._sightings = InsertOnlyTable(
            spark, f"{base_dir}/sightings", sightings_schema, ("period",)
        )
        self._traffic = VersionedTable(
            spark, f"{base_dir}/traffic", traffic_schema, ("period",), self._highest
        )

    def prepare(self, positions: DataFrame) -> DataFrame:
        airborne = positions.filter("alt > 0").withColumns(normalize_route_columns())
        return airborne.select("origin", "dest", *POSITION_KEY, "alt").dropna()

    def store(self, batch_df: DataFrame, delivery_id: str) -> None:
        sightings = checkpointed(
            batch_df.groupBy("origin", "dest", *POSITION_KEY).agg(
                *named_columns(alt="max(alt)")
            )
        )
        self._sightings.append(
            delivery_id,
            sightings.withColumn("period", period_start("ts", self._period)),
        )
        changed_keys = computed_for_lookup(
            self._in_windows(sightings).select(*self._GROUP).distinct()
        )
        half_window_starts = (
            col("window_start") + seconds_interval(offset)
            for offset in (0, self._SLIDE_SECONDS)
        )
        stored_sightings = self._sightings.read(
            get_affected_partitions(changed_keys, self._period, *half_window_starts)
        )
        window_counts = (
            lookup(
                self._in_windows(stored_sightings), changed_keys, self._GROUP, "semi"
            )
            .groupBy(*self._GROUP, "track_id")
            .agg(*named_columns(fixes="count(DISTINCT ts)", alt="max(alt)"))
            .groupBy(*self._GROUP)
            .agg(
                *named_columns(
                    tracks="count(*)", fixes="sum(fixes)", max_alt="max(alt)"
                )
            )
        )
        self._traffic.add(
            delivery_id,
            window_counts.withColumn(
                "period", period_start("window_start", self._period)
            ),
        )

    def _in_windows(self, sightings: DataFrame) -> DataFrame:
        latest_start = (
            floor(epoch_seconds("ts") / self._SLIDE_SECONDS) * self._SLIDE_SECONDS
        )
        window_starts = array(
            *(
                from_epoch_seconds(latest_start - offset)
                for offset in (0, self._SLIDE_SECONDS)
            )
        )
        return sightings.withColumn("window_start", explode(window_starts))

    def _highest(self, versions: DataFrame) -> DataFrame:
        """Resolve versions by taking each metric's maximum. Sightings are append-only, so metrics never decrease."""
        metrics = named_columns(
            tracks="max(tracks)", fixes="max(fixes)", max_alt="max(max_alt)"
        )
        return versions.groupBy(*self._GROUP, "period").agg(*metrics)

    def read(self) -> DataFrame:
        return self._traffic.read_current().drop("period")


class CoverageSessions(TableJob):
    """Sessionizes each aircraft's positions into spans of continuous coverage. A late record may merge sessions.

    `sessions` stores them split at period boundaries, so a batch updates only the partitions it affects. The partial
    sessions are merged on read.
    """

    _TOTALS = {
        "first_ts": "min(first_ts)",
        "last_ts": "max(last_ts)",
        "records": "sum(records)",
        "max_alt": "max(max_alt)",
    }

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        period: Period = "day",
        gap_seconds: int = 40 * 60,
    ):
        super().__init__(spark, base_dir)
        self._period = period
        self._gap_seconds = gap_seconds
        time_range_fields = "first_ts timestamp_ntz, last_ts timestamp_ntz"
        schema = f"registration string, {time_range_fields}, records bigint, max_alt int, period date"
        self._pieces = MergeTable(spark, f"{base_dir}/sessions", schema, ("period",))

    def prepare(self, positions: DataFrame) -> DataFrame:
        session_cols = named_columns(
            registration=cleaned("registration"),
            first_ts="ts",
            last_ts="ts",
            records="1L",
            max_alt="alt",
            period=period_start("ts", self._period),
        )
        return positions.select(*session_cols).dropna(
            subset=["registration", "first_ts"]
        )

    def store(self, batch_df: DataFrame, delivery_id: str) -> None:
        # Records in the same gap-length time slot always share a session, so pre-aggregate by slot to sort fewer rows.
        slot = floor(epoch_seconds("first_ts") / self._gap_seconds).alias("slot")
        slot_totals = (
            batch_df.groupBy("registration", "period", slot)
            .agg(*named_columns(**self._TOTALS))
            .drop("slot")
        )
        self._pieces.merge(
            delivery_id,
            slot_totals,
            lambda df: self._joined(df, "registration", "period"),
        )

    def _joined(self, partial_sessions: DataFrame, *keys: str) -> DataFrame:
        window_spec = Window.partitionBy(*keys).orderBy("first_ts")
        previous_max_ts = F.max("last_ts").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            partial_sessions.withColumn(
                "after_gap",
                col("first_ts") > previous_max_ts + seconds_interval(self._gap_seconds),
            )
            .withColumn("session", count_if("after_gap").over(window_spec))
            .groupBy(*keys, "session")
            .agg(*named_columns(**self._TOTALS))
            .drop("session")
        )

    def read(self) -> DataFrame:
        return self._joined(self._pieces.read(), "registration")


class HubApproaches(TableJob):
    """Records in `approaches` when each track first came within `radius_nm` of its destination hub."""

    _KEY = ("track_id", "hub")

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        airports: DataFrame,
        period: Period = "day",
        hubs: Sequence[str] = HUBS,
        radius_nm: float = 60,
    ):
        super().__init__(spark, base_dir)
        self._period = period
        self._radius_nm = radius_nm
        self._hubs = (
            airport_coordinates(airports, "hub_")
            .filter(col("code").isin(*hubs))
            .withColumnRenamed("code", "hub")
        )
        schema = (
            "track_id string, hub string, position_id bigint, entered_ts timestamp_ntz, "
            "distance_nm double, alt int, eta timestamp_ntz, period date"
        )
        self._approaches = VersionedTable(
            spark, f"{base_dir}/approaches", schema, ("period",), self._earliest
        )

    def prepare(self, positions: DataFrame) -> DataFrame:
        airborne = positions.filter(
            expr(f"{HAS_POSITION_KEY} AND alt > 0") & on_the_globe()
        )
        # Airport codes are unique, so the broadcast table has at most one row per hub.
        inbound = airborne.withColumn("hub", cleaned("dest")).join(
            broadcast(self._hubs), "hub"
        )
        return (
            inbound.withColumn(
                "distance_nm", distance_nm("lat", "lon", "hub_lat", "hub_lon")
            )
            .filter(col("distance_nm") <= self._radius_nm)
            .selectExpr(
                *self._KEY,
                "position_id",
                "ts AS entered_ts",
                "distance_nm",
                "alt",
                "eta",
            )
        )

    def store(self, batch_df: DataFrame, delivery_id: str) -> None:
        # No need to read stored rows here: a track's earliest version across all partitions is its current one.
        entries = self._earliest(batch_df).withColumn(
            "period", period_start("entered_ts", self._period)
        )
        self._approaches.add(delivery_id, entries)

    def _earliest(self, df: DataFrame) -> DataFrame:
        return keep_first(df, self._KEY, ["entered_ts", "position_id"])

    def read(self) -> DataFrame:
        return self._approaches.read_current().drop("period")
