"""Jobs for device state, placement history and peer comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fabpulse.operators import device_history, distributions, peers
from fabpulse.operators.events import filter_valid_events, filter_not_null
from fabpulse.plans import sql
from fabpulse.sources import tables
from fabpulse.sources.replay import with_even_batches
from fabpulse.streaming.merges import DeviceStateSink
from fabpulse.streaming.one_off import consume_backlog, consume_batches
from fabpulse.streaming.patterns import InactivityDetector


def device_latest_state_stream(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Maintain a table of each device's latest valid reading, which late events never overwrite.

    The topic is replayed in ``batches`` arrival-time intervals. Readings are ordered by event time,
    then arrival time and offset, and all reading values in a row come from the same event.
    """
    messages_df = with_even_batches(
        tables.get_event_topic(spark, data_dir).read(), batches
    )
    return consume_batches(messages_df, DeviceStateSink).read()


DEVICE_LATEST_STATE_STREAM_SQL = f"""
WITH {sql.TOPIC_EVENTS_CTE}
SELECT {sql.EVENT_COLUMNS}, count(*) OVER (PARTITION BY device_id) AS n_events
FROM clean WHERE device_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY device_id
    ORDER BY event_ts DESC, broker_ts DESC, partition_id DESC, msg_offset DESC
) = 1
"""


def device_silence_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report devices that are inactive for over five minutes, and when they resume.

    Any event with a device ID and timestamp counts as activity, even an invalid one. ``back_at`` is
    null for ongoing inactivity, which is measured against the latest event across all devices.
    """
    return consume_backlog(
        spark, tables.get_event_topic(spark, data_dir), InactivityDetector
    ).read()


DEVICE_SILENCE_STREAM_SQL = f"""
WITH {sql.TOPIC_EVENTS_CTE}
SELECT device_id, event_ts AS last_seen,
    lead(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts) AS back_at
FROM events WHERE NOT {sql.HAS_MISSING_KEY}
QUALIFY coalesce(back_at, max(event_ts) OVER ()) > last_seen + INTERVAL '5 minutes'
"""


def status_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify readings as OK, HOT, VIB or HOT_VIB and compare with the reported status.

    Counts unfiltered readings by device, reported status and derived status. ``agrees`` requires an
    exact string match, so it also exposes missing and misspelled statuses.
    """
    return device_history.status_agreement(tables.readings(spark, data_dir))


STATUS_CLASSIFICATION_SQL = f"""
SELECT *, reported_status IS NOT DISTINCT FROM derived_status AS agrees
FROM (
    SELECT device_id, status AS reported_status,
        {sql.status(sql.HOT, sql.IS_VIBRATING)} AS derived_status, count(*) AS n_readings
    FROM sensor_readings GROUP BY ALL
)
"""


def time_in_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time spent in each status and the transitions into it, per device and day.

    The status is derived from the valid readings at a timestamp and lasts until the next timestamp,
    capped at one minute. Each interval is attributed to the UTC day on which it started.
    """
    return device_history.status_durations(
        filter_valid_events(tables.readings(spark, data_dir), "device_id")
    )


TIME_IN_STATUS_SQL = f"""
WITH {sql.READINGS_CTE}, instants AS (
    SELECT device_id, event_ts,
        {sql.status(f"bool_or({sql.HOT})", f"bool_or({sql.IS_VIBRATING})")} AS status
    FROM clean_readings WHERE device_id IS NOT NULL GROUP BY device_id, event_ts
), steps AS (
    SELECT *, status IS DISTINCT FROM lag(status) OVER w AS enters,
        least(coalesce(epoch_us(lead(event_ts) OVER w) - epoch_us(event_ts), 0), 60000000) AS micros
    FROM instants WINDOW w AS (PARTITION BY device_id ORDER BY event_ts)
)
SELECT device_id, event_ts::DATE AS day, status, sum(micros) / 1e6 AS seconds,
    {sql.count_if("enters")} AS n_entries
FROM steps GROUP BY ALL
"""


def device_placement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each device's site and line from its readings.

    Returns one row per placement, valid until the next begins; the current one has a null
    ``valid_to``. If readings at the same timestamp conflict, the smallest (site, line) is used.
    """
    return device_history.placement_history(tables.readings(spark, data_dir))


DEVICE_PLACEMENT_HISTORY_SQL = f"""
WITH {sql.READINGS_CTE}, instants AS (
    SELECT device_id, event_ts, site, line FROM readings
    WHERE NOT {sql.HAS_MISSING_KEY} AND site IS NOT NULL AND line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id, event_ts ORDER BY site, line) = 1
), {sql.value_runs_cte("site, line")}
SELECT device_id, min(event_ts) AS valid_from,
    lead(min(event_ts)) OVER (PARTITION BY device_id ORDER BY min(event_ts)) AS valid_to,
    site, line, count(*) AS n_instants
FROM runs GROUP BY device_id, site, line, run
"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stuck sensors that report an identical temperature ten or more times in a row.

    Range checks cannot detect a stuck value. Each timestamp counts once, using its highest finite
    temperature, and reporting gaps do not end a run.
    """
    return device_history.stuck_temperatures(tables.readings(spark, data_dir))


STUCK_SENSOR_RUNS_SQL = f"""
WITH {sql.READINGS_CTE}, instants AS (
    SELECT device_id, event_ts, max(temperature_c) AS temperature_c FROM readings
    WHERE NOT {sql.HAS_MISSING_KEY} AND isfinite(temperature_c) GROUP BY ALL
), {sql.value_runs_cte("temperature_c")}
SELECT device_id, min(event_ts) AS run_start, max(event_ts) AS run_end, temperature_c,
    count(*) AS n_instants
FROM runs GROUP BY device_id, temperature_c, run HAVING count(*) >= 10
"""


def reporting_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each device's reporting interval and count the readings missed while it was active.

    The interval is the most frequent gap between 1 and 60 seconds. ``n_received`` counts readings
    that follow a gap in that range; a gap of three intervals implies two missed readings.
    """
    return device_history.completeness(tables.readings(spark, data_dir))


REPORTING_COMPLETENESS_SQL = f"""
WITH {sql.READINGS_CTE}, pauses AS (
    SELECT device_id,
        round((epoch_us(lead(event_ts) OVER w) - epoch_us(event_ts)) / 1e6)::BIGINT AS seconds
    FROM (SELECT DISTINCT device_id, event_ts FROM readings WHERE NOT {sql.HAS_MISSING_KEY})
    WINDOW w AS (PARTITION BY device_id ORDER BY event_ts) QUALIFY seconds BETWEEN 1 AND 60
), usual AS (
    SELECT device_id, seconds AS interval_seconds FROM pauses GROUP BY device_id, seconds
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY count(*) DESC, seconds) = 1
)
SELECT device_id, interval_seconds, count(*) AS n_received,
    sum(greatest(round(seconds / interval_seconds) - 1, 0))::BIGINT AS n_missed,
    n_received / (n_received + n_missed) AS completeness
FROM pauses JOIN usual USING (device_id) GROUP BY device_id, interval_seconds
"""


def active_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active devices per site by hour, by day and overall.

    ``grain`` is 'hour', 'day' or 'all'. ``n_readings`` is exact, and ``est_devices`` comes from
    mergeable sketches with an error of about one percent.
    """
    events_df = filter_not_null(
        tables.readings(spark, data_dir), "device_id", "event_ts"
    )
    return distributions.active_devices(events_df)


def measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate temperature and vibration quantiles over each device's history.

    Returns one row per device and measure, using the finite values of valid readings. Each quantile
    is an observed value with a relative rank error of at most 1/4000.
    """
    return distributions.device_quantiles(
        filter_valid_events(tables.readings(spark, data_dir), "device_id")
    )


def line_peer_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate device temperatures on each line to separate common causes from isolated faults.

    Returns one row per device pair with mean temperatures in at least ten shared 30-second windows.
    ``correlation`` is null if either series is effectively constant over those windows.
    """
    events_df = filter_valid_events(
        tables.readings(spark, data_dir), "device_id", "site", "line", "temperature_c"
    )
    return peers.compute_pairwise_correlations(events_df)


_WINDOW_MEANS = f"""{sql.READINGS_CTE}, means AS (
    SELECT site, line, {sql.time_bucket("30 seconds", "event_ts")} AS window_start, device_id,
        avg(temperature_c) AS mean
    FROM clean_readings WHERE COLUMNS(['temperature_c', 'device_id', 'site', 'line']) IS NOT NULL
    GROUP BY ALL
)"""

LINE_PEER_CORRELATION_SQL = f"""
WITH {_WINDOW_MEANS}
SELECT site, line, a.device_id AS device_a, b.device_id AS device_b, count(*) AS n_windows,
    CASE WHEN least(max(a.mean) - min(a.mean), max(b.mean) - min(b.mean)) >= 0.001
        THEN corr(a.mean, b.mean) END AS correlation
FROM means a JOIN means b USING (site, line, window_start)
WHERE a.device_id < b.device_id GROUP BY ALL HAVING count(*) >= 10
"""


def line_mean_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each device's temperature with the mean of its line peers to find outliers.

    Returns one row per line and device with at least ten 30-second windows shared with peers: its
    average temperature excess over the peer mean, and its correlation with that mean.
    """
    events_df = filter_valid_events(
        tables.readings(spark, data_dir), "device_id", "site", "line", "temperature_c"
    )
    return peers.compute_line_correlations(events_df)


LINE_MEAN_CORRELATION_SQL = f"""
WITH {_WINDOW_MEANS}, compared AS (
    SELECT site, line, window_start, a.device_id, a.mean AS own, avg(b.mean) AS rest
    FROM means a JOIN means b USING (site, line, window_start)
    WHERE a.device_id <> b.device_id GROUP BY ALL
)
SELECT site, line, device_id, count(*) AS n_windows, avg(own - rest) AS mean_excess_c,
    CASE WHEN least(max(own) - min(own), max(rest) - min(rest)) >= 0.001
        THEN corr(own, rest) END AS correlation
FROM compared GROUP BY ALL HAVING count(*) >= 10
"""
