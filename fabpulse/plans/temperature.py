"""Time series analysis jobs for device temperature.

A device's *series* has one point per window in the KPI table: its finite mean temperature, averaged
across any duplicate rows left by reruns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fabpulse.operators import anomalies, distributions, series
from fabpulse.operators.events import filter_valid_events
from fabpulse.plans import sql
from fabpulse.sources import tables
from fabpulse.streaming.live_windows import BaselineAnomalyDetector
from fabpulse.streaming.one_off import consume_backlog

_MEASURED = "device_id IS NOT NULL AND temperature_c IS NOT NULL"


def _read_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.build_temperature_series(tables.curated_kpis(spark, data_dir))


def _get_clean_temperature_events(events: DataFrame) -> DataFrame:
    return filter_valid_events(events, "device_id", "temperature_c")


def kpi_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps of up to five minutes in each device's series.

    Missing 30-second windows are linearly interpolated from their neighbours and flagged as
    ``filled``. Longer gaps are left unfilled.
    """
    return series.fill_gaps(_read_temperature_series(spark, data_dir))


KPI_GAP_FILL_SQL = f"""
WITH {sql.POINTS_CTE}, gaps AS (
    SELECT *, lead(temperature_c) OVER w - temperature_c AS rise,
        epoch_us(lead(window_start) OVER w) - epoch_us(window_start) AS gap
    FROM points WINDOW w AS (PARTITION BY device_id ORDER BY window_start)
    QUALIFY gap <= 300000000
)
SELECT *, false AS filled FROM points
UNION ALL
SELECT device_id, window_start + to_microseconds(elapsed),
    temperature_c + rise * elapsed / gap, true
FROM (SELECT *, unnest(range(30000000, gap, 30000000)) AS elapsed FROM gaps)
"""


def smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each device's series to separate sustained heat from spikes.

    The smoothing factor is 0.2 per window, regardless of the time between windows. The level is
    initialized to the first temperature in the series.
    """
    return series.with_exponential_smoothing(_read_temperature_series(spark, data_dir))


SMOOTHED_TEMPERATURE_SQL = f"""
WITH {sql.POINTS_CTE}
SELECT device_id, window_start, temperature_c,
    list_reduce(so_far, lambda level, value: 0.2 * value + 0.8 * level) AS smoothed_c
FROM (
    SELECT *, list(temperature_c) OVER (PARTITION BY device_id ORDER BY window_start) AS so_far
    FROM points
)
"""


def temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend per device and forecast a week ahead to find machines heating up.

    Requires at least ten windows spanning a day or more per device. Returns the least-squares
    slope and the fitted values at the last window and seven days later.
    """
    return series.fit_linear_trends(_read_temperature_series(spark, data_dir))


TEMPERATURE_TREND_SQL = f"""
WITH {sql.POINTS_CTE}
SELECT device_id, count(*) AS n_points, regr_slope(temperature_c, age) AS slope_per_day,
    regr_intercept(temperature_c, age) AS level_c, level_c + 7 * slope_per_day AS week_ahead_c
FROM (
    SELECT *, (epoch_us(window_start) - epoch_us(max(window_start) OVER (PARTITION BY device_id)))
        / 86400e6 AS age
    FROM points
)
GROUP BY device_id HAVING count(*) >= 10 AND min(age) <= -1
"""


def temperature_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the strongest change point in each device's series, e.g. from a repair or fault.

    Each series is split into two segments of at least ten windows, minimizing squared error. Every
    device with enough points gets a row, so compare the two means before acting on the result.
    """
    return series.detect_change_points(_read_temperature_series(spark, data_dir))


TEMPERATURE_CHANGE_POINTS_SQL = f"""
WITH {sql.POINTS_CTE}, splits AS (
    SELECT device_id, window_start AS change_at,
        count(*) OVER earlier AS n_before, count(*) OVER later AS n_after,
        avg(temperature_c) OVER earlier AS mean_before_c,
        avg(temperature_c) OVER later AS mean_after_c,
        n_before * var_pop(temperature_c) OVER earlier
            + n_after * var_pop(temperature_c) OVER later AS squared_error
    FROM points WINDOW
        series AS (PARTITION BY device_id ORDER BY window_start),
        earlier AS (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT device_id, n_before + n_after AS n_points, change_at, mean_before_c, mean_after_c
FROM splits WHERE least(n_before, n_after) >= 10
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY round(squared_error, 8), change_at) = 1
"""


def rolling_temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings over three standard deviations from their device's trailing five-minute mean.

    The lookback window excludes the reading's own timestamp. It must contain at least ten valid
    readings and must not be constant. Outliers are not deduplicated.
    """
    return anomalies.rolling_outliers(
        _get_clean_temperature_events(tables.readings(spark, data_dir))
    )


ROLLING_TEMPERATURE_OUTLIERS_SQL = f"""
WITH {sql.READINGS_CTE}
SELECT device_id, event_ts, temperature_c, count(*) OVER past AS n_past,
    avg(temperature_c) OVER past AS past_mean,
    (temperature_c - past_mean) / stddev_samp(temperature_c) OVER past AS z_score
FROM clean_readings WHERE {_MEASURED}
WINDOW past AS (
    PARTITION BY device_id ORDER BY epoch_us(event_ts)
    RANGE BETWEEN 300000000 PRECEDING AND 1 PRECEDING
)
QUALIFY n_past >= 10 AND stddev_samp(temperature_c) OVER past > 0.01 AND abs(z_score) > 3
"""


def robust_device_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's baseline temperature mean and standard deviation by sigma clipping.

    Up to five passes drop values beyond three standard deviations, so incidents do not inflate
    the baseline. Requires at least ten valid temperatures per device.
    """
    return anomalies.sigma_clipped_baselines(
        _get_clean_temperature_events(tables.readings(spark, data_dir))
    )


def _clipping_pass_sql(number: int) -> str:
    return f"""kept_{number + 1} AS (
    SELECT * FROM kept_{number} WINDOW w AS (PARTITION BY device_id)
    QUALIFY min(temperature_c) OVER w = max(temperature_c) OVER w
        OR abs(temperature_c - avg(temperature_c) OVER w) <= 3 * stddev_samp(temperature_c) OVER w
)"""


ROBUST_DEVICE_BASELINES_SQL = f"""
WITH {sql.READINGS_CTE}, kept_0 AS (
    SELECT device_id, temperature_c, count(*) OVER (PARTITION BY device_id) AS n_values
    FROM clean_readings WHERE {_MEASURED} QUALIFY n_values >= 10
), {", ".join(map(_clipping_pass_sql, range(5)))}
SELECT device_id, n_values, count(*) AS n_kept, avg(temperature_c) AS mean_c,
    stddev_samp(temperature_c) AS stddev_c
FROM kept_5 GROUP BY ALL
"""


def temperature_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between each device's topic and historical temperatures to detect wear.

    ``distance`` is the exact Kolmogorov-Smirnov statistic, from 0 for equal distributions to 1 for
    disjoint ones. Requires at least twenty valid temperatures per device in each sample.
    """
    current = tables.read_topic_events(spark, data_dir)
    history = tables.readings(spark, data_dir)
    return distributions.temperature_drift(
        _get_clean_temperature_events(history), _get_clean_temperature_events(current)
    )


TEMPERATURE_DISTRIBUTION_DRIFT_SQL = f"""
WITH {sql.TOPIC_EVENTS_CTE}, {sql.READINGS_CTE}, sides AS (
    SELECT device_id, temperature_c, true AS past FROM clean_readings WHERE {_MEASURED}
    UNION ALL SELECT device_id, temperature_c, false FROM clean WHERE {_MEASURED}
), steps AS (
    SELECT device_id, {sql.count_if("past")} OVER device AS n_history,
        {sql.count_if("NOT past")} OVER device AS n_current,
        {sql.count_if("past")} OVER upto / n_history
            - {sql.count_if("NOT past")} OVER upto / n_current AS gap
    FROM sides WINDOW device AS (PARTITION BY device_id), upto AS (device ORDER BY temperature_c)
)
SELECT device_id, n_history, n_current, max(abs(gap)) AS distance
FROM steps WHERE least(n_history, n_current) >= 20 GROUP BY ALL
"""


def baseline_deviation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag streaming windows that are anomalous for their device, even below the alert threshold.

    A device's baseline is the mean and standard deviation of its stored window temperatures.
    Returns the 30-second windows, including open ones, with an absolute z-score above 3.
    """
    baselines = anomalies.window_baselines(tables.curated_kpis(spark, data_dir))
    topic = tables.get_event_topic(spark, data_dir)
    flagged = consume_backlog(
        spark, topic, BaselineAnomalyDetector, baselines=baselines
    ).read()
    return flagged.select(
        "device_id", "window_start", "avg_temperature_c", "baseline_mean", "z_score"
    )


BASELINE_DEVIATION_STREAM_SQL = f"""
WITH {sql.TOPIC_EVENTS_CTE}, baselines AS (
    SELECT device_id, avg(avg_temperature_c) AS baseline_mean,
        stddev_samp(avg_temperature_c) AS deviation
    FROM curated_kpis WHERE isfinite(avg_temperature_c)
    GROUP BY device_id HAVING count(*) >= 10 AND deviation > 0.01
)
SELECT device_id, window_start, avg_temperature_c, baseline_mean,
    (avg_temperature_c - baseline_mean) / deviation AS z_score
FROM ({sql.device_window_kpis("clean")}) JOIN baselines USING (device_id) WHERE abs(z_score) > 3
"""
