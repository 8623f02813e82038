"""Test that skew-aware jobs return the same rows whichever devices are treated as hot keys."""

from random import Random

import pytest

from fabpulse.operators import ordered
from fabpulse.plans.catalog import discover_jobs
from tests.builders import INF, NAN, NOON, make_event
from tests.comparing import assert_matches_sql
from tests.odd_tables import write_tables

MIDNIGHT, EPOCH = 43_200, -NOON.timestamp()


@pytest.fixture(scope="module")
def untidy_dir(tmp_path_factory):
    """Write synthetic readings around two day boundaries, with nulls, duplicates, ties and gaps."""
    rng, rows = Random(5), []
    for device, count in [
        ("busy", 3000),
        ("calm", 600),
        ("", 600),
        (None, 600),
        ("rare", 20),
    ]:
        for day_boundary in (MIDNIGHT, EPOCH):
            for seconds in rng.choices(range(-4500, 4500, 5), k=count):
                is_stuck = seconds // 700 % 3 == 0
                base_temp = (
                    70.0 if is_stuck else rng.gauss(83, rng.choices([1, 15], [9, 1])[0])
                )
                temperature = rng.choices(
                    [base_temp, None, NAN, INF, -50.0], [96, 1, 1, 1, 1]
                )[0]
                vibration = rng.choices([0.1, 0.9, None, NAN, -1.0], [80, 14, 2, 2, 2])[
                    0
                ]
                rows.append(
                    make_event(device, day_boundary + seconds, temperature, vibration)
                )
    rows += [
        make_event("once"),
        make_event("busy", None),
        (None,) * 7,
        *rng.choices(rows, k=1000),
    ]
    rng.shuffle(rows)
    data_dir = tmp_path_factory.mktemp("untidy")
    write_tables(data_dir, sensor_readings=rows)
    return str(data_dir)


@pytest.mark.parametrize("crowd", [0, 70, 700, ordered.CROWDED_BLOCK_ROWS])
@pytest.mark.parametrize(
    "name", ["rolling_temperature_outliers", "time_in_status", "stuck_sensor_runs"]
)
def test_results_are_independent_of_skew_threshold(
    spark, untidy_dir, monkeypatch, name, crowd
):
    monkeypatch.setattr(ordered, "CROWDED_BLOCK_ROWS", crowd)
    assert_matches_sql(
        discover_jobs()[name].run(spark, untidy_dir),
        discover_jobs()[name].sql,
        untidy_dir,
    )
