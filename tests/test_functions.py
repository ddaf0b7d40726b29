import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from slotcast.features import recipe
from slotcast.features.tables import pack_features
from slotcast.functions import categorical, clock, numeric
from slotcast.sources.tables import create_small_df


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to a list of values and collects the results."""

    def evaluate(column_fn, values, data_type):
        df = create_small_df(spark, [(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(column_fn(col("x"))).collect()]

    return evaluate


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("0:0", (0, 0, 0, 1, 0)),
        ("23:45", (23, 45, 4, 1, 3)),
        ("7", (7, 0, 1, 0, 1)),
        (" 07: +15 ", (7, 15, 1, 0, 1)),
        ("11:15:30", (11, 15, 2, 0, 1)),
        ("20:30", (20, 30, 3, 0, 3)),
        ("25:99", (25, 99, 4, 1, 4)),
        ("-1:0", (-1, 0, 4, 1, -1)),
        *(
            (text, (None, None, 4, 0, None))
            for text in ("7:", "x:15", "7.15", "7:2147483648", "", None)
        ),
    ],
)
def test_clock_parsing_and_time_features(spark, text, expected):
    df = recipe.prepare_readings(
        create_small_df(
            spark, [("g", 1, text)], "geohash string, day_no int, clock string"
        )
    )
    row = df.withColumns(recipe.time_columns()).first()
    assert (
        row.hour,
        row.minute,
        row.time_slot,
        row.is_night,
        row.quarter_of_day,
    ) == expected


def test_rush_hours(apply):
    flags = apply(clock.rush_hour_flag, range(24), "int")
    assert [hour for hour in range(24) if flags[hour]] == [7, 8, 9, 17, 18, 19]


def test_day_of_week_handles_negative_days(apply):
    assert apply(clock.day_of_week, [48, 49, -1, -7], "int") == [6, 0, 6, 0]


def test_cyclical_encoding_gives_equal_sines_for_symmetric_hours(apply):
    sines = apply(
        lambda hour: numeric.cyclical_encode(hour, 24)[0],
        [2, 10, 26, 0, 12, None],
        "int",
    )
    assert sines == [0.5, 0.5, 0.5, 0.0, 0.0, None]


def test_left_and_right_closed_binning_differ_on_edges_and_nulls(apply):
    values = [9.5, 10.0, 20.0, 30.0, 30.5, None]
    assert apply(
        lambda x: numeric.bin_right_closed(x, (10, 20, 30)), values, "double"
    ) == [0, 0, 1, 2, 3, None]
    assert apply(
        lambda x: numeric.bin_left_closed(x, (10, 20, 30)), values, "double"
    ) == [0, 1, 2, 3, 3, 3]


def test_non_finite_values(spark, apply):
    values = [None, math.nan, math.inf, -math.inf, 2.5]
    assert apply(numeric.finite, values, "double") == [None, None, None, None, 2.5]
    packed_df = pack_features(
        create_small_df(spark, [(value,) for value in values], "x double"), ["x"], []
    )
    assert [row.features for row in packed_df.collect()] == [[0], [0], [0], [0], [2.5]]


def test_clip_lower_has_no_upper_bound_and_preserves_nulls(apply):
    assert apply(numeric.clip_lower, [-0.2, 0.4, 1.3, None], "double") == [
        0,
        0.4,
        1.3,
        None,
    ]


def test_range_scale_stays_below_one(apply):
    assert apply(lambda day: numeric.range_scale(day, 48, 49), [48, 49], "int") == [
        0,
        0.5,
    ]


def test_only_plain_numbers_are_parsed(apply):
    texts = [
        " 3",
        "+3 ",
        "3.0",
        "1.5e1",
        ".5",
        "3000000000",
        "1e999",
        "inf",
        "21.5C",
        "1d",
        "0x1p3",
        "18,4",
        "\t3",
    ]
    assert apply(numeric.parse_integer, texts, "string") == [3, 3, *[None] * 11]
    assert apply(numeric.parse_decimal, texts, "string") == [
        3,
        3,
        3,
        15,
        0.5,
        3e9,
        *[None] * 7,
    ]


def test_unknown_weather_gets_default_severity_and_is_not_flagged_as_bad(spark):
    row = (
        create_small_df(spark, [("Hail",)], "weather string")
        .withColumns(recipe.weather_columns())
        .first()
    )
    assert (row.weather_severity, row.is_bad_weather, row.weather_sunny) == (1, 0, 0)


def test_one_hot_of_unseen_value_is_all_zeros(apply):
    assert apply(lambda code: categorical.one_hot(code, 3), [0, 2, None], "bigint") == [
        [1, 0, 0],
        [0, 0, 1],
        [0, 0, 0],
    ]


def test_start_of_hour_does_not_shift_timestamps_in_dst_gap(apply):
    assert apply(
        clock.start_of_hour, [datetime(2024, 3, 31, 2, 59)], "timestamp_ntz"
    ) == [datetime(2024, 3, 31, 2)]
