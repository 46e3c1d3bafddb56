from datetime import date, datetime
from math import inf, nan

import pytest
from pyspark.sql.functions import col, struct

from landfall.functions import dates, geo, values
from tests.support.settings import session_settings


def evaluate(spark, data_type, inputs, expression):
    df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}").select(
        expression
    )
    return [row[0] for row in df.collect()]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def test_day_number_conversion_is_time_zone_independent(spark, zone):
    expected = {
        0.0: (-315619200, datetime(1960, 1, 1), 1, 53, 1, 1960, 5),
        3653.9: (0, datetime(1970, 1, 1), 1, 1, 1, 1970, 4),
        20454.0: (1451606400, datetime(2016, 1, 1), 1, 53, 1, 2016, 5),
        20568.0: (1461456000, datetime(2016, 4, 24), 24, 16, 4, 2016, 7),
        28509.0: (2147558400, datetime(2038, 1, 20), 20, 3, 1, 2038, 3),
        -0.5: (-315705600, datetime(1959, 12, 31), 31, 53, 12, 1959, 4),
        nan: (None,) * 7,
        None: (None,) * 7,
    }
    seconds = dates.day_number_to_epoch(col("x"))
    parts = struct(
        seconds,
        dates.epoch_to_timestamp(seconds),
        *dates.extract_date_parts(dates.epoch_to_date(seconds)),
    )
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate(spark, "double", list(expected), parts) == list(
            expected.values()
        )


def test_out_of_range_day_numbers_become_null(spark):
    days = [-(2**31), -715510, -715509, 2936549, 2936550, 2**31 - 1]
    converted = evaluate(spark, "int", days, dates.day_number_to_date(col("x")))
    assert converted == [None, None, date.min, date.max, None, None]


def test_parse_compact_date_does_not_trim_or_roll_over(spark):
    date_strings = [
        "02292016",
        "02292015",
        "2292016",
        " 02292016",
        "02292016\n",
        "01010000",
        "OPEN",
        None,
    ]
    parsed = evaluate(
        spark, "string", date_strings, dates.parse_compact_date(col("x"), "MMddyyyy")
    )
    assert parsed == [date(2016, 2, 29)] + [None] * 7


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_safe_cast_integer_truncates_toward_zero_or_returns_null(spark, ansi):
    numbers = [
        2.9,
        -2.9,
        2**31 - 0.5,
        -(2**31) - 0.5,
        2.0**31,
        -(2.0**63),
        2.0**63,
        nan,
        inf,
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        ints, bigints = (
            evaluate(spark, "double", numbers, values.safe_cast_integer("x", dtype))
            for dtype in ("int", "bigint")
        )
    assert ints == [2, -2, 2**31 - 1, -(2**31)] + [None] * 5
    assert bigints[4:] == [2**31, -(2**63)] + [None] * 3


def test_normalize_missing_values_handles_special_characters_in_column_names(spark):
    df = spark.createDataFrame([(nan, "", 0), (0.0, " ", None)], ["a.b", "c d", "e`f"])
    assert values.normalize_missing_values(df).collect() == [
        (None, None, 0),
        (0.0, " ", None),
    ]
    assert values.normalize_missing_values(df, empty_text=False).first() == (
        None,
        "",
        0,
    )


def test_row_digest_matches_only_for_identical_rows(spark):
    rows = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("null", "a"),
        ('a","b', "c"),
        ("a", 'b","c'),
    ]
    digests_df = spark.createDataFrame(rows * 2, "x string, y string").select(
        values.row_digest("x", "y")
    )
    assert digests_df.distinct().count() == len(rows)


def test_to_sql_literal_escapes_quotes_and_backslashes(spark):
    text = "it's a \\d 'test' \\"
    assert spark.sql(f"SELECT {values.to_sql_literal(text)}").first()[0] == text


def test_coordinate_parsing_is_strict(spark):
    degrees = geo.compass_to_degrees(col("x"), "E", "W")
    assert (
        evaluate(spark, "string", ["87.50W", "3E", "3N", "-3E", "3.E", ""], degrees)
        == [-87.5, 3.0] + [None] * 4
    )
    coordinates = struct(*geo.parse_coordinates(col("x")))
    assert evaluate(spark, "string", ["-87.5,  41", "1 ,2"], coordinates) == [
        (41.0, -87.5),
        (None, None),
    ]


def test_parse_compact_date_handles_day_skipped_by_session_time_zone(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        parsed = evaluate(
            spark,
            "string",
            ["20111230"],
            dates.parse_compact_date(col("x"), "yyyyMMdd"),
        )
    assert parsed == [date(2011, 12, 30)]
