"""Edge-case tests for parsing, bucketing and ratios. The malformed inputs are synthetic."""

from datetime import date, datetime

import pytest

from shoptrail.functions import clock, measures, text
from shoptrail.sources.tables import create_local_dataframe


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression on ``value`` maps each input to its output."""

    def assert_expression(column, expected: dict, data_type: str = "string"):
        input_df = create_local_dataframe(
            spark, [(value,) for value in expected], f"value {data_type}"
        )
        assert dict(input_df.select("value", column).collect()) == expected

    return assert_expression


def test_parse_date_requires_strict_format_and_valid_date(check):
    invalid = [
        None,
        "",
        "2024-3-7",
        "20240307",
        "2023-02-29",
        " 2024-03-07",
        "2024-03-07\n",
    ]
    check(
        clock.parse_date("value"),
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


def test_parse_timestamp_is_strict_except_for_single_digit_hours(check):
    invalid = [
        "2024-03-07T9:00:00",
        "2024-03-07 9:00",
        "2024-03-07 24:00:00",
        "2024-03-07 9:0:00",
    ]
    valid = {
        "2024-03-07 9:05:06": datetime(2024, 3, 7, 9, 5, 6),
        "2024-03-07 09:05:06": datetime(2024, 3, 7, 9, 5, 6),
    }
    check(
        clock.parse_timestamp("value"),
        {**valid, **dict.fromkeys([*invalid, "2024-02-30 7:03:09"])},
    )


def test_time_functions_are_unaffected_by_dst_gap(check):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 5)
    check(
        clock.time_key("value", "hour"),
        {dst_gap_time: "2024-03-10_02"},
        "timestamp_ntz",
    )
    check(
        clock.time_key("value", "minute"),
        {dst_gap_time: "202403100230"},
        "timestamp_ntz",
    )
    check(
        clock.truncate_to_hour("value"),
        {dst_gap_time: datetime(2024, 3, 10, 2)},
        "timestamp_ntz",
    )
    check(
        clock.to_epoch_seconds("value"), {dst_gap_time: 1_710_037_805}, "timestamp_ntz"
    )
    check(clock.from_epoch_seconds("value"), {1_710_037_805: dst_gap_time}, "bigint")


def test_negative_epoch_seconds_round_down_to_earlier_bucket(check):
    check(
        clock.time_bucket("value", clock.HOUR),
        {-1: -1, 0: 0, 3599: 0, 3600: 1},
        "bigint",
    )
    check(
        clock.epoch_seconds_to_date("value"),
        {-1: date(1969, 12, 31), 0: date(1970, 1, 1)},
        "bigint",
    )


def test_parse_id_list_preserves_order_and_duplicates_and_skips_invalid_tokens(check):
    expected = {
        ",1,,x,1,": [1, 1],
        "3,2": [3, 2],
        "-1, 2,3 ,4\n,1.5": [],
        "": [],
        None: None,
    }
    check(
        text.parse_id_list("value"),
        {**expected, "9" * 18: [10**18 - 1], "9" * 19: [], "007": [7]},
    )


def test_skipped_tokens_are_detected_in_lists_of_any_length(check):
    long_list = ",".join(["12"] * 50_000)
    expected = {
        None: False,
        "1,2": False,
        "": True,
        "1,": True,
        "1\n": True,
        long_list: False,
    }
    check(text.has_skipped_token("value"), {**expected, long_list + ",x": True})


def test_extract_product_status_requires_top_level_integer_in_valid_json(check):
    missing = [
        None,
        "",
        "{}",
        '{"a": {"product_status": 1}}',
        '{"product_status": "1"}',
    ]
    malformed = [
        '{"product_status": 1',
        '{"product_status": 1} x',
        "{'product_status': 1}",
    ]
    valid = {'{"product_status": 0}': 0, '{"a": {"b": 2}, "product_status":1}': 1}
    check(
        text.extract_product_status("value"),
        {**valid, **dict.fromkeys(missing + malformed)},
    )


def test_duration_buckets_include_their_upper_bound(check):
    expected = {
        **{
            None: None,
            0: None,
            1: "1s_3s",
            3: "1s_3s",
            4: "4s_6s",
            6: "4s_6s",
            7: "7s_9s",
        },
        **{
            9: "7s_9s",
            10: "10s_30s",
            30: "10s_30s",
            31: "30s_60s",
            60: "30s_60s",
            61: "1m_3m",
        },
        **{180: "1m_3m", 181: "3m_10m", 600: "3m_10m", 601: "10m_30m", 1800: "10m_30m"},
        1801: "30m",
    }
    check(measures.visit_bucket("value"), expected, "bigint")


def test_depth_buckets_include_their_upper_bound(check):
    expected = {
        **{
            1: "1_3",
            3: "1_3",
            4: "4_6",
            6: "4_6",
            7: "7_9",
            9: "7_9",
            10: "10_30",
            30: "10_30",
        },
        **{31: "30_60", 60: "30_60", 61: "60"},
    }
    check(measures.step_bucket("value"), expected, "bigint")


def test_ratios_round_half_up(check):
    check(
        measures.rounded_ratio("value", "200"),
        {29: 0.15, 3: 0.02, 25: 0.13, 200: 1.0},
        "bigint",
    )
    check(measures.rounded_ratio("1", "value"), {0: None, 3: 0.33}, "bigint")
