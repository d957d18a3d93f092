"""Test boundary cases of the column expressions against hand-computed expected values."""

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import groupby, product

import pytest
from pyspark.sql.functions import expr

from tagloom.functions import demographics, devices, prices, text, times, units
from tagloom.functions.encoding import decode_json, encode_json
from tagloom.periods import DAY_MS, HOUR_MS, Lookback
from tagloom.plans.age_model import BRAND, CATEGORY, DEVICE, SEARCH, apply_weight
from tests.support import create_df, collect_dicts

LONG_MAX = 2**63 - 1


def assert_column_cases(spark, schema, column, cases):
    """Check a column expression against test cases of the form ``(*inputs, expected)``."""
    input_df = create_df(spark, [case[:-1] for case in cases], schema)
    assert [row[0] for row in input_df.select(column).collect()] == [
        case[-1] for case in cases
    ]


def test_to_long_accepts_only_digits_with_optional_minus(spark):
    invalid = [" 7", "7\n", "+7", "7.0", "", "-", "٧", str(LONG_MAX + 1), None]
    cases = [
        ("007", 7),
        ("-7", -7),
        (str(LONG_MAX), LONG_MAX),
        *((x, None) for x in invalid),
    ]
    assert_column_cases(spark, "x string", text.to_long("x"), cases)


def test_to_number_trims_spaces_and_limits_digits(spark):
    invalid = [
        "NaN",
        "1e3",
        "170cm",
        ".5",
        "5.",
        "\t5",
        "1" * 15,
        "0.1234567",
        "1 2",
        "",
    ]
    max_value = "9" * 14 + ".999999"
    cases = [(" -1.50 ", Decimal("-1.5")), (max_value, Decimal(max_value))]
    assert_column_cases(
        spark, "x string", text.to_number("x"), cases + [(x, None) for x in invalid]
    )


def test_parse_user_id_returns_null_for_anonymous_visitors(spark):
    cases = [("-1", None), ("-01", None), ("-2", -2), ("guest", None)]
    assert_column_cases(spark, "x string", text.parse_user_id("x"), cases)


def test_zodiac_sign_for_every_day_of_leap_year(spark):
    days = [date(2000, 1, 1) + timedelta(days=offset) for offset in range(366)]
    signs_df = create_df(spark, zip(days), "day date").select(
        "day", demographics.zodiac_sign("day")
    )
    last_days = [
        f"{sign} {list(group)[-1][0]:%m-%d}"
        for sign, group in groupby(signs_df.collect(), lambda r: r[1])
    ]
    assert ", ".join(last_days) == (
        "摩羯座 01-19, 水瓶座 02-18, 双鱼座 03-20, 白羊座 04-19, 金牛座 05-20, 双子座 06-21, "
        "巨蟹座 07-22, 狮子座 08-22, 处女座 09-22, 天秤座 10-23, 天蝎座 11-22, 射手座 12-21, "
        "摩羯座 12-31"
    )


def test_age_group_boundaries(spark):
    boundaries = {
        "under 18": (-3, 17),
        "18-24": (18, 24),
        "25-29": (25, 29),
        "30-34": (30, 34),
    }
    boundaries |= {
        "35-39": (35, 39),
        "40-49": (40, 49),
        "50+": (50, 120),
        None: (None,),
    }
    cases = [(age, group) for group, ages in boundaries.items() for age in ages]
    assert_column_cases(spark, "age int", demographics.age_group("age"), cases)


def test_resolve_gender_keeps_empty_string_and_defaults_to_household(spark):
    cases = [("M", "F", "M"), (None, "F", "F"), (None, None, "home"), ("", "F", "")]
    assert_column_cases(
        spark, "a string, b string", demographics.resolve_gender("a", "b"), cases
    )


@pytest.mark.parametrize(
    ("birthdays", "expected"),
    [
        (demographics.BirthdayFormat(), [None, None, 5]),
        (demographics.BirthdayFormat(before_1970=True), [-5, None, 5]),
        (demographics.BirthdayFormat(in_days=True), [None, None, 5 * DAY_MS]),
    ],
)
def test_birthday_formats(spark, birthdays, expected):
    cases = list(zip([-5, 0, 5], expected, strict=True))
    assert_column_cases(spark, "x bigint", expr(birthdays.millis_sql("x")), cases)


def test_declared_height_and_weight_unit_conversion(spark):
    heights = [("70", "IN", 177.8), ("1.75", "m", 175.0), ("170.25", "cm", 170.3)]
    heights += [("6", "ft", 6.0), ("n/a", "cm", None), ("170", None, None)]
    assert_column_cases(
        spark, "x string, unit string", units.declared_height_cm("x", "unit"), heights
    )
    weights = [("150", "lb", 68.0), ("65050", "G", 65.1), ("130", "斤", 130.0)]
    assert_column_cases(
        spark, "x string, unit string", units.declared_weight_kg("x", "unit"), weights
    )


def test_time_slot_at_first_and_last_millisecond_of_each_hour(spark):
    slots = ["凌晨"] * 6 + ["早晨"] * 3 + ["上午"] * 3 + ["中午"] * 2 + ["下午"] * 4
    slots += ["晚上"] * 4 + ["夜间"] * 2
    offsets = (0, HOUR_MS - 1, -DAY_MS)
    cases = [
        (hour * HOUR_MS + ms, slot) for hour, slot in enumerate(slots) for ms in offsets
    ]
    assert_column_cases(spark, "ms bigint", times.time_slot("ms"), cases)


def test_local_date_and_hour_use_given_time_zone(spark):
    dates = [
        (16 * HOUR_MS - 1, date(1970, 1, 1)),
        (16 * HOUR_MS, date(1970, 1, 2)),
        (None, None),
    ]
    assert_column_cases(
        spark, "ms bigint", times.local_date("ms", "Asia/Shanghai"), dates
    )
    assert_column_cases(
        spark,
        "ms bigint",
        times.local_hour("ms", "Asia/Shanghai"),
        [(0, 8), (None, None)],
    )


def test_pre_epoch_and_out_of_range_timestamps(spark):
    assert_column_cases(
        spark,
        "ms bigint",
        times.local_date("ms"),
        [(-1, date(1969, 12, 31)), (LONG_MAX, None)],
    )
    window_ends = [(-11, -10), (-10, 0), (-1, 0), (0, 10), (9, 10), (LONG_MAX, None)]
    assert_column_cases(spark, "ms bigint", times.window_end("ms", 10), window_ends)


def test_lookback_covers_thirty_full_days_before_run_date(spark):
    start, end = 1744675200000, 1747267200000
    cases = [(start - 1, False), (start, True), (end - 1, True), (end, False)]
    assert_column_cases(
        spark, "ms bigint", Lookback(date(2025, 5, 15)).holds("ms"), cases
    )


def test_primary_os_prefers_ios(spark):
    cases = [
        (["Android", "iOS"], "iOS"),
        (["ios", "Android"], "Android"),
        (["Linux", ""], ""),
    ]
    assert_column_cases(spark, "systems string[]", devices.primary_os("systems"), cases)


def test_price_band_is_high_for_total_of_exactly_1000(spark):
    bands = {
        "999.99": "low",
        "1000": "high",
        "1000.01": "mid",
        "3999.99": "mid",
        "4000": "high",
    }
    cases = [(None, "low"), *((Decimal(total), band) for total, band in bands.items())]
    assert_column_cases(
        spark, "total decimal(16, 2)", prices.price_band("total"), cases
    )


def test_discounted_price_rounds_exact_product_once(spark):
    numbers = [
        "0",
        "0.005",
        "0.999999",
        "-0.5",
        "0.070711",
        "0.07071",
        "0.000003",
        "1666.666666",
    ]
    numbers = [
        Decimal(number) for number in [*numbers, "5999", "99999999999999.999999"]
    ]
    with localcontext(prec=60):
        cases = [
            (price, rate, (price * rate).quantize(Decimal("0.01"), ROUND_HALF_UP))
            for price, rate in product(numbers, repeat=2)
        ]
    schema = "price decimal(20, 6), rate decimal(20, 6)"
    assert_column_cases(spark, schema, prices.discounted_price("price", "rate"), cases)


def test_scores_for_known_unknown_and_missing_feature_values(spark):
    apple_scores = [0.18, 0.16, 0.14, 0.14, 0.14, 0.1]
    default_scores = [0.02, 0.04, 0.06, 0.08, 0.1, 0.12]
    brand_cases = [
        ("苹果", apple_scores),
        ("tcl", default_scores),
        ("", None),
        (None, None),
    ]
    assert_column_cases(spark, "x string", BRAND.scores("x", 0.2), brand_cases)
    os_cases = [("iOS", [0.07, 0.06, 0.05, 0.04, 0.03, 0.02]), ("ios", None)]
    assert_column_cases(spark, "x string", DEVICE.scores("x", 0.1), os_cases)
    technology_scores = [0.12, 0.09, 0.06, 0.045, 0.03, 0.015]
    assert_column_cases(
        spark, "x string", SEARCH.scores("x", 0.15), [("科技与数码", technology_scores)]
    )
    phone_scores = [0.27, 0.24, 0.18, 0.12, 0.06, 0.03]
    assert_column_cases(
        spark, "x string", CATEGORY.scores("x", 0.3), [("手机", phone_scores)]
    )


def test_weighted_scores_round_half_up():
    assert apply_weight(0.5, 0.125) == 0.063


def test_json_encoding_omits_nulls_and_round_trips(spark):
    input_df = create_df(
        spark, [(1, 'a"\n😊', 1e-5 / 3), (2, "", None)], "id bigint, x string, y double"
    )
    messages_df = encode_json(input_df)
    assert messages_df.collect()[1].value == '{"id":2,"x":""}'
    assert collect_dicts(decode_json(messages_df, input_df.schema)) == collect_dicts(
        input_df
    )
