"""Derive age, age group, zodiac sign and gender from self-reported profile data."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, dayofmonth, get, lit, month

from tagloom.functions.columns import (
    ColumnOrName,
    as_column,
    typed_literal,
    first_matching_label,
)
from tagloom.periods import DAY_MS

MINOR = "under 18"
HOUSEHOLD = "home"
ZODIAC_NOT_PROVIDED = "未填写"
UNKNOWN = "unknown"

# Minimum age of each of the six adult age bands.
AGE_BAND_MIN_AGES = {
    "18-24": 18,
    "25-29": 25,
    "30-34": 30,
    "35-39": 35,
    "40-49": 40,
    "50+": 50,
}
AGE_BANDS = tuple(AGE_BAND_MIN_AGES)
AGE_GROUPS = (MINOR, *AGE_BANDS)
ADULT_AGE = min(AGE_BAND_MIN_AGES.values())

# One entry per month from January: the sign on the 1st, mapped to the day on which it ends.
ZODIAC_END_DAYS = {
    "摩羯座": 19,
    "水瓶座": 18,
    "双鱼座": 20,
    "白羊座": 19,
    "金牛座": 20,
    "双子座": 21,
    "巨蟹座": 22,
    "狮子座": 22,
    "处女座": 22,
    "天秤座": 23,
    "天蝎座": 22,
    "射手座": 21,
}
ZODIAC_SIGNS = tuple(ZODIAC_END_DAYS)


@dataclass(frozen=True)
class BirthdayFormat:
    """Encoding of birthdays in the CDC feed.

    The default is epoch milliseconds, with values <= 0 treated as missing, which also discards
    birthdays before 1970. Set ``in_days`` for epoch days, as CDC tools emit for ``DATE`` columns.
    With ``before_1970``, negative values are valid and only zero is treated as missing.
    """

    in_days: bool = False
    before_1970: bool = False

    def millis_sql(self, birthday_expr: str) -> str:
        """Build SQL that converts a raw birthday to epoch milliseconds, or null if missing."""
        is_present = (
            f"{birthday_expr} != 0" if self.before_1970 else f"{birthday_expr} > 0"
        )
        millis = (
            f"try_multiply({birthday_expr}, {DAY_MS})"
            if self.in_days
            else birthday_expr
        )
        return f"IF({is_present}, {millis}, NULL)"


EPOCH_MILLIS = BirthdayFormat()


def age_years(birth_date: ColumnOrName, year: int | Column) -> Column:
    """Return the age reached in ``year``, ignoring month and day."""
    return lit(year) - F.year(birth_date)


def age_group(age: ColumnOrName) -> Column:
    """Bucket an age into its band, or ``under 18`` for minors. A null age returns null."""
    age = as_column(age)
    conditions = {
        band: age >= min_age for band, min_age in reversed(AGE_BAND_MIN_AGES.items())
    }
    return first_matching_label({**conditions, MINOR: age.isNotNull()})


def zodiac_sign(birth_date: ColumnOrName) -> Column:
    """Return the zodiac sign for a date, or null if the date is null."""
    month_index = month(birth_date) - 1
    end_day = get(
        typed_literal(list(ZODIAC_END_DAYS.values()), "array<int>"), month_index
    )
    sign_index = month_index + (dayofmonth(birth_date) > end_day).cast("int")
    return get(
        typed_literal(ZODIAC_SIGNS, "array<string>"), sign_index % len(ZODIAC_SIGNS)
    )


def zodiac_tag(birth_date: ColumnOrName) -> Column:
    """Return the zodiac sign for a date, or ``ZODIAC_NOT_PROVIDED`` if the date is null."""
    return coalesce(zodiac_sign(birth_date), lit(ZODIAC_NOT_PROVIDED))


def resolve_gender(primary: ColumnOrName, fallback: ColumnOrName) -> Column:
    """Return the first non-null gender, defaulting to ``HOUSEHOLD``."""
    return coalesce(primary, fallback, lit(HOUSEHOLD))
