"""Extract self-reported heights from the free text of help-desk records."""

from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    translate,
)

from tagloom.functions.columns import with_pushdown_barrier
from tagloom.functions.units import HEIGHT_RANGE_CM
from tagloom.plans.measurements import PLACEHOLDER_HEIGHTS

# Map Chinese digits and full-width letters and digits to ASCII.
_HALF_WIDTH_CHARS = ascii_lowercase + digits + "."
_FULL_WIDTH_CHARS = "".join(chr(ord(char) + 0xFEE0) for char in _HALF_WIDTH_CHARS)
_CHAR_TRANSLATION = (
    "零一二两三四五六七八九’" + _FULL_WIDTH_CHARS,
    "01223456789'" + _HALF_WIDTH_CHARS,
)

# Normalize Chinese numerals after digit translation: 1百7十5, 1百05, 1百7, 1百, 1米7十5, 1点75.
_NUMERAL_REPLACEMENTS = (
    (r"(?<=[0-9])百([0-9])十?([0-9])", "$1$2"),
    (r"(?<=[0-9])百(?<tens>[0-9])十?", "${tens}0"),
    (r"(?<=[0-9])百", "00"),
    (r"(?<=米[0-9])十", ""),
    (r"(?<=[0-9])点(?=[0-9]{1,2} ?[米m])", "."),
)

# Third-party and first-person references.
_THIRD_PARTY_PATTERN = (
    "朋友|对方|同事|同学|室友|老公|老婆|丈夫|妻子|男友|女友|孩子|小孩|宝宝|儿子|女儿"
    "|爸|妈|父亲|母亲|哥|姐|弟|妹|模特|(?<!其)他|她"
    r"|\b(?:(?:boy|girl)?friend|wife|husband|son|daughter|kid|child|dad|father|m[ou]m|mother"
    r"|brother|sister|model|s?he)\b"
)
_FIRST_PERSON_PATTERN = r"(?<![给帮])我|本人|(?<![a-z])(?:i am|i'm)"

# A third-party clause runs until the end of the sentence or the next first-person reference.
_THIRD_PARTY_CLAUSE_PATTERN = rf"(?:{_THIRD_PARTY_PATTERN})[^。！？!?\n]*?(?={_FIRST_PERSON_PATTERN}|my height|[。！？!?\n]|\z)"

# Lengths such as "1.75米", "1米75", "1米7" and "175cm". The unit is optional after a height keyword.
_LENGTH_PATTERN = (
    r"[12](?:\.[0-9]{1,2} ?(?:米|m(?![a-z]))|[米m][0-9]{1,2}(?![0-9]))"
    r"|[12][0-9]{2} ?(?:cm|厘米|公分)"
)
_BARE_NUMBER_PATTERN = r"[12](?:[0-9]{2}|\.[0-9]{1,2})(?![0-9]|\.[0-9])"
_LINKING_WORDS_PATTERN = r"(?:[是为大概约有才:： ]|is|about){0,6}"
_WEIGHT_OR_FIT_PATTERN = r"[ ，,]*(?:(?:体重)?[0-9.]+ ?(?:斤|公斤|kg)|[能该]?穿)"

# A value after a height keyword, excluding size charts and statements about people in general.
_EXPLICIT_HEIGHT_PATTERN = rf"(?<!适合)(?:身高|个子|my height){_LINKING_WORDS_PATTERN}((?>{_LENGTH_PATTERN}|{_BARE_NUMBER_PATTERN}))(?!的人|建议)"

# A length right after a first-person reference, or at the start of a clause about weight or fit.
_IMPLICIT_HEIGHT_PATTERN = (
    rf"(?:(?:{_FIRST_PERSON_PATTERN}){_LINKING_WORDS_PATTERN}|(?<![\p{{L}}\p{{N}}. ]) *(?=(?:{_LENGTH_PATTERN}){_WEIGHT_OR_FIT_PATTERN}))"
    rf"((?>{_LENGTH_PATTERN}))(?! ?的?[床长宽深厚]|的(?!身高|个))"
)


def extract_stated_heights(notes: DataFrame) -> DataFrame:
    """Return one row per note that contains a plausible self-reported height.

    Searches the full text for lengths that the context identifies as the author's height. Explicit
    matches take precedence over implicit ones. Ties go to the last match, treated as a correction.
    """
    cleaned_text = regexp_replace(
        _normalize_numerals("value"), _THIRD_PARTY_CLAUSE_PATTERN, "。"
    )
    matches = concat(
        *(
            regexp_extract_all("own", lit(pattern))
            for pattern in (_IMPLICIT_HEIGHT_PATTERN, _EXPLICIT_HEIGHT_PATTERN)
        )
    )
    min_cm, max_cm = HEIGHT_RANGE_CM
    # In every format, the digits give the height in centimetres once right-padded with zeros.
    heights_sql = (
        "transform(phrases, p -> int(rpad(regexp_replace(p, '[^0-9]', ''), 3, '0')))"
    )
    is_plausible = (
        f"cm -> cm BETWEEN {min_cm} AND {max_cm} AND cm NOT IN {PLACEHOLDER_HEIGHTS}"
    )
    return (
        notes.filter("uid IS NOT NULL")
        .select("*", with_pushdown_barrier(own=cleaned_text))
        .withColumn("phrases", matches)
        .selectExpr(
            "seq",
            "uid",
            "unix_millis(ts) AS ts_ms",
            f"explode(slice(filter({heights_sql}, {is_plausible}), -1, 1)) AS height_cm",
            "channel",
        )
        .distinct()
    )


def select_user_notes(
    measurements: DataFrame, chats: DataFrame | None = None
) -> DataFrame:
    """Union the help-desk notes in ``measurements`` with any customer messages in ``chats``."""
    columns = ("seq", "uid", "ts", "value")
    notes = measurements.filter("kind = 'service_note'").selectExpr(
        *columns, "'note' AS channel"
    )
    if chats is None:
        return notes
    customer_messages = chats.filter("lower(trim(sender)) = 'customer'")
    return notes.union(customer_messages.selectExpr(*columns, "'chat' AS channel"))


def _normalize_numerals(column_name: str) -> Column:
    text = translate(lower(column_name), *_CHAR_TRANSLATION)
    for pattern, replacement in _NUMERAL_REPLACEMENTS:
        text = regexp_replace(text, pattern, replacement)
    return text


def to_measurements(stated_heights: DataFrame) -> DataFrame:
    """Convert stated heights to the measurement schema for use as a height tag source."""
    return stated_heights.selectExpr(
        "seq",
        "uid",
        "'height' AS kind",
        "string(height_cm) AS value",
        "'cm' AS unit",
        "'service' AS source",
        "timestamp_millis(ts_ms) AS ts",
    )
