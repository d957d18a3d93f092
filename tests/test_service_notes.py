"""Tests for extracting heights from customer service notes. The notes are synthetic."""

from datetime import datetime

import pytest

from tagloom.jobs.body import height_from_service_text, height_tag_daily
from tests.support import run_sql, collect_sorted_tuples, write_tables

EXPECTED_HEIGHT_BY_NOTE = {
    "我身高172，该选哪个码？": 172,
    "1.68米 120斤能穿吗": 168,
    "本人1米75，体重150": 175,
    "一米七五穿什么": 175,
    "1米8能穿吗": 180,
    "身高：１６５ＣＭ": 165,
    "I am 1.83m tall": 183,
    "身高大概 1.7": 170,
    "我身高160，写错了，是身高166": 166,
    "帮朋友问的，对方180cm。我身高158": 158,
    "老公180cm，我162cm": 162,
    "包装很结实。" * 5000 + "我身高171": 171,
    "我身高170，想买1.5米数据线": 170,
    "我身高一百七十五": 175,
    "你好我的身高是一百六十厘米": 160,
    "床垫一米五，我身高1.61，够睡吗？": 161,
    "身高168，我173cm是穿鞋量的": 168,
    "回购第二次了😊１８３公分 １４２斤选多大？": 183,
    "My wife is 160cm and I'm 178 cm": 178,
    "数据线1.5米够用吗": None,
    "这个柜子180cm能放下吗": None,
    "这个柜子 180cm 50kg": None,
    "My friend is 180cm": None,
    "给我一米六的那款。": None,
    "这款适合身高1.79的人吗？": None,
    "给孩子买，一米四四 28kg能穿吗？": None,
    "我１９１元买的": None,
    "帮朋友问的，对方180cm。": None,
    "我儿子身高120": None,
    "给妈妈买的，身高155": None,
    "裤长105cm合适吗": None,
    "1.8米的床能用吗": None,
    "体重150斤，订单号20250170": None,
    "我身高999": None,
    "我身高1750": None,
    "我身高111": None,
    "": None,
    None: None,
}


def note_rows(texts):
    timestamp = datetime(2025, 5, 1)
    return [
        (n, n, "service_note", text, None, "service", timestamp)
        for n, text in enumerate(texts)
    ]


def test_extracts_only_plausible_self_reported_heights(spark, tmp_path):
    source = write_tables(
        tmp_path, {"body_measurements": note_rows(EXPECTED_HEIGHT_BY_NOTE) * 2}
    )
    actual = collect_sorted_tuples(
        height_from_service_text(spark, source).select("seq", "height_cm")
    )
    assert actual == [
        (n, height)
        for n, height in enumerate(EXPECTED_HEIGHT_BY_NOTE.values())
        if height
    ]


def test_height_tag_uses_service_notes_only_when_enabled(spark, tmp_path):
    source = write_tables(tmp_path, {"body_measurements": note_rows(["我身高172"])})
    assert collect_sorted_tuples(height_tag_daily(spark, source)) == []
    tags = height_tag_daily(spark, source, with_service_notes=True)
    assert collect_sorted_tuples(tags) == [(0, 172, "priority", 1)]


def test_only_customer_chat_messages_are_parsed(spark, tmp_path):
    chats = [
        (n, 7, sender, "我身高172", None)
        for n, sender in enumerate(["agent", "Customer", None])
    ]
    source = write_tables(tmp_path, {"service_chats": chats})
    assert collect_sorted_tuples(height_from_service_text(spark, source)) == []
    extracted = height_from_service_text(spark, source, with_chats=True)
    assert collect_sorted_tuples(extracted) == [(1, 7, None, 172, "chat")]


@pytest.mark.parametrize("channel", ["note", "chat"])
def test_self_reported_heights_agree_with_measurements(spark, data_dir, channel):
    measurements = run_sql(
        data_dir / "sf0.1",
        """SELECT uid, median(try_cast(value AS INT)) AS cm FROM body_measurements
           WHERE kind = 'height' AND unit = 'cm' GROUP BY uid HAVING cm BETWEEN 140 AND 210""",
    )
    height_by_uid = {row["uid"]: row["cm"] for row in measurements}
    extracted = height_from_service_text(spark, data_dir / "sf0.1", with_chats=True)
    channel_rows = extracted.filter(extracted.channel == channel).collect()
    errors_cm = [
        abs(row.height_cm - height_by_uid[row.uid])
        for row in channel_rows
        if row.uid in height_by_uid
    ]
    assert (
        len(errors_cm) > 100
        and sum(error <= 3 for error in errors_cm) / len(errors_cm) > 0.8
    )
