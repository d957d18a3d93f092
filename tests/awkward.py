"""Small random tables that concentrate dirty data and edge cases on a few keys and timestamps.

All names, phone numbers and malformed messages here are synthetic.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tagloom.periods import DAY_MS, HOUR_MS, MINUTE_MS, Lookback
from tests.support import Tables

START_MS = Lookback().start_ms
END_MS = Lookback().end_ms

CATEGORIES = [
    "个护化妆",
    "手机",
    "厨具",
    "母婴",
    "珠宝",
    "图书、音像、电子书刊",
    "other",
    "",
]
TERMS = ["口红", "口红 ", "耳机", "a,b", "Pan", "pan", "😊", "ｚ", "true", "{x", ""]
MALFORMED_MESSAGES = [
    None,
    "",
    "  ",
    "\t",
    "null",
    "7",
    "[]",
    '[{"ts":1}]',
    "{oops",
    '{"ts":1} x',
    "{}{}",
]
WRONG_TYPE_VALUES = [None, True, [1], {"id": 1}, "", "seven", 1.5, " 7", "+7"]
AMOUNTS = ["999.99", "1000", 1000.005, "3999.995", 4000, 12345678.9, " 5 ", "1e3", None]
RARE_OS_VALUES = ["iOS 17.4", "ios", " x"]
TIME_OFFSETS_MS = [
    0,
    0,
    1,
    -1,
    2999,
    3000,
    20000,
    2 * MINUTE_MS,
    2 * MINUTE_MS + 1,
    -2 * MINUTE_MS,
]
TIME_OFFSETS_MS += [
    30 * MINUTE_MS,
    30 * MINUTE_MS + 1,
    HOUR_MS - 1,
    HOUR_MS,
    2 * HOUR_MS,
]


class _DirtyDataGenerator(Random):
    def moment(self) -> int:
        return (
            START_MS
            + self.choice([-9, 0, 1, 29, 30]) * DAY_MS
            + self.choice(TIME_OFFSETS_MS)
        )

    def timestamp(self) -> datetime | None:
        earliest_ms = START_MS - 14 * DAY_MS
        epoch_ms = (
            self.moment()
            if self.random() < 0.5
            else self.randrange(earliest_ms, END_MS)
        )
        event_time = datetime(1970, 1, 1) + timedelta(
            microseconds=1000 * epoch_ms + self.choice([0, 7])
        )
        return self.mostly(event_time, [None])

    def user(self) -> int:
        return 1 if self.random() < 0.35 else self.randrange(-1, 40)

    def mostly(self, default, alternatives):
        return self.choice(alternatives) if self.random() < 0.08 else default

    def spoil(self, fields: dict) -> dict:
        """Randomly drop fields, convert integers to strings and inject values of the wrong type."""
        corrupted = {}
        for name, value in fields.items():
            if self.random() < 0.98:
                maybe_quoted = (
                    str(value)
                    if isinstance(value, int) and self.random() < 0.2
                    else value
                )
                corrupted[name] = (
                    self.choice(WRONG_TYPE_VALUES)
                    if self.random() < 0.03
                    else maybe_quoted
                )
        return corrupted

    def text(self, message: dict) -> str | None:
        entries = list(self.spoil(message).items())
        self.shuffle(entries)
        json_options = {
            "ensure_ascii": self.random() < 0.5,
            "indent": self.mostly(None, [1]),
        }
        payload = json.dumps(dict(entries), **json_options)
        escaped = payload.replace("_", "\\u005f")
        return self.mostly(
            payload,
            [escaped, payload[: len(payload) // 2], payload[:-1], *MALFORMED_MESSAGES],
        )

    def topic(self, messages: list[dict]) -> list[tuple]:
        """Return shuffled topic rows with duplicate messages and gaps in the sequence numbers."""
        with_duplicates = messages + self.choices(messages, k=len(messages) // 8)
        self.shuffle(with_duplicates)
        rows = [
            (7 * i + 3, self.moment(), self.text(message))
            for i, message in enumerate(with_duplicates)
        ]
        self.shuffle(rows)
        return rows

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.choices(rows, k=len(rows) // 10)


def _make_row_image(gen: _DirtyDataGenerator, table: str | None) -> dict:
    amount = gen.choice(AMOUNTS)
    order_id = 1 if gen.random() < 0.2 else gen.randrange(60)
    gender = gen.choice(["M", "F", "F", "f", "", None])
    if table == "user_info":
        birthday = gen.choice(
            [0, -5, 1, 1956355200000, None, gen.randrange(20) * 801 * DAY_MS]
        )
        birthday = gen.choice([birthday, gen.randrange(16) * 801 * DAY_MS])
        text_fields = {
            "login_name": "true",
            "name": "[某人]",
            "phone_num": 100200,
            "email": "",
        }
        return {"id": gen.user(), "birthday": birthday, "gender": gender, **text_fields}
    if table == "order_info":
        amounts = {"original_total_amount": "1.005", "total_amount": amount}
        create_time = gen.moment() + gen.randrange(24) * HOUR_MS
        ids = {"id": order_id, "user_id": gen.user()}
        return {**ids, "create_time": create_time, "province_id": 3, **amounts}
    if table == "order_detail":
        return {
            "id": 1 if gen.random() < 0.3 else gen.randrange(200),
            "order_id": order_id,
            "sku_id": gen.randrange(32),
            "sku_num": 2,
            "order_price": "-0.005",
            "split_total_amount": amount,
            "split_coupon_amount": None,
        }
    return {
        "uid": gen.user(),
        "gender": gender,
        "height": gen.choice(["170.25", 1.75, 70, " 99 ", "NaN", "170cm", "-0.04"]),
        "unit_height": gen.choice(["cm", "M", "in", " m", None]),
        "weight": gen.choice(["150", "65050", "30", "200.05", ""]),
        "unit_weight": gen.choice(["kg", "LB", "g", "斤", "", None]),
    }


def _make_change_event(gen: _DirtyDataGenerator) -> dict:
    tables = [
        "user_info",
        "user_info_sup_msg",
        *["order_info"] * 2,
        *["order_detail"] * 2,
    ]
    table = gen.mostly(
        gen.choice(tables), ["parcel_info", "USER_INFO", "包裹/x", "", None]
    )
    source = gen.spoil({"db": gen.mostly("shop", ["other"]), "table": table})
    envelope = {"source": source, "ts_ms": gen.moment()}
    if gen.random() < 0.04:
        return {**envelope, "ddl": gen.choice(['ALTER "a"\n', "建表", ""])}
    row_image = gen.spoil(_make_row_image(gen, table))
    if gen.random() < 0.1:
        return {
            **envelope,
            "op": "d",
            "before": row_image,
            "after": gen.mostly(None, [row_image]),
        }
    return {**envelope, "op": gen.choice("rcu"), "before": None, "after": row_image}


def _make_page_view(gen: _DirtyDataGenerator) -> dict:
    user_id = gen.user()
    common = {
        "uid": gen.choice(
            [
                user_id,
                user_id,
                user_id,
                None,
                gen.mostly(None, ["", "-1", "007", "guest"]),
            ]
        ),
        "mid": gen.mostly(
            f"m{user_id // 2 + gen.mostly(0, [1])}", ["", "kiosk", "kiosk"]
        ),
        "sid": gen.randrange(3),
        "os": gen.choice(
            ["Android 13", "Android", gen.mostly("Android 9", RARE_OS_VALUES)]
        ),
        "ch": gen.choice(["web", "", None]),
        "md": gen.mostly("Model 1", ["模型", "😊", "ｚ"]),
        "ba": "Maker",
        "ar": gen.mostly(1, [2]),
    }
    page = {
        "item": gen.choice(TERMS),
        "item_type": gen.choice(["keyword", "keyword", "sku_id"]),
    }
    event_time = gen.mostly(gen.moment(), [START_MS // 1000, -1])
    return {
        "common": gen.mostly(gen.spoil(common), [{}]),
        "page": gen.spoil(page),
        "ts": event_time,
    }


def _make_price_line(gen: _DirtyDataGenerator) -> tuple[str, str | None]:
    product = gen.choice(["P1", "P1", "P1", "p1", " P1", "", f"P{gen.randrange(30)}"])
    number = gen.choice(
        ["0.5", "0.005", "0.999999", "0", "-1.25", " 2 ", "10.01", "98765432.101"]
    )
    number = gen.mostly(number, ["", "half", "1e2", ".5", "0.1234567"])
    if gen.random() < 0.3:
        return "rule", gen.mostly(
            f"{product}:{number}", [None, product, f"{product}:{number}:x"]
        )
    malformed_lines = [None, "", f"{product},a,b,{number}", f"{product},,{number},x"]
    return gen.mostly("order", ["refund"]), gen.mostly(
        f"{product},灯 1,{number}", malformed_lines
    )


def _make_actions(gen: _DirtyDataGenerator) -> list[tuple]:
    action_types = ["view", "view", "cart", "favorite", "purchase", "review", "share"]
    rows = []
    for _ in range(900):
        user_id = gen.user()
        category = gen.choice(
            [CATEGORIES[user_id % 3], gen.choice([*CATEGORIES, "unlisted", None])]
        )
        action_type = gen.mostly(gen.choice(action_types), ["VIEW", None])
        rows.append(
            (gen.mostly(user_id, [None]), action_type, 1, category, gen.timestamp())
        )
    base_time = datetime(2025, 5, 1, 12)
    bursts = [(2, 0, 21), (3, 0, 20), (4, 0, 4), (4, 2, 20), (5, 0, 4), (5, 3, 21)]
    for user_id, minute, count in bursts:
        rows += [
            (user_id, "cart", 1, "手机", base_time + timedelta(minutes=minute))
        ] * count
    rows.append((3, "VIEW", 1, "手机", base_time))
    return gen.with_copies([(action_id, *row) for action_id, row in enumerate(rows)])


def _make_measurement(gen: _DirtyDataGenerator) -> tuple:
    heights = [("170", None), ("160", "CM "), ("1.65", "m"), ("180", ""), ("50", "in")]
    heights += [
        ("170", "cm"),
        ("111", "cm"),
        ("170.5", "cm"),
        ("250", "cm"),
        ("99", "cm"),
    ]
    heights += [("6", "ft"), ("NaN", "x")]
    weights = [("60.5", None), ("60", "斤"), ("150", "LB"), ("200001", "g")]
    weights += [("约60", "kg"), ("9", "st")]
    measurement_type, (value, unit) = gen.choice(
        [
            ("height", gen.choice(heights)),
            ("height", gen.choice(heights)),
            ("weight", gen.choice(weights)),
            (
                "clothing_size",
                (gen.choice(["M", " xl ", "均码", "", None, "41"]), None),
            ),
            (
                "shoe_size",
                (gen.choice(["34", "36.999", "37", "47", "41码", "M"]), "EU"),
            ),
            ("child_age", (gen.choice(["0", "-0.5", "12.99", "13", "3岁"]), None)),
        ]
    )
    source = gen.choice(["device", "profile", "order", "form", "unknown", None])
    user_id = gen.mostly(gen.user(), [None])
    return (
        user_id,
        gen.mostly(measurement_type, ["Height", None]),
        value,
        unit,
        source,
        gen.timestamp(),
    )


def _make_dimension_tables(gen: _DirtyDataGenerator) -> Tables:
    affinities = [
        "female",
        "male",
        "family",
        "family",
        "female",
        None,
        "neutral",
        "male",
    ]
    category1_rows = [
        (category_id, name, affinity, gen.mostly(Decimal("0.625"), [None]))
        for category_id, (name, affinity) in enumerate(
            zip(CATEGORIES, affinities, strict=True)
        )
    ]
    category1_rows += [(8, "手机", "female", Decimal(1)), (9, None, "male", Decimal(1))]
    brands = ["TCL", "tcl", "苹果", "欧莱雅", "香奈儿", "Other", "", None]
    intents = ["时尚与潮流", "科技与数码", "性价比", "家庭与育儿", "unlisted", "", None]
    return {
        "base_category1": category1_rows,
        "base_category2": [
            (i, gen.mostly("b2", [None]), gen.mostly(i % 10, [None, 99]))
            for i in range(20)
        ],
        "base_category3": [
            (i, gen.choice([*TERMS, None]), gen.randrange(22)) for i in range(24)
        ],
        "base_trademark": list(enumerate(brands)),
        "spu_info": [
            (i, gen.mostly(i, [None]), gen.mostly(i % 9, [None])) for i in range(27)
        ],
        "sku_info": [(i, gen.mostly(i, [None])) for i in range(30)],
        "category_compare_dic": [
            (i, gen.choice([*CATEGORIES, None]), gen.choice(intents)) for i in range(16)
        ],
    }


def make_edge_case_tables(seed: int) -> Tables:
    """Generate all input tables from the given seed."""
    gen = _DirtyDataGenerator(seed)
    page_log_rows = gen.topic([_make_page_view(gen) for _ in range(700)])
    return {
        "cdc_feed": gen.topic([_make_change_event(gen) for _ in range(1600)]),
        "page_log": [
            (seq, ts, gen.choice(["", None, " k "]), payload)
            for seq, ts, payload in page_log_rows
        ],
        "price_feed": [(5 * i, i, *_make_price_line(gen)) for i in range(400)],
        "user_actions": _make_actions(gen),
        "body_measurements": gen.with_copies(
            [(i, *_make_measurement(gen)) for i in range(700)]
        ),
        **_make_dimension_tables(gen),
    }
