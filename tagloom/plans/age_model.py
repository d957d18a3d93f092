"""Coefficients and weights of the model that scores user behaviour against the six age bands.

A dimension maps one feature, such as a brand, to six coefficients in the order of ``AGE_BANDS``.
A score is a coefficient times its dimension's weight.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

from tagloom.functions.columns import ColumnOrName, as_column, typed_literal, map_lookup
from tagloom.functions.demographics import AGE_BANDS

Weights = Mapping[str, float]

PRODUCTION_WEIGHTS: Weights = {
    "device": 0.10,
    "search": 0.15,
    "time": 0.10,
    "price": 0.15,
    "brand": 0.20,
    "category": 0.30,
}

# Weights from the original tag system design, which includes a seventh, social dimension.
DESIGN_WEIGHTS: Weights = {
    **PRODUCTION_WEIGHTS,
    "device": 0.05,
    "search": 0.10,
    "social": 0.10,
}


def band_column_names(prefix: str) -> list[str]:
    """Return the six column names for a prefix, from ``prefix_18_24`` to ``prefix_50``."""
    return [f"{prefix}_{band.rstrip('+').replace('-', '_')}" for band in AGE_BANDS]


def expand_bands_sql(vector_col: str, prefix: str) -> list[str]:
    """Return SQL expressions that expand a six-element array column into one column per band."""
    return [
        f"{vector_col}[{i}] AS {name}"
        for i, name in enumerate(band_column_names(prefix))
    ]


def apply_weight(coefficient: float, weight: float) -> float:
    """Multiply a coefficient by a weight in decimal arithmetic, rounding half up to three places."""
    product = Decimal(str(coefficient)) * Decimal(str(weight))
    return float(product.quantize(Decimal("0.001"), ROUND_HALF_UP))


@dataclass(frozen=True)
class Dimension:
    """One dimension of the model. Its score column names start with ``prefix``.

    Feature values missing from ``coefficients`` use ``default``. Null or empty values score null.
    """

    name: str
    prefix: str
    coefficients: Mapping[str, Sequence[float]]
    default: Sequence[float] | None = None

    def weighted_table(self, weight: float) -> dict[str, list[float]]:
        """Map each feature value in ``coefficients`` to its six weighted scores."""
        return {
            value: [
                apply_weight(coefficient, weight) for coefficient in band_coefficients
            ]
            for value, band_coefficients in self.coefficients.items()
        }

    def scores(self, feature: ColumnOrName, weight: float = 1.0) -> Column:
        """Look up a feature value's six scores as an array, or null if it has none."""
        feature = as_column(feature)
        matched_scores = map_lookup(
            feature, self.weighted_table(weight), "array<double>"
        )
        if self.default is None:
            return matched_scores
        default_scores = [
            apply_weight(coefficient, weight) for coefficient in self.default
        ]
        return coalesce(
            matched_scores,
            when(feature != "", typed_literal(default_scores, "array<double>")),
        )


# Keyed by primary operating system.
DEVICE = Dimension(
    "device",
    "device",
    {
        "iOS": (0.7, 0.6, 0.5, 0.4, 0.3, 0.2),
        "Android": (0.8, 0.7, 0.6, 0.5, 0.4, 0.3),
    },
)

# Keyed by search intent: fashion, value for money, health, family, technology and learning.
SEARCH = Dimension(
    "search",
    "search",
    {
        "时尚与潮流": (0.9, 0.7, 0.5, 0.3, 0.2, 0.1),
        "性价比": (0.2, 0.4, 0.6, 0.7, 0.8, 0.8),
        "健康与养生": (0.1, 0.2, 0.4, 0.6, 0.8, 0.7),
        "家庭与育儿": (0.1, 0.2, 0.4, 0.6, 0.8, 0.7),
        "科技与数码": (0.8, 0.6, 0.4, 0.3, 0.2, 0.1),
        "学习与发展": (0.4, 0.5, 0.6, 0.7, 0.8, 0.7),
    },
)

# Keyed by the time-of-day slot in which the order was created.
TIME = Dimension(
    "time",
    "pay_time",
    {
        "凌晨": (0.2, 0.1, 0.1, 0.1, 0.1, 0.1),
        "早晨": (0.1, 0.1, 0.1, 0.1, 0.2, 0.3),
        "上午": (0.2, 0.2, 0.2, 0.2, 0.3, 0.4),
        "中午": (0.4, 0.4, 0.4, 0.4, 0.4, 0.3),
        "下午": (0.4, 0.5, 0.5, 0.5, 0.5, 0.4),
        "晚上": (0.8, 0.7, 0.6, 0.5, 0.4, 0.3),
        "夜间": (0.9, 0.7, 0.5, 0.3, 0.2, 0.1),
    },
)

# Keyed by the price band of the order total.
PRICE = Dimension(
    "price",
    "amount",
    {
        "low": (0.8, 0.6, 0.4, 0.3, 0.2, 0.1),
        "mid": (0.2, 0.4, 0.6, 0.7, 0.8, 0.7),
        "high": (0.1, 0.2, 0.3, 0.4, 0.5, 0.6),
    },
)

# Keyed by brand name.
BRAND = Dimension(
    "brand",
    "tname",
    {
        "TCL": (0.2, 0.3, 0.4, 0.5, 0.6, 0.7),
        **dict.fromkeys(("苹果", "联想", "小米"), (0.9, 0.8, 0.7, 0.7, 0.7, 0.5)),
        "欧莱雅": (0.5, 0.6, 0.8, 0.8, 0.9, 0.2),
        "香奈儿": (0.3, 0.4, 0.6, 0.8, 0.9, 0.2),
    },
    default=(0.1, 0.2, 0.3, 0.4, 0.5, 0.6),
)

# Top-level categories associated with younger buyers and with established households.
_YOUNG_CATEGORIES = ("数码", "手机", "电脑办公", "个护化妆", "服饰内衣")
_MATURE_CATEGORIES = (
    "家居家装",
    "图书、音像、电子书刊",
    "厨具",
    "鞋靴",
    "母婴",
    "汽车用品",
    "珠宝",
    "家用电器",
)
CATEGORY = Dimension(
    "category",
    "b1name",
    {
        **dict.fromkeys(_YOUNG_CATEGORIES, (0.9, 0.8, 0.6, 0.4, 0.2, 0.1)),
        **dict.fromkeys(_MATURE_CATEGORIES, (0.2, 0.4, 0.6, 0.8, 0.9, 0.7)),
    },
    default=(0.1, 0.2, 0.4, 0.5, 0.8, 0.9),
)

# Keyed by social action. These are initial estimates, not measured values: they assume that
# sharing declines with age and that writing reviews peaks among users in their thirties.
SOCIAL = Dimension(
    "social",
    "social",
    {
        "review": (0.4, 0.6, 0.7, 0.7, 0.6, 0.4),
        "share": (0.9, 0.7, 0.5, 0.3, 0.2, 0.1),
    },
)

DIMENSIONS = (DEVICE, SEARCH, TIME, PRICE, BRAND, CATEGORY)
