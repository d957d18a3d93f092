"""Serialize rows to JSON messages and deserialize them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, from_json, inline, struct, to_json
from pyspark.sql.types import StructType


def encode_json(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON object in a ``value`` column, omitting null fields."""
    return df.select(to_json(struct("*"), {"ignoreNullFields": "true"}).alias("value"))


def decode_json(messages_df: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize messages written by :func:`encode_json`. Numbers may be quoted or unquoted."""
    string_schema = ", ".join(f"`{field.name}` string" for field in schema)
    return messages_df.select(
        inline(array(from_json("value", string_schema)))
    ).selectExpr(
        *(
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in schema
        )
    )
