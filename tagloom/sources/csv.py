"""CSV exports that round-trip losslessly.

Embedded quotes are escaped by doubling. Null is written as an empty field, and an empty string as
a pair of quotes.
"""

import uuid

from pyspark.sql import DataFrame

from tagloom.sources.outputs import Outputs

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(outputs: Outputs, name: str, df: DataFrame) -> DataFrame:
    """Overwrite an export as UTF-8 CSV files with a header, and return the data read back."""
    path = outputs.path("exports", name)
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    # Spark reads quoted empty strings as null unless nullValue is a sentinel absent from the data.
    read_options = {**_CSV_OPTIONS, "multiLine": "true", "nullValue": uuid.uuid4().hex}
    return outputs.spark.read.schema(df.schema).options(**read_options).csv(path)
