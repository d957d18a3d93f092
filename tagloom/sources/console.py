"""Console sink that prints labelled rows for monitoring a running job."""

from pyspark.sql import DataFrame

from tagloom.functions.encoding import encode_json


def print_rows(df: DataFrame, label: str, limit: int) -> None:
    """Print up to ``limit`` rows as JSON prefixed with ``label``, then the number of omitted rows."""
    preview_rows = encode_json(df).take(limit + 1) if limit else []
    for row in preview_rows[:limit]:
        print(f"{label}> {row.value}")
    if len(preview_rows) > limit:
        print(f"{label}> ... and {df.count() - limit} more")
