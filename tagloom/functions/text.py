"""Strict parsing of numeric strings.

Spark's casts accept ``NaN``, exponents and a leading plus sign, none of which is valid in an id or
amount here, so strings are validated against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ANONYMOUS_UID = "-1"

LONG_PATTERN = r"\A-?[0-9]+\z"
NUMBER_PATTERN = r"\A *-?[0-9]{1,14}(\.[0-9]{1,6})? *\z"


def to_long_sql(expr: str) -> str:
    """Build SQL that parses the SQL expression ``expr`` as a long."""
    return (
        f"CASE WHEN {expr} RLIKE r'{LONG_PATTERN}' THEN try_cast({expr} AS BIGINT) END"
    )


def to_number_sql(expr: str) -> str:
    """Build SQL that parses the SQL expression ``expr`` as a ``decimal(20, 6)``."""
    return f"try_cast(regexp_extract({expr}, r'{NUMBER_PATTERN}', 0) AS DECIMAL(20, 6))"


def to_long(col_name: str) -> Column:
    """Parse digits with an optional minus sign as a long, returning null for anything else."""
    return F.expr(to_long_sql(col_name))


def to_number(col_name: str) -> Column:
    """Parse a decimal of up to 14 integer and 6 fractional digits, ignoring surrounding spaces."""
    return F.expr(to_number_sql(col_name))


def parse_user_id(col_name: str) -> Column:
    """Parse a user id as a long, returning null for anonymous visitors and invalid values."""
    return F.expr(f"nullif({to_long_sql(col_name)}, {ANONYMOUS_UID})")


def all_non_empty(*col_names: str) -> Column:
    """Return whether all the given string columns are non-null and non-empty."""
    return F.expr(
        " AND ".join(f"({name} IS NOT NULL AND {name} != '')" for name in col_names)
    )
