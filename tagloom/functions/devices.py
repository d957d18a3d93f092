"""Extract device and search attributes from page log messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    bool_or,
    concat_ws,
    sort_array,
    substring_index,
    when,
)

from tagloom.functions.columns import ColumnOrName, as_column

PREFERRED_OS = "iOS"
SEARCH_ITEM_TYPE = "keyword"


def os_family(os: ColumnOrName) -> Column:
    """Strip the version from an OS name, e.g. ``iOS 17.4`` becomes ``iOS``."""
    return substring_index(os, " ", 1)


def primary_os(os_names: ColumnOrName) -> Column:
    """Select the primary OS from an array: iOS if present, otherwise the lexicographic minimum."""
    has_preferred_os = array_contains(os_names, PREFERRED_OS)
    return when(has_preferred_os, PREFERRED_OS).otherwise(array_min(os_names))


def primary_os_agg(os: ColumnOrName) -> Column:
    """Compute :func:`primary_os` as an aggregate, without collecting the values into a set."""
    has_preferred_os = bool_or(as_column(os) == PREFERRED_OS)
    return when(has_preferred_os, PREFERRED_OS).otherwise(F.min(os))


def search_keyword(item: ColumnOrName, item_type: ColumnOrName) -> Column:
    """Return the page item if it is a search keyword, otherwise null."""
    return when(as_column(item_type) == SEARCH_ITEM_TYPE, as_column(item))


def to_sorted_csv(values: ColumnOrName) -> Column:
    """Sort an array and join it with commas. An empty array returns an empty string."""
    return concat_ws(",", sort_array(values))
