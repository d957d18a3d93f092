"""Extract typed columns from raw JSON messages, parsing each message once.

Callers declare the fields they need by path and type::

    parse_messages(feed, user_id=long("after.id"), table_name=text("source.table"))

Missing, null or mistyped fields are returned as null. Supports batch and streaming DataFrames.
"""

import secrets
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tagloom.functions.text import to_long_sql, to_number_sql

# The key is random so that a crafted message cannot break out of the JSON wrapper.
_SENTINEL_KEY = f"seal_{secrets.token_hex(8)}"
_WRAPPED_JSON_SQL = (
    f"""concat('{{"{_SENTINEL_KEY}":[', value, ',{{"{_SENTINEL_KEY}":true}}]}}')"""
)

_PARSER_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'suspect')"""

_IS_WELL_FORMED_SQL = f"""size(parsed.{_SENTINEL_KEY}) = 2 AND get(parsed.{_SENTINEL_KEY}, 1).{_SENTINEL_KEY}
    AND (parsed.suspect IS NULL OR try_parse_json(parsed.suspect) IS NOT NULL)"""

# Spark coerces any JSON value into a string field. Text matching this pattern may have been an
# object, array or boolean, so its original JSON type has to be checked.
_AMBIGUOUS_TEXT_PATTERN = r"\A([{\[]|true\z|false\z)"
_TEXT_TYPES_PATTERN = r"\A(STRING|BIGINT|DECIMAL|DOUBLE)"

# Spark also round-trips numbers with a fraction or exponent through a double. These patterns match
# the resulting strings and the number literals that may not survive the round trip unchanged.
_DOUBLE_STRING_PATTERN = r'\A(-?[0-9]+\.[0-9]+(E-?[0-9]+)?|"-?Infinity")\z'
_LOSSY_NUMBER_PATTERN = r"-?([0-9.]*+[eE]|[0-9]++\.[0-9]+0(?![0-9])|0\.000|[0-9.]{9})"

# Group 1 captures everything up to the next number outside a string; group 2 captures the number.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([0-9-][0-9.eE+-]*+)'

_HAS_ESCAPES_SQL = r"contains(value, r'\u00')"


@dataclass(frozen=True)
class Field:
    """A message field: its JSON path, the type it is parsed as and the SQL that converts it."""

    path: str
    parsed_as: str | None
    sql: str


def _parsed_field_sql(path: str) -> str:
    return ".".join(["_message", *(f"`{segment}`" for segment in path.split("."))])


def variant_text_sql(variant_sql: str) -> str:
    """Return SQL that casts a string or numeric variant to a string, and other types to null."""
    return (
        f"CASE WHEN schema_of_variant({variant_sql}) RLIKE r'{_TEXT_TYPES_PATTERN}'"
        f" THEN CAST({variant_sql} AS STRING) END"
    )


def text(path: str) -> Field:
    """Extract a string, or a number as a string with its original formatting."""
    field_sql = _parsed_field_sql(path)
    key = path.rpartition(".")[2]
    type_checked_sql = variant_text_sql(
        f"try_variant_get(try_parse_json(value), '$.{path}')"
    )
    may_be_lossy_sql = rf"""value RLIKE r'"{key}"\s*+:\s*+{_LOSSY_NUMBER_PATTERN}' OR {_HAS_ESCAPES_SQL}"""
    quoted_numbers_sql = (
        f"""regexp_replace(value, r'{_NEXT_NUMBER_PATTERN}', '$1"$2"')"""
    )
    sql = f"""CASE WHEN {field_sql} RLIKE r'{_AMBIGUOUS_TEXT_PATTERN}|{_DOUBLE_STRING_PATTERN}' THEN CASE
            WHEN {field_sql} RLIKE r'{_AMBIGUOUS_TEXT_PATTERN}' THEN {type_checked_sql}
            WHEN {may_be_lossy_sql} THEN get_json_object({quoted_numbers_sql}, '$.{path}')
            ELSE {field_sql} END
        ELSE {field_sql} END"""
    return Field(path, "string", sql)


def long(path: str) -> Field:
    """Extract a quoted or unquoted integer."""
    return Field(path, "string", to_long_sql(_parsed_field_sql(path)))


def money_field(path: str) -> Field:
    """Extract a quoted or unquoted number, rounded half up to ``decimal(16, 2)``."""
    return Field(
        path, "string", f"try_cast({to_number_sql(text(path).sql)} AS DECIMAL(16, 2))"
    )


def raw_json_field(path: str) -> Field:
    """Extract any JSON value as text. The result is null only if it is missing or JSON null."""
    return Field(path, "string", _parsed_field_sql(path))


def map_field(path: str, value_type: str = "string") -> Field:
    """Extract an object with dynamic keys as a map."""
    return Field(path, f"map<string, {value_type}>", _parsed_field_sql(path))


def variant(path: str) -> Field:
    """Extract any JSON value as a variant, preserving decimal precision."""
    return Field(path, "variant", _parsed_field_sql(path))


def fingerprint(path: str, ignoring: Iterable[str]) -> Field:
    """Hash an object's non-null entries as text to 64 bits, ignoring key order and escaping."""
    ignored_keys_sql = ", ".join(f"'{key}'" for key in ignoring)
    filtered_sql = f"map_filter({_parsed_field_sql(path)}, (k, v) -> v IS NOT NULL AND k NOT IN ({ignored_keys_sql}))"
    # Casting a variant to a string sorts object keys and leaves plain strings unchanged.
    variant_map_sql = (
        f"try_variant_get(try_parse_json(value), '$.{path}', 'map<string, variant>')"
    )
    is_nested_sql = "startswith(v, '{') OR startswith(v, '[')"
    normalized_sql = f"transform_values({filtered_sql}, (k, v) -> IF({is_nested_sql}, string({variant_map_sql}[k]), v))"
    return Field(
        path,
        "map<string, string>",
        f"xxhash64(sort_array(map_entries({normalized_sql})))",
    )


def is_object_field(path: str) -> Field:
    """Return a boolean field that is true if the value at ``path`` is a JSON object."""
    return Field(path, None, f"{_parsed_field_sql(path)} IS NOT NULL")


def _build_struct_type(typed_paths: Iterable[tuple[list[str], str | None]]) -> str:
    """Build the minimal struct DDL for the given paths. A map covers all paths nested under it."""
    declared_types: dict[str, str] = {}
    children: dict[str, list] = {}
    for (name, *subpath), parsed_as in typed_paths:
        children.setdefault(name, [])
        if subpath:
            children[name].append((subpath, parsed_as))
        elif parsed_as:
            declared_types[name] = parsed_as
    field_ddls = (
        f"`{name}`: {declared_types.get(name) or _build_struct_type(child_paths)}"
        for name, child_paths in children.items()
    )
    return f"struct<{', '.join(field_ddls)}>"


def parse_messages(messages_df: DataFrame, **fields: Field) -> DataFrame:
    """Parse the JSON in the ``value`` column, adding a ``readable`` flag and the named fields.

    A message is readable if it is exactly one well-formed JSON object. ``from_json`` alone cannot
    validate this. It ignores trailing text, so the message is parsed as the first element of an
    array whose second element is a sentinel that must remain intact. It also reports type
    mismatches the same way as syntax errors, so the few messages it flags as corrupt get a second,
    strict parse.

    Duplicate keys within an object are allowed. This function configures the session to accept
    them in variants too, so that ``readable`` does not depend on which fields are requested.
    """
    messages_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    typed_paths = [
        (field.path.split("."), field.parsed_as) for field in fields.values()
    ]
    schema = _build_struct_type([*typed_paths, ([_SENTINEL_KEY], "boolean")])
    parsed_sql = f"from_json({_WRAPPED_JSON_SQL}, '{_SENTINEL_KEY} array<{schema}>, suspect string', {_PARSER_OPTIONS})"
    message_sql = _let_sql(
        "parsed",
        parsed_sql,
        f"CASE WHEN {_IS_WELL_FORMED_SQL} THEN parsed.{_SENTINEL_KEY}[0] END",
    )
    columns_sql = "".join(
        f", {field.sql} AS `{name}`" for name, field in fields.items()
    )
    row_sql = _let_sql(
        "_message",
        message_sql,
        f"struct(_message IS NOT NULL AS readable{columns_sql})",
    )
    # The generator stops Spark from duplicating the parse in downstream filters, and from
    # generating code for all the fields in one method that is too large for the JVM to optimize.
    return messages_df.selectExpr("*", f"inline_outer(array({row_sql}))")


def _let_sql(name: str, value_sql: str, body_sql: str) -> str:
    """Return SQL that evaluates ``value_sql`` once and binds it to ``name`` in ``body_sql``.

    Emulates a let expression by aggregating over an empty array.
    """
    return f"aggregate(array(), {value_sql}, (start, unused) -> start, {name} -> {body_sql})"


def require_readable(parsed_df: DataFrame) -> DataFrame:
    """Fail the job on the first malformed message and report its ``seq`` (strict mode)."""
    # uuid() makes the predicate non-deterministic, so Spark cannot push later filters below it.
    condition = "readable AND uuid() != ''"
    return parsed_df.filter(
        f"assert_true({condition}, concat('unreadable message at seq ', seq)) IS NULL"
    )


def filter_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the records with no ``fault``, dropping the ``fault`` and raw ``value`` columns."""
    return validated_df.filter("fault IS NULL").drop("fault", "value")


def may_contain_sql(name: str) -> str:
    """Return a cheap SQL prefilter for raw messages that may contain the JSON string ``name``.

    It avoids parsing most messages in a mixed topic and has no false negatives. ``name`` must be
    plain ASCII. A message could encode it with Unicode escapes, so any message containing an
    escaped ASCII character also passes.
    """
    return f"""(contains(value, '{name}"') OR {_HAS_ESCAPES_SQL})"""
