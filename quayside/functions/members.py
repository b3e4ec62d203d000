"""JSON parsing and serialization for records stored as parallel arrays of names and values.

Unlike maps, arrays preserve member order and can be compared, grouped and sorted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    isnull,
    lit,
    make_valid_utf8,
    map_contains_key,
    map_from_arrays,
    map_keys,
    map_values,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    transform,
    when,
)

from quayside.functions.unusual_json import is_unusual, parse_json_fallback

# Nearly all records are compact objects of strings without escapes. Regex extraction is twice as fast as parsing.
_SIMPLE_STRING = r'"[^"\\\x00-\x1f]*"'
_SIMPLE_OBJECT = rf"\A\{{{_SIMPLE_STRING}:{_SIMPLE_STRING}(?:,{_SIMPLE_STRING}:{_SIMPLE_STRING})*+\}}\z"
_SIMPLE_MEMBER = r'"([^"]*)":"([^"]*)"'

# Each match ends with the next number that is not inside a string.
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_UP_TO_NEXT_NUMBER = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)({_NUMBER})'

# Sentinel keys for ``_parse_general_object``. The random suffix avoids collisions with real member names.
_VALUES, _END, _SPELLING, _BROKEN = (
    f"{role}_c5e1b7a09d3f4862" for role in ("values", "end", "spelling", "broken")
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": _BROKEN,
}


def with_parsed_object(df: DataFrame, json_col: str) -> DataFrame:
    """Add a ``parsed`` column: ``struct(names, vals)`` if ``json_col`` is exactly one valid JSON object, else null.

    Member order is preserved. Strings are decoded and null stays null; numbers, booleans and nested
    values are serialized as compact JSON, with numbers in their original format.
    """
    strategy = (
        when(col(json_col).rlike(_SIMPLE_OBJECT), "plain")
        .when(~col(json_col).rlike(r"\A\s*\{"), "none")
        .when(is_unusual(json_col), "unusual")
        .otherwise("any")
    )
    df = df.withColumn("parsed_by", strategy)
    strategy = col("parsed_by")
    fallback = parse_json_fallback(
        when(strategy == "unusual", make_valid_utf8(json_col))
    )
    parsed = (
        when(strategy == "plain", _parse_simple_object(json_col))
        .when(strategy == "any", _parse_general_object(json_col))
        .otherwise(fallback)
    )
    return df.withColumn("parsed", parsed).drop("parsed_by")


def has_string_member(json_col: str, name: str) -> Column:
    """Check whether the member ``name``, which must exist, is a JSON string. Use after ``with_parsed_object``."""
    member = from_json(json_col, f"`{name}` variant", _STRICT_JSON_OPTIONS).getField(
        name
    )
    is_string = col(json_col).rlike(_SIMPLE_OBJECT) | (
        schema_of_variant(member) == "STRING"
    )
    return coalesce(array_contains("parsed.string_names", name), is_string)


def last_value_per_name(names_col: str, values_col: str) -> Column:
    """Return the values aligned with ``array_distinct(names_col)``, keeping the last value for duplicate names."""
    return expr(f"""
        CASE WHEN size(array_distinct({names_col})) = size({names_col}) THEN {values_col}
        ELSE transform(
            array_distinct({names_col}), name -> element_at({values_col}, -int(array_position(reverse({names_col}), name))))
        END
    """)


def get_member_value(names_col: str, values_col: str, name: str) -> Column:
    """Return the value of the member ``name``, or null if it is missing."""
    return get(values_col, (array_position(names_col, name) - 1).cast("int"))


def to_json_object(names: Column | str, values: Column | str) -> Column:
    """Serialize distinct names and their values as compact JSON, preserving order and nulls."""
    return to_json(map_from_arrays(names, values))


def _build_members_struct(names: Column, values: Column) -> Column:
    return struct(
        names.alias("names"),
        values.alias("vals"),
        lit(None).cast("array<string>").alias("string_names"),
    )


def _parse_simple_object(json_col: str) -> Column:
    pattern = lit(_SIMPLE_MEMBER)
    return _build_members_struct(
        regexp_extract_all(json_col, pattern, 1),
        regexp_extract_all(json_col, pattern, 2),
    )


def _parse_general_object(json_col: str) -> Column:
    """Parse a JSON object using ``from_json``, with two workarounds.

    ``from_json`` reformats numbers (1.50 becomes 1.5), so each number is wrapped as a string first.
    It also ignores trailing content after the first value, so the input is embedded in an array
    whose next element must be an end sentinel.
    """
    wrapped = regexp_replace(json_col, _UP_TO_NEXT_NUMBER, f'$1{{"{_SPELLING}":"$2"}}')
    envelope_json = concat(
        lit(f'{{"{_VALUES}":['), wrapped, lit(f',{{"{_END}":null}}]}}')
    )
    parsed = from_json(
        envelope_json,
        f"{_VALUES} array<map<string, string>>, {_BROKEN} string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_numbers(value: Column) -> Column:
        return regexp_replace(value, rf'\{{"{_SPELLING}":"([^"]+)"\}}', "$1")

    def extract_members(envelope: Column) -> Column:
        members = get(envelope[_VALUES], 0)
        next_element = get(envelope[_VALUES], 1)
        is_valid = isnull(envelope[_BROKEN]) & map_contains_key(next_element, _END)
        return when(
            is_valid,
            _build_members_struct(
                map_keys(members), transform(map_values(members), unwrap_numbers)
            ),
        )

    # Bind the result to a lambda variable so the JSON is parsed once, however often it is referenced.
    return transform(array(parsed), extract_members)[0]
