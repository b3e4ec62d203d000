"""Cast typed values to a target schema, including nested fields, and report validation errors."""

from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    exists,
    get,
    lit,
    map_keys,
    map_values,
    split,
    struct,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from quayside.functions.conversions import NESTED_TYPES, try_convert, is_absent
from quayside.functions.schemas import without_constraints

# Listed in order of precedence.
VALIDATION_ERROR_CODES = (
    "duplicate_field",
    "unknown_field",
    "missing_required",
    "invalid_value",
)

Test = Callable[[Column], Column]


class _FieldCheck(NamedTuple):
    """A validation check for the field at ``path``: an error code and a failure predicate on the enclosing value."""

    code: str
    path: tuple[str, ...]
    fails: Test


def cast_to_type(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast ``value`` to ``target_type``. Field names are matched case-insensitively, and missing fields are null."""
    if without_constraints(source_type) == target_type:
        return value
    match source_type, target_type:
        case StructType(), StructType():
            resolved_fields = [
                (field, *_resolve_field(source_type, field.name))
                for field in target_type
            ]
            fields = [
                cast_to_type(getter(value), data_type, field.dataType).alias(field.name)
                for field, data_type, getter in resolved_fields
            ]
            return when(value.isNotNull(), struct(*fields))
        case ArrayType(), ArrayType():
            return transform(
                value,
                lambda item: cast_to_type(
                    item, source_type.elementType, target_type.elementType
                ),
            )
        case MapType(), MapType() if _key_types_match(source_type, target_type):
            return transform_values(
                value,
                lambda _, item: cast_to_type(
                    item, source_type.valueType, target_type.valueType
                ),
            )
    if isinstance(target_type, NESTED_TYPES):
        return lit(None).cast(without_constraints(target_type))
    return try_convert(value, source_type, target_type)


def get_validation_error(
    value: Column, source_type: StructType, target_type: StructType
) -> Column:
    """Return a struct's first error in ``VALIDATION_ERROR_CODES`` order, with sorted field paths, or null if valid."""
    conditions = defaultdict(lambda: defaultdict(lambda: lit(False)))
    for code, path, fails in _build_checks(source_type, target_type):
        conditions[code][".".join(path)] |= fails(value)
    reasons = [lit(None).cast("string")]
    for code in filter(conditions.__contains__, VALIDATION_ERROR_CODES):
        paths = concat_ws(
            "",
            *(
                when(conditions[code][path], f",{path}")
                for path in sorted(conditions[code])
            ),
        )
        reasons.append(concat(lit(f"{code}:"), get(split(paths, ",", 2), 1)))
    return coalesce(*reasons)


def _build_checks(
    source_type: DataType, target_type: DataType
) -> Iterator[_FieldCheck]:
    match source_type, target_type:
        case StructType(), StructType():
            for check in _build_struct_checks(source_type, target_type):
                yield check._replace(
                    fails=lambda value, fails=check.fails: value.isNotNull()
                    & fails(value)
                )
        case ArrayType(), ArrayType():
            yield from _build_element_checks(
                lambda items: items, source_type.elementType, target_type.elementType
            )
        case MapType(), MapType() if _key_types_match(source_type, target_type):
            yield from _build_element_checks(
                map_keys, source_type.keyType, target_type.keyType
            )
            yield from _build_element_checks(
                map_values, source_type.valueType, target_type.valueType
            )
        case _ if source_type not in (target_type, NullType()) and not isinstance(
            target_type, StringType
        ):
            yield _FieldCheck(
                "invalid_value",
                (),
                lambda value: _is_cast_failure(value, source_type, target_type),
            )


def _is_cast_failure(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    return (
        ~is_absent(value, source_type, target_type)
        & cast_to_type(value, source_type, target_type).isNull()
    )


def _build_struct_checks(
    source_type: StructType, target_type: StructType
) -> Iterator[_FieldCheck]:
    names = [name.lower() for name in source_type.names]
    for name in dict.fromkeys(names):
        if names.count(name) > 1:
            yield _FieldCheck("duplicate_field", (name,), lambda _: lit(True))
        if name not in map(str.lower, target_type.names):
            yield _FieldCheck("unknown_field", (name,), lambda _: lit(True))
    for field in target_type:
        yield from _build_field_checks(field, *_resolve_field(source_type, field.name))


def _build_field_checks(
    field: StructField, source_type: DataType, getter: Callable[[Column], Column]
) -> Iterator[_FieldCheck]:
    name = field.name.lower()
    if not field.nullable:
        yield _FieldCheck(
            "missing_required",
            (name,),
            lambda value: is_absent(getter(value), source_type, field.dataType),
        )
    for code, path, fails in _build_checks(source_type, field.dataType):
        yield _FieldCheck(
            code, (name, *path), lambda value, fails=fails: fails(getter(value))
        )


def _build_element_checks(
    get_elements: Callable[[Column], Column],
    source_type: DataType,
    target_type: DataType,
) -> Iterator[_FieldCheck]:
    def any_element_fails(fails: Test) -> Test:
        return lambda value: exists(get_elements(value), lambda item: fails(item))

    return (
        check._replace(fails=any_element_fails(check.fails))
        for check in _build_checks(source_type, target_type)
    )


def _resolve_field(
    source_type: StructType, name: str
) -> tuple[DataType, Callable[[Column], Column]]:
    """Return the named field's type and getter, or ``NullType`` and a null getter if it is missing or ambiguous."""
    matches = [field for field in source_type if field.name.lower() == name.lower()]
    if len(matches) != 1:
        return NullType(), lambda _: lit(None)
    return matches[0].dataType, lambda value: value.getField(matches[0].name)


def _key_types_match(source_type: MapType, target_type: MapType) -> bool:
    """Return whether the map key types match. Keys are never cast, since casting could create duplicates."""
    return without_constraints(source_type.keyType) == without_constraints(
        target_type.keyType
    )
