"""Table schema constraints: required fields and CHAR/VARCHAR lengths, including in nested fields.

A field is identified by its dotted *path*, such as ``order.lines.price``. Arrays and maps add no path segment.
"""

from collections.abc import Collection, Iterator

from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    CharType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

# Metadata key for a column's declared type. Spark otherwise reports CHAR/VARCHAR as plain strings.
_DECLARED_TYPE_KEY = "__CHAR_VARCHAR_TYPE_STRING"


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with exactly this name, escaping any special characters."""
    return col(quoted(name))


def required_paths(data_type: DataType, prefix: str = "") -> Iterator[str]:
    match data_type:
        case StructType():
            for field in data_type:
                if not field.nullable:
                    yield prefix + field.name
                yield from required_paths(field.dataType, f"{prefix}{field.name}.")
        case ArrayType(elementType=inner_type) | MapType(valueType=inner_type):
            yield from required_paths(inner_type, prefix)


def with_constraints(
    data_type: DataType, required: Collection[str], prefix: str = ""
) -> DataType:
    """Restore declared CHAR/VARCHAR lengths and make the fields at the lowercase ``required`` paths non-nullable."""
    match data_type:
        case StructType():
            fields = []
            for field in data_type:
                path = prefix + field.name.lower()
                declared_ddl = field.metadata.get(_DECLARED_TYPE_KEY)
                field_type = (
                    DataType.fromDDL(declared_ddl) if declared_ddl else field.dataType
                )
                nullable = field.nullable and path not in required
                fields.append(
                    StructField(
                        field.name,
                        with_constraints(field_type, required, f"{path}."),
                        nullable,
                    )
                )
            return StructType(fields)
        case ArrayType():
            return ArrayType(with_constraints(data_type.elementType, required, prefix))
        case MapType():
            return MapType(
                data_type.keyType,
                with_constraints(data_type.valueType, required, prefix),
            )
    return data_type


def without_constraints(data_type: DataType) -> DataType:
    """Return ``data_type`` as represented in a DataFrame, without NOT NULL or length constraints."""
    match data_type:
        case StructType():
            return StructType(
                [
                    StructField(field.name, without_constraints(field.dataType))
                    for field in data_type
                ]
            )
        case ArrayType():
            return ArrayType(without_constraints(data_type.elementType))
        case MapType():
            return MapType(
                without_constraints(data_type.keyType),
                without_constraints(data_type.valueType),
            )
        case VarcharType() | CharType():
            return StringType()
    return data_type
