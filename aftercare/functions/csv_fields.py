"""Column expressions for parsing, validating and casting CSV lines.

Spark's CSV parser accepts values outside the declared formats and does not report why it rejects a row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Matches a field and its trailing comma. The field is quoted, has an unterminated quote, or is unquoted.
_FIELD_PATTERN = r'(?s)((?:"[^"]*+")++|"[^"]*(?=,\z)|[^,]*+),'
_QUOTED_PATTERN = r'(?s)^"(.*)"\z'

# The only formats accepted for typed fields. A cast then checks numeric range and date validity.
_TYPE_PATTERNS = {
    "long": r"^[+-]?[0-9]+\z",
    "date": r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def split_fields(line_col: str) -> Column:
    """Split a CSV line into an array of fields, stripping enclosing quotes and unescaping doubled quotes."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_extract(field, _QUOTED_PATTERN, 1), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(_QUOTED_PATTERN), unescaped).otherwise(field)

    parsed_fields = F.transform(
        F.regexp_extract_all(F.concat(line_col, F.lit(",")), F.lit(_FIELD_PATTERN)),
        unquote,
    )
    return F.when(F.contains(line_col, F.lit('"')), parsed_fields).otherwise(
        F.split(line_col, ",", -1)
    )


def field_error_conditions(text: Column, field: StructField) -> dict[str, Column]:
    """Map each validation error for a field's non-null text to the condition that detects it."""
    conditions = {} if field.nullable else {"missing_value": text == ""}
    type_name = field.dataType.typeName()
    if type_name in _TYPE_PATTERNS:
        is_valid = (
            text.rlike(_TYPE_PATTERNS[type_name])
            & text.try_cast(field.dataType).isNotNull()
        )
        conditions[f"bad_{type_name}"] = (text != "") & ~is_valid
    return conditions


def cast_field(text: Column, field: StructField) -> Column:
    """Cast a valid field to its declared type. An empty string becomes null."""
    return F.nullif(text, F.lit("")).try_cast(field.dataType.simpleString())


def first_schema_error(fields_col: str, schema: StructType) -> Column:
    """Return the first schema error in an array of fields as ``(reason, field_name)``, or null if it is valid."""

    def make_error(reason: str, field_name: str | None = None) -> Column:
        return F.named_struct(
            F.lit("reason"),
            F.lit(reason),
            F.lit("field_name"),
            F.lit(field_name).cast("string"),
        )

    error = F.when(F.size(fields_col) < len(schema), make_error("too_few_fields"))
    error = error.when(F.size(fields_col) > len(schema), make_error("too_many_fields"))
    for index, field in enumerate(schema):
        for reason, condition in field_error_conditions(
            F.get(fields_col, index), field
        ).items():
            error = error.when(condition, make_error(reason, field.name))
    return error


def cast_fields(fields_col: str, schema: StructType) -> list[Column]:
    """Cast the fields of a valid row, returning one typed column per schema field."""
    return [
        cast_field(F.get(fields_col, index), field).alias(field.name)
        for index, field in enumerate(schema)
    ]
