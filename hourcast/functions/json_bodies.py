"""Strict parsing of JSON response bodies against a declared schema.

On its own, `from_json` is both too lenient and too strict. It returns partial results for a truncated body and
ignores trailing text after the first value, yet a type mismatch in one field can null out neighbouring fields.
Each body is therefore wrapped in a two-element array ending in a sentinel, which is parsed at the expected
position only if the body is exactly one JSON value. The few bodies that `from_json` flags as corrupt are reparsed
level by level as strings, which is several times slower but distinguishes syntax errors from type mismatches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    from_json,
    get,
    isnull,
    lit,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from hourcast import schemas
from hourcast.functions.values import as_column, let, evaluate_once

# Random key names prevent a body from spoofing the wrapper array or its end sentinel.
_ITEMS, _END = (f"{name}_{uuid.uuid4().hex[:12]}" for name in ("items", "end"))
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "complaint",
}

# When parsed as strings, "12" and 12 are indistinguishable, so every JSON string is prefixed with this marker.
_STRING_MARKER = "~"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def parse_json_object(text: Column | str, schema: StructType) -> Column:
    """Parse the text into a `schema` struct, or return null unless it is exactly one well-formed JSON object.

    Missing or mistyped fields are null; strings such as "12" are not coerced to numbers. For duplicate keys, the
    last value wins. The result must be selected as a top-level column; see `evaluate_once`.
    """
    text = as_column(text)

    def parse_fallback(syntax_check: Column) -> Column:
        is_object = (
            isnull(syntax_check["complaint"])
            & _has_end_sentinel(syntax_check)
            & text.rlike(r"\A\s*\{")
        )
        return when(
            is_object,
            _parse_marked_value(
                regexp_replace(text, _STRING_PATTERN, f'"{_STRING_MARKER}$1"'), schema
            ),
        )

    def extract_body(parsed: Column) -> Column:
        body = when(_has_end_sentinel(parsed), get(parsed[_ITEMS], 0).dropFields(_END))
        return when(isnull(parsed["complaint"]), body).otherwise(
            let(_parse_wrapped_in_array(text, StructType()), parse_fallback)
        )

    return evaluate_once(let(_parse_wrapped_in_array(text, schema), extract_body))


def _parse_wrapped_in_array(text: Column, schema: StructType) -> Column:
    wrapped_json = concat(lit(f'{{"{_ITEMS}":['), text, lit(f',{{"{_END}":true}}]}}'))
    item_schema = schemas.struct(
        **schemas.columns_of(schema), **{_END: schemas.BOOLEAN}
    )
    return from_json(
        wrapped_json,
        schemas.struct(**{_ITEMS: ArrayType(item_schema)}, complaint=schemas.STRING),
        _STRICT_JSON_OPTIONS,
    )


def _has_end_sentinel(parsed: Column) -> Column:
    return (array_size(parsed[_ITEMS]) == 2) & get(parsed[_ITEMS], 1)[_END]


def _parse_marked_value(text: Column, data_type: DataType) -> Column:
    """Parse well-formed JSON with marker-prefixed strings as `data_type`; return null on a type mismatch."""
    if isinstance(data_type, StructType):
        fields = {_STRING_MARKER + field.name: field for field in data_type}
        return let(
            from_json(
                text, schemas.struct(**schemas.columns_of_type(fields, schemas.STRING))
            ),
            lambda raw_values: struct(
                *(
                    _parse_marked_value(raw_values[key], f.dataType).alias(f.name)
                    for key, f in fields.items()
                )
            ),
        )
    if isinstance(data_type, ArrayType):
        return transform(
            from_json(text, ArrayType(schemas.STRING)),
            lambda item: _parse_marked_value(item, data_type.elementType),
        )
    if data_type == schemas.STRING:
        return when(text.startswith(_STRING_MARKER), substr(text, lit(2)))
    return text.try_cast(data_type)
