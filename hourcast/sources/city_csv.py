"""Parse hourly city CSV files against the `CITY_CSV` schema.

Spark's CSV reader binds columns by position, so it would need one scan per distinct header. It also cannot
distinguish missing fields from empty ones or report a malformed record's line number. Instead, each line carries
its file's header layout, so files with different layouts are parsed in a single pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    col,
    concat_ws,
    expr,
    greatest,
    isnull,
    left,
    length,
    lit,
    size,
    split,
    struct,
    substr,
    substring_index,
    when,
)

from hourcast import schemas
from hourcast.functions.times import calendar_features, parse_time
from hourcast.functions.values import as_column, let
from hourcast.schemas import CITY_CSV, FEATURES, RAW_MEASURES

FILE_COLUMNS = ("file_id", "city", "delivered_at")

# Among lines for the same city and hour, the one that sorts last by these columns is the latest revision.
REVISION_ORDER = ("delivered_at", "file_id", "line_no")

BAD_LINES = schemas.struct(
    file_id=schemas.LONG,
    city=schemas.STRING,
    line_no=schemas.INT,
    reason=schemas.STRING,
    line=schemas.STRING,
)

# Matches a decimal number, NaN or an empty string. A cast alone would also accept "Infinity", "1d" and padded numbers.
_MEASURE_PATTERN = r"(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|)"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def strip_carriage_return(line: Column | str) -> Column:
    line = as_column(line)
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def strip_byte_order_mark(line: Column) -> Column:
    return when(line.startswith(_BYTE_ORDER_MARK), substr(line, lit(2))).otherwise(line)


def parse_header(content: Column | str) -> Column:
    """Return the column names from a file's first line, or an empty array if that line is empty."""
    first_line = strip_byte_order_mark(
        strip_carriage_return(substring_index(content, "\n", 1))
    )
    return when(first_line != "", split(first_line, ",")).otherwise(array())


def header_layout(header: Column) -> Column:
    """Return a struct of the header's `width` and each schema column's zero-based index (-1 if absent)."""

    def build_layout(names: Column) -> Column:
        positions = [
            (array_position(names, name) - 1).cast("int").alias(name)
            for name in CITY_CSV.names
        ]
        return struct(size(names).alias("width"), *positions)

    return let(header, build_layout)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse and validate every non-empty data line. Split the result with `get_valid_lines` and `bad_lines`.

    Values that overflow a double are rejected as `bad_number`.
    """
    metadata_columns = [
        name for name in lines_df.columns if name not in ("line", "layout")
    ]
    fields_df = (
        lines_df.filter("line_no > 1 AND line != ''")
        .withColumn("fields", split("line", ","))
        .selectExpr(
            *metadata_columns,
            "line",
            # Use a generator so that downstream filters don't re-evaluate the split for every field.
            "inline(array(struct(size(fields) = layout.width AS fits, {})))".format(
                ", ".join(
                    f"get(fields, layout.{name}) AS {name}" for name in CITY_CSV.names
                )
            ),
        )
    )
    measure_casts = {
        name: expr(
            f"try_cast(nullif(nullif({name}, ''), 'NaN') AS {CITY_CSV[name].dataType.simpleString()})"
        )
        for name in RAW_MEASURES
    }
    is_numeric = concat_ws(",", *RAW_MEASURES).rlike(
        rf"\A{_MEASURE_PATTERN}(?:,{_MEASURE_PATTERN})*\z"
    )
    has_overflow = greatest(*map(F.abs, RAW_MEASURES)) == math.inf
    reason = (
        when(~col("fits"), "field_count")
        .when(isnull("time"), "bad_time")
        .when(~col("numeric") | has_overflow, "bad_number")
    )
    typed_df = fields_df.withColumns(
        {"numeric": is_numeric, "time": parse_time("time"), **measure_casts}
    ).withColumn("reason", reason)
    return typed_df.selectExpr(
        *metadata_columns, "reason", "nvl2(reason, line, NULL) AS line", *CITY_CSV.names
    )


def get_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines as history rows, each with its source file and line number."""
    valid_df = parsed_df.filter("reason IS NULL").withColumns(calendar_features("time"))
    return valid_df.select(*schemas.HISTORY.names, *REVISION_ORDER)


def bad_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines, each with the first applicable rejection reason."""
    return parsed_df.filter("reason IS NOT NULL").select(*BAD_LINES.names)


def check_headers(
    deliveries_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Report the features missing from each delivered file's header and the columns that scoring would drop."""
    required_columns = lit([*features, "time"])
    missing_features = array_except(lit(list(features)), "header")
    dropped_columns = F.filter(
        "header", lambda name: ~array_contains(required_columns, name)
    )
    return deliveries_df.withColumn("header", parse_header("content")).select(
        "file_id",
        "city",
        size("header").alias("n_columns"),
        array_join(missing_features, ",").alias("missing_features"),
        array_join(dropped_columns, ",").alias("dropped_columns"),
        (size(array_except(required_columns, "header")) == 0).alias("conforms"),
    )
