"""Parse and validate delimited extract files, given as rows of `file_name`, `line_no`, `line_text`.

A file has a header starting with #, one line of pipe-delimited, unquoted fields per component, and
a trailer `#END|n` with the number of data lines. Lines with the same file name and line number are
duplicates from a redelivery.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
)

from pointmill.functions.columns import (
    prevent_filter_pushdown,
    first_matching_label,
    alias_columns,
    row_count,
)
from pointmill.schemas import (
    COMPONENTS_SCHEMA,
    EXTRACT_LINES_SCHEMA,
    TEXT,
    columns,
    concat_schemas,
)

SEPARATOR = "|"
IS_DATA_LINE = "line_text IS NULL OR NOT startswith(line_text, '#')"
TRAILER_PATTERN = r"\A#END\|([0-9]{1,18})\z"

LINE_KEY = ("file_name", "line_no")
DELIVERED_LINES_SCHEMA = concat_schemas(
    EXTRACT_LINES_SCHEMA, columns(outcome=TEXT), COMPONENTS_SCHEMA
)


def _field_pattern(data_type: DataType) -> str:
    """Return a regex for a valid field. A cast alone would accept exponents or round off digits."""
    if isinstance(data_type, StringType):
        return f"[^{SEPARATOR}]*+"
    digits = "[0-9]++"
    if isinstance(data_type, DecimalType):
        integer_digits = data_type.precision - data_type.scale
        scale = data_type.scale
        digits = rf"(?=[0-9])0*+[0-9]{{0,{integer_digits}}}+(?:\.[0-9]{{1,{scale}}}+)?"
    return f" *+(?:-?{digits} *+)?"


def _field_cast_expr(position: int, data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return f"upper(nullif(rtrim(get(fields, {position})), ''))"
    return f"try_cast(get(fields, {position}) AS {data_type.simpleString()})"


def _has_bad_number(schema: StructType) -> Column:
    """Check whether any numeric field is malformed or overflows its integer type."""
    line_pattern = re.escape(SEPARATOR).join(
        _field_pattern(field.dataType) for field in schema
    )
    overflow_condition = " OR ".join(
        f"({field.name} IS NULL AND trim(get(fields, {position})) != '')"
        for position, field in enumerate(schema)
        if isinstance(field.dataType, IntegralType)
    )
    return ~F.col("line_text").rlike(rf"\A{line_pattern}\z") | F.expr(
        overflow_condition
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into component columns where possible, and add its `outcome`.

    The outcome is 'field_count', 'bad_number', 'no_polno' or 'loaded'. Text is normalised, and
    empty fields become null.
    """
    cast_exprs = [
        f"{_field_cast_expr(position, field.dataType)} AS {field.name}"
        for position, field in enumerate(COMPONENTS_SCHEMA)
    ]
    outcome = first_matching_label(
        {
            "field_count": ~F.array_size("fields").eqNullSafe(len(COMPONENTS_SCHEMA)),
            "bad_number": _has_bad_number(COMPONENTS_SCHEMA),
            "no_polno": F.col("polno").isNull(),
        },
        otherwise="loaded",
    )
    return (
        lines.filter(IS_DATA_LINE)
        .withColumn("fields", F.split("line_text", re.escape(SEPARATOR)))
        .selectExpr("*", *cast_exprs)
        .withColumn("outcome", prevent_filter_pushdown(outcome))
        .drop("fields")
    )


def parse_distinct_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate and parse data lines. Valid lines keep typed columns; rejects keep raw text."""
    is_loaded = F.col("outcome") == "loaded"
    output_columns = {
        name: F.when(is_loaded, F.col(name)) for name in COMPONENTS_SCHEMA.names
    }
    output_columns["line_text"] = F.when(~is_loaded, F.col("line_text"))
    return (
        parse_lines(lines.distinct())
        .withColumns(output_columns)
        .to(DELIVERED_LINES_SCHEMA)
    )


def compute_file_controls(lines: DataFrame) -> DataFrame:
    """Reconcile each file's data line count with its last trailer, and count duplicate lines."""
    trailer_count = F.regexp_extract("line_text", TRAILER_PATTERN, 1).try_cast("bigint")
    is_data = F.expr(IS_DATA_LINE)
    line_counts = lines.groupBy(
        *LINE_KEY,
        *alias_columns(is_data=is_data, declared=F.when(~is_data, trailer_count)),
    ).agg(row_count().alias("copies"))
    status = first_matching_label(
        {
            "no_trailer": F.col("declared_lines").isNull(),
            "complete": F.col("declared_lines") == F.col("data_lines"),
        },
        otherwise="count_mismatch",
    )
    return (
        line_counts.groupBy("file_name")
        .agg(
            F.expr("count_if(is_data) AS data_lines"),
            F.expr(
                "max_by(declared, IF(declared IS NULL, NULL, line_no)) AS declared_lines"
            ),
            F.expr("sum(copies - 1) AS repeated_lines"),
        )
        .withColumn("verdict", status)
    )
