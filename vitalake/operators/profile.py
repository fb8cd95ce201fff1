"""Exact column profiling in a single table scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from vitalake.functions.names import quote, string_array_literal


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the row_count, null_count and distinct_count of each column.

    Non-null values are unpivoted to (column, text) rows and counted by value. This combines duplicates before the
    shuffle and distributes even a single column's values across all tasks.
    """
    cast_exprs = ", ".join(map(_as_text, df.schema))
    unpivoted_df = df.selectExpr(
        f"posexplode(array({cast_exprs})) AS (position, text)"
    ).filter(col("text").isNotNull())
    # Placeholder rows ensure that columns with no non-null values are still reported.
    placeholders_df = df.sparkSession.range(0, len(df.columns), 1, 1).selectExpr(
        "int(id)", "NULL", "0L"
    )
    row_count = df.select(count("*")).scalar()
    return (
        unpivoted_df.groupBy("position", "text")
        .count()
        .union(placeholders_df)
        .groupBy(get(string_array_literal(df.columns), "position").alias("column_name"))
        .agg(F.sum("count").alias("filled"), count("text").alias("distinct_count"))
        .withColumn("row_count", row_count)
        .selectExpr(
            "column_name",
            "row_count",
            "row_count - filled AS null_count",
            "distinct_count",
        )
    )


def count_values(df: DataFrame) -> DataFrame:
    """Return the ``row_count`` per column and value (``number_value`` or ``text_value``), including nulls."""

    def build_stack_args(position: int, field: StructField) -> str:
        values = (
            ("NULL", quote(field.name))
            if isinstance(field.dataType, NumericType)
            else (quote(field.name), "NULL")
        )
        return "{}, string({}), double({})".format(position, *values)

    stack_args = ", ".join(
        build_stack_args(position, field) for position, field in enumerate(df.schema)
    )
    unpivoted_df = df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (position, text_value, number_value)"
    )
    return (
        unpivoted_df.groupBy(*unpivoted_df.columns)
        .count()
        .select(
            get(string_array_literal(df.columns), "position").alias("column_name"),
            get(
                string_array_literal(data_type for _, data_type in df.dtypes),
                "position",
            ).alias("data_type"),
            "text_value",
            "number_value",
            col("count").alias("row_count"),
        )
    )


def _as_text(field: StructField) -> str:
    """Build a SQL cast to string that preserves value equality. Adding 0 normalises -0.0 to 0.0."""
    is_floating = isinstance(field.dataType, FloatType | DoubleType)
    return f"CAST({quote(field.name)}{' + 0F' if is_floating else ''} AS STRING)"
