"""Schema inference for landed files, scanning every record without sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    every,
    explode,
    get,
    is_variant_null,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_extract,
    schema_of_variant,
    size,
    transform,
    trim,
    try_parse_json,
    when,
)
from pyspark.sql.types import StringType, StructType

from vitalake.functions.csv_text import split_raw_fields, unquote
from vitalake.functions.json_text import is_json_object
from vitalake.functions.names import clean_header, quote
from vitalake.functions.numbers import is_decimal, to_integer
from vitalake.schemas import fields
from vitalake.session import default_settings
from vitalake.sources.csv_files import split_csv_lines, with_header
from vitalake.sources.lines import explode_non_blank_lines

# Type widening order: each type can represent the values of the types before it.
_CSV_TYPES = ["int", "bigint", "double", "string"]

# More distinct column names than this means the files come from different feeds or have no headers.
MAX_COLUMNS = 10_000


def infer_csv_column_types(files: DataFrame) -> DataFrame:
    """Return the narrowest ``data_type`` and non-empty count (``filled_cells``) per feed and cleaned column name."""
    with_names_df = with_header(files).withColumn(
        "names", transform("header", clean_header)
    )
    cell = col("cell")
    type_rank = (
        when(~is_decimal(cell) & (trim(cell) != "NaN"), _CSV_TYPES.index("string"))
        .when(to_integer(cell, "bigint").isNull(), _CSV_TYPES.index("double"))
        .when(to_integer(cell).isNull(), _CSV_TYPES.index("bigint"))
        .otherwise(_CSV_TYPES.index("int"))
    )
    record_type_rank = when(col("is_record"), type_rank).alias("type_rank")
    widest_type = coalesce(get(lit(_CSV_TYPES), F.max("type_rank")), lit("string"))
    # Header fields are retained with a null rank so that columns with no values still appear in the result.
    return (
        split_csv_lines(with_names_df, "feed", "names")
        .select(
            "feed",
            "names",
            "is_record",
            posexplode(split_raw_fields(col("line"))).alias("position", "cell"),
        )
        .filter(
            (col("position") < size("names"))
            & ~(col("is_record") & cell.isin("", '""'))
        )
        .withColumn("cell", unquote(cell))
        .select("feed", get("names", "position").alias("column_name"), record_type_rank)
        .groupBy("feed", "column_name")
        .agg(widest_type.alias("data_type"), count("type_rank").alias("filled_cells"))
    )


def infer_json_field_types(files: DataFrame) -> DataFrame:
    """Return the ``data_type`` and non-null count (``filled_documents``) per top-level field of JSON Lines files."""
    with default_settings(
        files.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        fields_df = (
            explode_non_blank_lines(files)
            .filter(is_json_object(col("line")))
            .select(
                explode(try_parse_json("line").cast("map<string, variant>")).alias(
                    "field_name", "value"
                )
            )
        )
    variant_type = regexp_extract(schema_of_variant("value"), r"\w+", 0)
    types_df = fields_df.select(
        "field_name", when(~is_variant_null("value"), variant_type).alias("kind")
    )

    def all_types_in(*type_names: str) -> Column:
        return every(col("kind").isin(*type_names))

    data_type = (
        when(all_types_in("OBJECT"), "struct")
        .when(all_types_in("ARRAY"), "array")
        .when(all_types_in("BOOLEAN"), "boolean")
        .when(all_types_in("BIGINT"), "bigint")
        .when(all_types_in("BIGINT", "DECIMAL", "DOUBLE"), "double")
        .otherwise("string")
    )
    return types_df.groupBy("field_name").agg(
        data_type.alias("data_type"), count("kind").alias("filled_documents")
    )


def infer_csv_schema(files: DataFrame, *, keep_case: bool = False) -> StructType:
    """Infer the schema of one feed's CSV files, sorted by name. Names are lowercased unless ``keep_case`` is set."""
    type_rank = array_position(lit(_CSV_TYPES), col("data_type"))
    columns_df = (
        infer_csv_column_types(files)
        .filter(col("column_name") != "")
        .groupBy(lower("column_name").alias("lowered"))
        .agg(
            F.min("column_name").alias("spelt"),
            max_by("data_type", type_rank).alias("data_type"),
        )
        .select("spelt" if keep_case else "lowered", "data_type")
    )
    return StructType.fromDDL(
        ", ".join(
            f"{quote(name)} {data_type}"
            for name, data_type in _collect_columns(columns_df)
        )
    )


def infer_json_schema(files: DataFrame) -> StructType:
    """Infer a schema with a string column for each top-level field of one feed's JSON documents, sorted by name."""
    field_rows = _collect_columns(infer_json_field_types(files).select("field_name"))
    return StructType(fields((name for (name,) in field_rows), StringType()))


def _collect_columns(columns_df: DataFrame) -> list[tuple]:
    rows = columns_df.take(MAX_COLUMNS + 1)
    if not 0 < len(rows) <= MAX_COLUMNS:
        raise ValueError(
            f"cannot infer a schema: the files must name between 1 and {MAX_COLUMNS} columns"
        )
    return sorted(rows)
