"""Convert raw strings to typed columns. Each step is a projection: no rows are added, dropped or shuffled."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from wardline.functions import values
from wardline.schema import DECLARED_SCHEMA, FEED_RULES, CleaningRules


def map_existing_columns(
    df: DataFrame, col_names: Iterable[str], transform_fn: Callable[[str], Column]
) -> DataFrame:
    """Replace each named column with `transform_fn(name)`, skipping missing columns and leaving others unchanged."""
    existing_cols = set(df.columns)
    return df.withColumns(
        {name: transform_fn(name) for name in col_names if name in existing_cols}
    )


def trim_columns(df: DataFrame, col_names: Iterable[str]) -> DataFrame:
    """Trim leading and trailing spaces from the named columns, skipping missing ones."""
    return map_existing_columns(df, col_names, values.trimmed)


def cast_to_float(df: DataFrame, col_names: Iterable[str]) -> DataFrame:
    """Cast the named columns to 32-bit floats, skipping missing ones. Invalid values become null."""
    return map_existing_columns(df, col_names, values.float32)


def parse_timestamps(df: DataFrame, col_names: Iterable[str]) -> DataFrame:
    """Parse the named columns as timestamps, skipping missing ones. Invalid values become null."""
    return map_existing_columns(df, col_names, values.timestamp)


def clean(raw_df: DataFrame, rules: CleaningRules = FEED_RULES) -> DataFrame:
    """Apply a refresh's cleaning rules to the columns present in `raw_df`."""
    return parse_timestamps(
        cast_to_float(trim_columns(raw_df, rules.trim), rules.to_float),
        rules.to_timestamp,
    )


def conform_to_schema(
    raw_df: DataFrame, schema: StructType = DECLARED_SCHEMA, keep: Iterable[str] = ()
) -> DataFrame:
    """Reorder and cast columns to match `schema` by name, adding typed nulls for missing columns.

    Other columns are dropped unless listed in `keep`. Pass raw strings rather than cleaned rows,
    whose 32-bit floats have already lost precision.
    """
    source_types = {field.name: field.dataType for field in raw_df.schema}
    conversions = {}
    for field in schema:
        if field.name not in source_types:
            conversions[field.name] = F.lit(None).cast(field.dataType)
        elif (
            source_types[field.name] != field.dataType or field.dataType == StringType()
        ):
            conversions[field.name] = values.parse_as(field.name, field.dataType)
    keep = list(keep)
    selected_df = raw_df.select(
        *keep, *(name for name in schema.names if name in source_types)
    )
    return selected_df.withColumns(conversions).select(*keep, *schema.names)


def conform_with_raw_text(
    raw_df: DataFrame, schema: StructType = DECLARED_SCHEMA, keep: Iterable[str] = ()
) -> DataFrame:
    """Apply `conform_to_schema`, preserving each field's original text as `raw_<name>`."""
    with_raw_cols_df = raw_df.selectExpr(
        "*", *(f"{name} AS raw_{name}" for name in schema.names)
    )
    return conform_to_schema(
        with_raw_cols_df, schema, [*keep, *(f"raw_{name}" for name in schema.names)]
    )


def validate_records(
    raw_df: DataFrame, schema: StructType = DECLARED_SCHEMA, keep: Sequence[str] = ()
) -> DataFrame:
    """Conform `raw_df` to `schema` and add the rejection reason as `rejected_for`, which is null for valid rows.

    The reason is the name of the first field that fails to parse, or 'all_null'. Rejected rows also
    keep their original values in the `raw` struct.
    """
    parse_failure_cases = " ".join(
        f"WHEN {field.name} IS NULL AND trim(raw_{field.name}) <> '' THEN '{field.name}'"
        for field in schema
        if field.dataType != StringType()
    )
    all_null_condition = " AND ".join(f"raw_{name} IS NULL" for name in schema.names)
    rejection_reason = F.expr(
        f"CASE {parse_failure_cases} WHEN {all_null_condition} THEN 'all_null' END"
    )
    raw_struct_fields = ", ".join(f"raw_{name} AS {name}" for name in schema.names)
    validated_df = conform_with_raw_text(raw_df, schema, keep).withColumn(
        "rejected_for", rejection_reason
    )
    return validated_df.selectExpr(
        *keep,
        "rejected_for",
        *schema.names,
        f"IF(rejected_for IS NULL, NULL, struct({raw_struct_fields})) AS raw",
    )


def union_layouts(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping every row and column.

    Missing columns are filled with nulls. Columns whose types differ between inputs are cast to
    string, so no value is lost to a failed cast.
    """
    types_by_col: dict[str, set[str]] = {}
    for df in dfs:
        for name, data_type in df.dtypes:
            types_by_col.setdefault(name, set()).add(data_type)
    mixed_type_cols = [
        name for name, data_types in types_by_col.items() if len(data_types) > 1
    ]
    aligned_dfs = [
        map_existing_columns(
            df,
            mixed_type_cols,
            lambda name: F.col(values.quote_identifier(name)).cast("string"),
        )
        for df in dfs
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        aligned_dfs,
    )
