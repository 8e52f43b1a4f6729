"""Load rate payloads with an inferred schema instead of a declared one.

Bronze has a column for every field seen so far, and ``rates`` is a struct with one field per
currency. Parquet files do not support type widening, so each schema version has its own bronze
table. The ``fx_inferred`` view in the bronze namespace unions them under the latest schema.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    substr,
    trunc,
    try_element_at,
    unhex,
    when,
)
from pyspark.sql.types import DataType, MapType, StringType, StructField, StructType

from ledgerlake.functions.dates import from_epoch_seconds
from ledgerlake.functions.json_text import parse_json
from ledgerlake.lakehouse import Lakehouse, tables
from ledgerlake.operators.conform import (
    explode_map,
    leaf_paths,
    struct_to_map,
    with_audit_time,
)
from ledgerlake.rates import pipeline
from ledgerlake.rates.daily import BASE_CURRENCY
from ledgerlake.rates.payload_schema import to_struct_type
from ledgerlake.rates.payloads import parse_payload_metadata

# Spark field names are case-insensitive, but JSON keys are case-sensitive. Names that do not match
# these patterns are therefore hex-encoded and prefixed with an underscore.
_PLAIN_FIELD = r"[a-z][a-z0-9_]*"
_PLAIN_CURRENCY = r"[A-Z][A-Z0-9]*"


def load(lake: Lakehouse, run_number: int) -> DataFrame:
    """Load newly landed payloads through bronze into silver, and return the silver table.

    Each batch evolves the saved schema first, so no file is parsed with an outdated schema.
    """
    silver_table = lake.open_for_update(tables.FX_INFERRED_SILVER)

    def process_batch(batch_df: DataFrame) -> None:
        schema = _build_payload_schema(pipeline.extend_schema(lake, batch_df))
        schema_hash = hashlib.sha256(schema.json().encode()).hexdigest()[:12]
        spec = replace(
            tables.FX_INFERRED_BRONZE,
            name=f"{tables.FX_INFERRED_BRONZE.name}_{schema_hash}",
        )
        if schema.fields:
            batch_df = batch_df.withColumn(
                "fields", parse_json("payload", schema).cast(_to_storage_type(schema))
            )
        bronze_table = lake.open_for_update(spec)
        bronze_table.add_missing(with_audit_time(batch_df, "ingestion_timestamp"))
        _publish_view(lake, schema)
        silver_table.add_missing(
            _explode_quotes(
                bronze_table.read_matching(batch_df.select(*spec.key)), run_number
            )
        )

    return lake.follow(
        pipeline.stream_landed_payloads(lake), silver_table, process_batch
    )


def read_bronze(lake: Lakehouse) -> DataFrame:
    """Read the bronze rows from all runs, with ``fields`` cast to the latest schema."""
    if not lake.spark.catalog.tableExists(_view_name(lake)):
        _publish_view(lake, _build_payload_schema(lake.read(tables.FX_PAYLOAD_SCHEMA)))
    return lake.spark.table(_view_name(lake))


def compute_field_coverage(bronze_df: DataFrame) -> DataFrame:
    """Count payloads and non-null values (``filled``) per landing month and known field.

    Currency fields also get their minimum and maximum USD rate. A field that the provider has
    stopped sending, or has not sent yet, appears with a count of 0.
    """
    root_schema = (
        bronze_df.schema["fields"].dataType
        if "fields" in bronze_df.columns
        else StructType()
    )
    field_specs = [("root", name, "fields") for name in root_schema.names]
    field_specs += [
        ("rates", name, "fields.rates") for name in _get_currency_fields(bronze_df)
    ]
    entries = [
        struct(lit(parent), lit(name), isnotnull(f"{struct_path}.{name}"))
        for parent, name, struct_path in field_specs
    ]
    entries_array = array(*entries).cast(
        "array<struct<parent:string,field_name:string,filled:boolean>>"
    )
    base_currency = (
        col("fields.base_code").cast("string")
        if "base_code" in root_schema.names
        else lit(None)
    )
    usd_rates = when(base_currency == BASE_CURRENCY, col("rates")).alias("rates")
    exploded_df = _with_rate_map(bronze_df).select(
        "landing_date", usd_rates, inline(entries_array)
    )
    rate = when(col("parent") == "rates", try_element_at("rates", "field_name"))
    landing_month = trunc("landing_date", "month").alias("landing_month")
    coverage_df = exploded_df.groupBy(landing_month, "parent", "field_name").agg(
        count("*").alias("payloads"),
        count_if("filled").alias("filled"),
        F.max(when(col("filled"), col("landing_date"))).alias("last_filled_date"),
        F.min(rate).alias("low_rate"),
        F.max(rate).alias("high_rate"),
    )
    return coverage_df.withColumn("field_name", _decode_field_name(col("field_name")))


def _view_name(lake: Lakehouse) -> str:
    return lake.table(tables.FX_INFERRED_BRONZE).name


def _publish_view(lake: Lakehouse, schema: StructType) -> None:
    """Create or replace the view that unions all versioned tables under a superset schema."""
    select_statements = []
    for name in (lake.folder / tables.FX_INFERRED_BRONZE.layer).names():
        table = lake.table(replace(tables.FX_INFERRED_BRONZE, name=name))
        if name.startswith(f"{tables.FX_INFERRED_BRONZE.name}_") and table.exists():
            stored_schema = table.read().schema
            columns = [name for name in stored_schema.names if name != "fields"]
            if schema.fields:
                columns.append(
                    _widen_field_sql(
                        "",
                        stored_schema,
                        StructField("fields", _to_storage_type(schema)),
                    )
                )
            select_statements.append(f"SELECT {', '.join(columns)} FROM {table.name}")
    lake.spark.sql(
        f"CREATE OR REPLACE VIEW {_view_name(lake)} AS {' UNION ALL '.join(select_statements)}"
    )


def _build_payload_schema(fields_df: DataFrame) -> StructType:
    """Build the saved schema, replacing empty structs with maps as Parquet cannot store them."""
    placeholder_type = MapType(StringType(), StringType())
    return StructType(
        [
            (
                StructField(field.name, placeholder_type)
                if field.dataType == StructType()
                else field
            )
            for field in to_struct_type(fields_df)
        ]
    )


def _to_storage_type(data_type: DataType, name_pattern: str = _PLAIN_FIELD) -> DataType:
    """Return the same type with its field names encoded for storage in bronze."""
    if not isinstance(data_type, StructType):
        return data_type
    storage_type = StructType()
    for field in data_type:
        name = (
            field.name
            if re.fullmatch(name_pattern, field.name)
            else f"_{field.name.encode().hex()}"
        )
        storage_type.add(name, _to_storage_type(field.dataType, _PLAIN_CURRENCY))
    return storage_type


def _decode_field_name(stored_name: Column) -> Column:
    decoded_name = unhex(substr(stored_name, lit(2))).cast("string")
    return when(stored_name.startswith("_"), decoded_name).otherwise(stored_name)


def _widen_field_sql(
    path_prefix: str, parent_type: DataType, field: StructField
) -> str:
    """Build SQL that casts a field stored with an older schema, or yields null if it is missing."""
    field_expr, target_type = f"{path_prefix}`{field.name}`", field.dataType
    stored_types = (
        {child.name: child.dataType for child in parent_type}
        if isinstance(parent_type, StructType)
        else {}
    )
    if field.name not in stored_types:
        field_expr = "NULL"
    if not isinstance(target_type, StructType):
        return f"CAST({field_expr} AS {target_type.simpleString()}) AS `{field.name}`"
    children_sql = ", ".join(
        _widen_field_sql(f"{field_expr}.", stored_types.get(field.name), child)
        for child in target_type
    )
    return f"IF({field_expr} IS NULL, NULL, STRUCT({children_sql})) AS `{field.name}`"


def _get_currency_fields(bronze_df: DataFrame) -> list[str]:
    """Return the stored field names of the ``rates`` struct."""
    paths = leaf_paths(bronze_df.schema)
    return [path[-1] for path in paths if path[:-1] == ("fields", "rates")]


def _with_rate_map(bronze_df: DataFrame) -> DataFrame:
    """Add a ``rates`` map column containing the currencies with a numeric rate."""
    if not _get_currency_fields(bronze_df):
        return bronze_df.withColumn("rates", lit(None).cast("map<string, double>"))
    return struct_to_map(bronze_df.withColumn("rates", col("fields.rates")), "rates")


def _explode_quotes(bronze_df: DataFrame, run_number: int) -> DataFrame:
    """Explode ``rates`` into one row per currency with a numeric rate."""
    wide_df = _with_rate_map(bronze_df)
    # Re-parse the payload: once widened to string, a numeric timestamp looks like a quoted one.
    with_metadata_df = wide_df.select(
        "fetch_id",
        "landing_date",
        "rates",
        parse_payload_metadata("payload").alias("head"),
    )
    return explode_map(with_metadata_df, "rates", "name", "exchange_rate").select(
        "fetch_id",
        _decode_field_name(col("name")).alias("target_currency"),
        lit(run_number).alias("run_number"),
        col("head.base_code").alias("source_currency"),
        from_epoch_seconds(col("head.time_last_update_unix")).alias(
            "exchange_rate_timestamp"
        ),
        "exchange_rate",
        "landing_date",
    )
