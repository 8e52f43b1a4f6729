"""Schema evolution for rate payloads: fields can be added and types widened, never the reverse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    create_map,
    explode,
    lit,
    nullif,
    when,
)
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructType

from ledgerlake.functions.json_text import (
    parse_json,
    infer_value_type,
    with_strings_emptied,
)

_SPARK_TYPES = {"bigint": LongType(), "double": DoubleType(), "boolean": BooleanType()}


def infer_field_types(payloads: DataFrame) -> DataFrame:
    """Return one row per field and observed type, for top-level fields and members of ``rates``."""
    stripped_payloads = payloads.select(
        "landing_date", with_strings_emptied("payload").alias("shape")
    )
    members_by_parent = create_map(
        lit("root"),
        parse_json("shape", "map<string, string>"),
        lit("rates"),
        parse_json("shape", "rates map<string, string>")["rates"],
    )
    return (
        stripped_payloads.select(
            "landing_date", explode(members_by_parent).alias("parent", "members")
        )
        .select(
            "landing_date", "parent", explode("members").alias("field_name", "value")
        )
        .groupBy(
            "parent", "field_name", infer_value_type(col("value")).alias("data_type")
        )
        .agg(F.min("landing_date").alias("first_landing_date"))
    )


def widen(fields: DataFrame) -> DataFrame:
    """Return one row per field, with the narrowest common type of its observed types."""
    return fields.groupBy("parent", "field_name").agg(
        _common_type(nullif("data_type", lit("void"))).alias("data_type"),
        F.min("first_landing_date").alias("first_landing_date"),
    )


def to_struct_type(fields: DataFrame) -> StructType:
    """Convert a widened field table to a schema for Spark's JSON reader.

    Arrays, all-null fields and objects other than ``rates`` are read as strings.
    """
    schemas = {"root": StructType(), "rates": StructType()}
    for field in fields.orderBy("parent", "field_name").collect():
        is_rates = (field.parent, field.field_name) == ("root", "rates")
        data_type = _SPARK_TYPES.get(field.data_type, StringType())
        schemas[field.parent].add(
            field.field_name, schemas["rates"] if is_rates else data_type
        )
    return schemas["root"]


def _common_type(data_type: Column) -> Column:
    return (
        when(count(data_type) == 0, "void")
        .when(F.min(data_type) == F.max(data_type), F.min(data_type))
        .when(bool_and(data_type.isin("bigint", "double")), "double")
        .otherwise("string")
    )
