"""Which fields an API delivers, with their JSON types, whatever their shape.

Payloads are parsed to variants, so no schema is needed and none can hide a field. One level of nesting is taken
apart at a time: its fields are counted, and only objects and arrays go on to the next level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from shopsnap.schemas import DOMAINS
from shopsnap.session import new_run_dir


def json_type(value: Column) -> Column:
    """The type of a variant in JSON's own terms."""
    kind = F.schema_of_variant(value)
    return (F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
            .when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
            .otherwise("number"))


def field_paths(kind: DataType, path: str = "") -> list[str]:
    """The paths of all fields in a declared type, written as in the inventory."""
    if isinstance(kind, ArrayType):
        return [f"{path}[]", *field_paths(kind.elementType, f"{path}[]")]
    if not isinstance(kind, StructType):
        return []
    fields = [(f"{path}.{f.name}" if path else f.name, f.dataType) for f in kind.fields]
    return [p for name, inner in fields for p in (name, *field_paths(inner, name))]


def parse_records(payloads: DataFrame, body: str = "body") -> DataFrame:
    """The other columns and ``value``, one row per record of each payload that is a JSON array of objects.

    Other payloads are passed over, also those with anything after the array or with a name twice in one object.
    """
    # In an outer array, text after the payload is a fault or a second element.
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit("]"))).try_cast("array<variant>")
    parsed = payloads.withColumn("_parsed", wrapped).where("size(_parsed) = 1")
    records = parsed.withColumn("_records", F.get("_parsed", F.lit(0)).try_cast("array<variant>"))
    whole = F.forall("_records", lambda record: F.coalesce(json_type(record) == "object", F.lit(False)))
    kept = [c for c in payloads.columns if c != body]
    return records.where(whole).select(*kept, F.explode("_records").alias("value"))


def field_inventory(payloads: DataFrame) -> DataFrame:
    """One row per domain, field and JSON type in the records of ``payloads`` (domain, snapshot_date, body)."""
    spark = payloads.sparkSession
    folder = new_run_dir(spark, "fields")
    level = parse_records(payloads.select("domain", "snapshot_date", "body")).withColumn("field", F.lit(""))
    counts, depth = [], 0
    while True:
        inner = level.lateralJoin(spark.tvf.variant_explode(F.col("value").outer()).toDF("pos", "key", "inner"))
        name = F.when(F.col("key").isNull(), F.concat("field", F.lit("[]"))).when(
            F.col("field") == "", F.col("key")).otherwise(F.concat_ws(".", "field", "key"))
        found = inner.select("domain", "snapshot_date", name.alias("field"), F.col("inner").alias("value"), json_type(F.col("inner")).alias("json_type"))
        nested = F.col("json_type").isin("object", "array")
        # What is nested is stored, so each level is parsed and taken apart once.
        path = f"{folder}/level-{depth}"
        found.withColumn("value", F.when(nested, F.col("value"))).write.parquet(path)
        found = spark.read.schema(found.schema).parquet(path)
        counts.append(found.groupBy("domain", "field", "json_type").agg(
            F.count("*").alias("n_values"), F.min("snapshot_date").alias("first_snapshot"),
            F.max("snapshot_date").alias("last_snapshot")))
        level, depth = found.where(nested).drop("json_type"), depth + 1
        if level.isEmpty():
            break
    declared = {name: field_paths(spec.schema) for name, spec in DOMAINS.items()}
    known = reduce(lambda a, b: a | b, ((F.col("domain") == d) & F.col("field").isin(p) for d, p in declared.items()))
    return reduce(DataFrame.unionByName, counts).withColumn("in_bronze", known)
