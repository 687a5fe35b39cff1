"""JSON lines: whole-file reading and strict field extraction from a text column.

Strict extraction parses each value as a variant, which keeps the JSON
type of every field: a string ``"30"`` is not the integer 30 and ``30.5``
is not an integer. A name repeated inside one object keeps its last value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"


def read_json(spark: SparkSession, path: str, schema: str | None = None, **options: str) -> DataFrame:
    """JSON lines files; the schema is inferred when not given, absent fields NULL.

    ``options`` are those of Spark's JSON reader, such as ``mode="FAILFAST"``.
    """
    reader = spark.read.options(**options)
    if schema:
        reader = reader.schema(schema)
    return reader.json(path)


def allow_repeated_names(spark: SparkSession) -> None:
    """Let a name repeated inside one object resolve to its last value.

    The setting is read when a query runs, so it stays on for the session.
    """
    spark.conf.set(DUPLICATE_KEYS_SETTING, "true")


def json_object(text: Column | str) -> Column:
    """The value as a variant when it is a well-formed JSON object, else NULL."""
    c = F.col(text) if isinstance(text, str) else text
    v = F.try_parse_json(c)
    # The parser stops after the first value; text after it only fails inside a list and an object.
    alone = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]"))).isNotNull()
    alone &= F.try_parse_json(F.concat(F.lit('{"v":'), c, F.lit("}"))).isNotNull()
    return F.when(F.schema_of_variant(v).startswith("OBJECT<") & alone, v)


def string_field(obj: Column, name: str) -> Column:
    """Field ``name`` (``a.b`` for b inside a) when it is a JSON string, exactly as decoded."""
    field = F.try_variant_get(obj, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(obj, f"$.{name}", "string"))


def integer_field(obj: Column, name: str) -> Column:
    """Top-level field ``name`` when it is a JSON integer within 64 bits."""
    field = F.try_variant_get(obj, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(field) == "BIGINT", F.try_variant_get(obj, f"$.{name}", "bigint"))


def strings_field(obj: Column, name: str) -> Column:
    """Top-level field ``name`` when it is a JSON array of strings (or empty), in order."""
    kind = F.schema_of_variant(F.try_variant_get(obj, f"$.{name}", "variant"))
    return F.when(kind.isin("ARRAY<STRING>", "ARRAY<VOID>"), F.try_variant_get(obj, f"$.{name}", "array<string>"))


def object_fields(df: DataFrame, obj: str, keep: list[str]) -> DataFrame:
    """One row per top-level field of each object: ``keep``, ``field``, ``is_null``, ``position`` from 0.

    An object without fields gives one row of NULLs.
    """
    spark = df.sparkSession
    pairs = df.lateralJoin(spark.tvf.variant_explode(F.col(obj).outer()))
    return pairs.select(*keep, F.col("key").alias("field"), F.is_variant_null("value").alias("is_null"), F.col("pos").alias("position"))
