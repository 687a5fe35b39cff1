"""Jobs over ``person_json``: JSON lines of person records.

Only well-formed JSON objects count; anything else (malformed text, empty
or blank values, ``null``, arrays) is quarantined. ``name`` is taken when
it is a JSON string and ``age`` when it is a JSON integer within 64 bits;
otherwise they are NULL.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.sources.json import allow_repeated_names, integer_field, json_object, object_fields, string_field, strings_field
from linefold.sources.text import read_text_files
from linefold.workspace import load_table, scratch_path, written

PERSON_JSON = "person_json"


class PersonRecords(NamedTuple):
    people: DataFrame
    quarantined: DataFrame


def parse_people(records: DataFrame, text: str = "json", id_col: str = "record_id") -> PersonRecords:
    """Split JSON person records into parsed rows and quarantined input rows."""
    allow_repeated_names(records.sparkSession)
    parsed = records.select(id_col, text, json_object(text).alias("_obj"))
    people = parsed.where(F.col("_obj").isNotNull()).select(
        id_col, string_field(F.col("_obj"), "name").alias("name"), integer_field(F.col("_obj"), "age").alias("age")
    )
    quarantined = parsed.where(F.col("_obj").isNull()).select(id_col, text)
    return PersonRecords(people, quarantined)


def person_json_read_job(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """``record_id``, ``name``, ``age`` per JSON object; other lines are quarantined.

    The quarantined ``record_id`` and raw text are written as Parquet.
    """
    split = parse_people(load_table(spark, tables, PERSON_JSON).select("record_id", "json"))
    split.quarantined.write.mode("errorifexists").parquet(quarantine or scratch_path(spark, "person-quarantine"))
    return split.people


def people_in_files(spark: SparkSession, folder: str, quarantine: str) -> DataFrame:
    """One flat row per JSON object in the text files below ``folder``, at any depth.

    ``city`` comes from inside ``address``; a field that is missing or of
    another JSON type is NULL. Lines that are not one JSON object go to
    ``quarantine`` with their text and file; blank lines are skipped.
    """
    allow_repeated_names(spark)
    lines = read_text_files(spark, folder).where(F.col("line").rlike("[^ \\t\\r]"))
    parsed = lines.withColumn("obj", json_object("line"))
    parsed.where("obj is null").select("file", "line").write.mode("errorifexists").parquet(quarantine)
    obj = F.col("obj")
    return parsed.where("obj is not null").select(
        string_field(obj, "name").alias("name"),
        integer_field(obj, "age").alias("age"),
        string_field(obj, "email").alias("email"),
        string_field(obj, "address.city").alias("city"),
        strings_field(obj, "tags").alias("tags"),
    )


def person_age_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Records per age, with records lacking a usable age as one NULL group."""
    people = parse_people(load_table(spark, tables, PERSON_JSON).select("record_id", "json")).people
    return people.groupBy("age").agg(F.count(F.lit(1)).alias("cnt"))


def person_field_null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per top-level field: objects where it is ``present`` (non-null),
    ``null_valued`` (JSON null) or ``absent``.
    """
    allow_repeated_names(spark)
    records = load_table(spark, tables, PERSON_JSON).select("record_id", "json")
    objects = records.select("record_id", json_object("json").alias("obj")).where(F.col("obj").isNotNull())
    fields = object_fields(objects, "obj", ["record_id"])
    per_field = fields.groupBy("field").agg(
        F.count(F.when(~F.col("is_null"), 1)).alias("present"),
        F.count(F.when(F.col("is_null"), 1)).alias("null_valued"),
        F.count(F.when(F.coalesce("position", F.lit(0)) == 0, 1)).alias("firsts"),
    )
    counted = written(per_field, "field-counts")
    # Every object has one first row, so these add up to the number of objects.
    total = counted.agg(F.sum("firsts")).scalar()
    return counted.where("field is not null").select(
        "field", "present", "null_valued", (total - F.col("present") - F.col("null_valued")).cast("bigint").alias("absent")
    )
