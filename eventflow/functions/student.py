"""The student record and its JSON codec, as column expressions.

The record is ``name string, timestamp bigint (epoch ms), sex string,
age int``; fields are nullable.  Decoding is lenient where the producers are
(unquoted field names, integers written as strings) and strict elsewhere: a
payload is corrupt when it is not valid UTF-8, not exactly one JSON object,
truncated, or holds a field of the wrong type.  Missing fields and JSON
``null`` decode to null.  Other fields are ignored.

The payload is parsed once with every field typed as ``variant`` so the type
each producer actually wrote can be checked, then each field is extracted
with ``try_variant_get``; all of it runs inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .parsing import INTEGER_TEXT, millis_to_timestamp

STUDENT_SCHEMA = "name string, timestamp bigint, sex string, age int"
STUDENT_FIELDS = ["name", "timestamp", "sex", "age"]
# The payload and an end mark are parsed as one array, so that text after the payload shows.
# The mark holds a hash of the payload, so no payload can bring its own.
_END = "_end"
_PARSE_SCHEMA = ("array<struct<name: variant, timestamp: variant, sex: variant, age: variant, "
                 f"{_END}: variant>>")
_PARSE_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
}
_INTEGER_VARIANTS = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# record statuses
NULL, CORRUPT, INCOMPLETE, OK = "null", "corrupt", "incomplete", "ok"


def _string_field(v: Column) -> tuple[Column, Column]:
    kind = F.schema_of_variant(v)
    ok = v.isNull() | kind.isin("STRING", "VOID")
    return F.try_variant_get(v, "$", "string"), ok


def _integer_field(v: Column, spark_type: str) -> tuple[Column, Column]:
    kind = F.schema_of_variant(v)
    as_text = F.try_variant_get(v, "$", "string")
    from_number = F.try_variant_get(v, "$", spark_type)
    from_text = F.when(as_text.rlike(INTEGER_TEXT), as_text.try_cast(spark_type))
    is_number = kind.isin(*_INTEGER_VARIANTS) | kind.rlike(r"^DECIMAL\(\d+,0\)$")
    value = (F.when(is_number, from_number)
              .when(kind == "STRING", from_text))
    ok = v.isNull() | (kind == "VOID") | value.isNotNull()
    return value, ok


def decode_students(log: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the decoded record fields, ``event_time`` and ``status`` to each row.

    ``status`` is ``null`` (no payload), ``corrupt``, ``incomplete`` (valid,
    with a null field) or ``ok``.  Fields are null unless the payload is valid.

    The decoded fields come out of a one-row ``inline`` generator.  Catalyst
    does not push a filter on generated columns below the generator, so a
    later filter on ``status`` or a field reads the parsed payload instead of
    inlining ``from_json`` once per field it inspects.
    """
    payload = F.col(value_col)
    marked = F.concat(F.lit("["), payload.cast("string"), F.lit(f',{{"{_END}":"'), F.md5(payload), F.lit('"}]'))
    parsed = (log.withColumn("_all", F.from_json(marked, _PARSE_SCHEMA, _PARSE_OPTIONS))
              .withColumn("_j", F.get("_all", F.lit(0))))
    name, name_ok = _string_field(F.col("_j.name"))
    sex, sex_ok = _string_field(F.col("_j.sex"))
    ts, ts_ok = _integer_field(F.col("_j.timestamp"), "bigint")
    age, age_ok = _integer_field(F.col("_j.age"), "int")
    well_formed = (F.is_valid_utf8(payload) & F.col("_j").isNotNull()
                   & (F.size("_all") == 2)
                   & (F.try_variant_get(F.get("_all", F.lit(1))[_END], "$", "string") == F.md5(payload)))
    valid = F.coalesce(well_formed & name_ok & sex_ok & ts_ok & age_ok, F.lit(False))
    checked = parsed.withColumn("_valid", valid)
    fields = F.struct(
        F.when(F.col("_valid"), name).alias("name"),
        F.when(F.col("_valid"), ts).alias("timestamp"),
        F.when(F.col("_valid"), sex).alias("sex"),
        F.when(F.col("_valid"), age).alias("age"),
        F.col("_valid").alias("_valid"))
    keep = [c for c in log.columns if c not in STUDENT_FIELDS]
    df = checked.select(*keep, F.inline(F.array(fields)))
    complete = (F.col("name").isNotNull() & F.col("timestamp").isNotNull()
                & F.col("sex").isNotNull() & F.col("age").isNotNull())
    status = (F.when(payload.isNull(), F.lit(NULL))
               .when(~F.col("_valid"), F.lit(CORRUPT))
               .when(complete, F.lit(OK))
               .otherwise(F.lit(INCOMPLETE)))
    return (df.withColumn("event_time", millis_to_timestamp(F.col("timestamp")))
              .withColumn("status", status)
              .drop("_valid"))


def is_decoded(status: Column) -> Column:
    """True for records that decoded (complete or not)."""
    return status.isin(OK, INCOMPLETE)


def encode_student(name: Column, timestamp: Column, sex: Column, age: Column) -> Column:
    """UTF-8 JSON bytes of a student record, fields in record order, nulls left out."""
    record = F.struct(name.alias("name"), timestamp.cast("bigint").alias("timestamp"),
                      sex.alias("sex"), age.cast("int").alias("age"))
    return F.to_json(record, {"ignoreNullFields": "true"}).cast("binary")


def to_record(df: DataFrame, name: str = "name", age: str = "age", sex: str = "sex",
              timestamp: str = "timestamp", keep: Sequence[str] = ()) -> DataFrame:
    """Reorder (name, age, sex, timestamp) tuples into the student record layout, before the columns to ``keep``."""
    return df.select(F.col(name).cast("string").alias("name"),
                     F.col(timestamp).cast("bigint").alias("timestamp"),
                     F.col(sex).cast("string").alias("sex"),
                     F.col(age).cast("int").alias("age"), *keep)
