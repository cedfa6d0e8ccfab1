"""Landed report payloads: JSON text, each an array of objects or a lone object.

Payloads are parsed on the executors with ``from_json`` against a declared
all-string schema, so nothing is collected and every field is read as text.  An
array yields its elements, a lone object one row, ``[]`` nothing; a payload that is a
JSON scalar (or not JSON at all) fails the scan instead of being skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legajo.functions.text import strip_ws
from legajo.sources.headers import normalized_header


def all_text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def scan_payloads(payloads: DataFrame, columns: list[str], payload_col: str = "payload") -> DataFrame:
    """One row per array element (or per lone object) of each payload, fields as text."""
    struct = all_text_schema(columns)
    text = strip_ws(F.col(payload_col))
    is_array = text.startswith("[")
    is_object = text.startswith("{")
    as_array = F.from_json(F.col(payload_col), T.ArrayType(struct), {"mode": "FAILFAST"})
    as_object = F.from_json(F.col(payload_col), struct, {"mode": "FAILFAST"})
    items: Column = (F.when(is_array, as_array)
                     .when(is_object, F.array(as_object))
                     .otherwise(F.raise_error(F.concat(F.lit("report payload is not a JSON array or object: "),
                                                       F.substring(F.col(payload_col), 1, 80))))
                     .cast(T.ArrayType(struct)))
    return payloads.select(F.inline(items)).select(*columns)


def read_json_reports(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Landed payload files (one JSON document per file) read as all-text rows.

    Spark's JSON source parses each file as a stream of tokens: an array yields its
    elements, a lone object one row, ``[]`` nothing.  Every field is declared as text,
    so numbers keep their written form; a scalar document fails the read (FAILFAST).
    """
    return (spark.read.schema(all_text_schema(columns))
            .option("multiLine", "true").option("mode", "FAILFAST")
            .json(path).select(*columns))


# Follows each payload in the list it is parsed in; without it the payload closed that list itself.
_END = '[{"end of payload":""}]'


def payload_objects(payload: Column) -> Column:
    """The JSON objects of a payload, each as a map from raw field name to text.

    An array of objects yields its elements, a lone object one, ``[]`` none.  Anything else is
    null: a scalar, other text, a payload cut short or one with text after its end.  The parser
    stops at the end of a whole value, so the payload is parsed as the first of two list elements,
    and more or fewer than two mean that it is not one value.
    """
    text = strip_ws(payload)
    listed = F.when(text.startswith("["), text).when(text.startswith("{"), F.concat(F.lit("["), text, F.lit("]")))
    parsed = F.from_json(F.concat(F.lit("["), listed, F.lit(f",{_END}]")), "array<array<map<string,string>>>",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    objects = F.get(parsed, F.lit(0))
    one_value = (F.size(parsed) == 2) & (text.startswith("[") | (F.size(objects) == 1))
    return F.when(one_value & ~F.exists(objects, lambda o: o.isNull()), objects)


def unreadable_payloads(landed: DataFrame) -> DataFrame:
    """Landed payloads that give no documents because they are not JSON objects."""
    return landed.filter(payload_objects(F.col("payload")).isNull())


def landed_documents(landed: DataFrame, fields: list[str]) -> DataFrame:
    """One row per document of each readable payload: the payload's other columns, ``orden`` (the
    document's place in it) and the ``fields`` by their normalised names, as text.

    An absent field is null.  Of fields whose names normalise alike the first one counts.
    """
    carried = [c for c in landed.columns if c != "payload"]
    rows = landed.select(*carried, F.posexplode(payload_objects(F.col("payload"))).alias("orden", "_object"))
    named = rows.withColumn("_fields", F.transform(
        F.map_entries("_object"),
        lambda e: F.struct(normalized_header(e["key"]).alias("name"), e["value"].alias("value"))))

    def field(name: str) -> Column:
        return F.get(F.filter("_fields", lambda e: e["name"] == F.lit(name)), F.lit(0))["value"]
    return named.select(*carried, "orden", *[field(name).alias(name) for name in fields])
