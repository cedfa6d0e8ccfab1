"""Worker tax IDs in the reports that look like a typing error in one of the employee master."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legajo.functions.text import has_check_digit, normalize_rut
from legajo.sources.tables import Tables


def _neighbour_keys(text: Column) -> Column:
    """The text itself and every text that dropping one of its characters gives."""
    n = F.length(text)
    dropped = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                          lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, n)))
    return F.array_distinct(F.concat(F.array(text), dropped))


def one_error_apart(a: Column, b: Column) -> Column:
    """Whether one replaced, inserted or dropped character, or a swap of two neighbours, turns ``a``
    into ``b``; false for equal texts."""
    n = F.length(a)
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
        F.substring(a, i + 2, n)) == b)
    distance = F.levenshtein(a, b)
    return (distance == 1) | ((distance == 2) & (n == F.length(b)) & swapped)


def build_misspelled_ruts(reported: DataFrame, employees: DataFrame) -> DataFrame:
    """Pairs of a reported rut that the master lacks and a master rut one typing error away.

    Texts one error apart share a key: one of them, or what is left when each drops a character.  A
    key is shared only by texts one insertion away from it, so no key grows with the data.

    Both joins are sort-merge joins: each rut has a key per character, which Spark's size estimate leaves out, so it
    would broadcast the keys of a large master.
    """
    counts = (reported.select(normalize_rut(F.col("rut")).alias("rut")).filter(F.col("rut").isNotNull())
              .groupBy("rut").agg(F.count(F.lit(1)).alias("filas")))
    master = employees.select(normalize_rut(F.col("rut_dv")).alias("rut_maestro")).filter(F.col("rut_maestro").isNotNull()).distinct()
    unknown = counts.join(master.hint("merge"), F.col("rut") == F.col("rut_maestro"), "left_anti")
    pairs = (unknown.withColumn("_key", F.explode(_neighbour_keys(F.col("rut"))))
             .join(master.withColumn("_key", F.explode(_neighbour_keys(F.col("rut_maestro")))).hint("merge"), "_key")
             .filter(one_error_apart(F.col("rut"), F.col("rut_maestro")))
             .select("rut", "rut_maestro", "filas").distinct())
    return pairs.withColumn("digito_correcto", has_check_digit(F.col("rut")))


def misspelled_worker_ruts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ruts of five reports that are one typing error away from a rut of the employee master."""
    t = Tables(spark, tables_dir)
    reported = t.contracts.select(F.col("rut_trabajador").alias("rut"))
    for report in (t.terminations, t.signatures, t.folder, t.attendance):
        reported = reported.unionByName(report.select("rut"))
    return build_misspelled_ruts(reported, t.employees)
