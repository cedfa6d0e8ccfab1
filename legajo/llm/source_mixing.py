"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words.  Whole copies of all its documents are certain; for
the rest each document draws a random number, its odds are divided by the odds of its inclusion
probability, and the documents of least ratio are taken (Rosen's Pareto sampling).  Hashes of the
document id take the place of random numbers, so reruns agree.  A document's inclusion probability
grows with the square root of its words: long documents are likelier without crowding out short ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from legajo.llm.tables import read_corpus_table, stored

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"
# Ranks are cut into this many ranges; only the range that holds a source's border is sorted.
RANK_RANGES = 4096
ROUNDS = 4


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to one row for each source (``source``, ``source_size``).

    Sources take the weights in turn, by code point and null last.  The sum of all sizes is shared
    by weight; a target stops at ``max_copies`` times its source's size, and the excess is shared
    again by weight.  With sources in order of cap to weight, those whose cap is below their share
    of what is left form a prefix.  The window holds one row for each source, never documents.
    """
    total = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    turn = ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    capped = F.coalesce(F.sum("cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    ranked = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
              .withColumn("cap", F.col("source_size") * F.lit(float(max_copies)))
              .withColumn("place", F.row_number().over(fill))
              .withColumn("level", (F.sum("source_size").over(total) - capped) / rest))
    is_open = F.col("cap") > F.col("level") * F.col("weight")
    level = F.min(F.when(is_open, F.struct("place", "level"))).over(total)["level"]
    return ranked.select("source", "source_size", F.least("cap", level * F.col("weight")).alias("target"))


def pareto_rank(key: Column, inclusion: Column, seed: int) -> Column:
    """Random odds divided by inclusion odds, squeezed into [0, 1) without changing their order."""
    u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    ratio = (u / (1 - u)) / (inclusion / (1 - inclusion))
    return ratio / (1 + ratio)


def mix_sources(docs: DataFrame, key_col: str = "doc_id", seed: int = 17,
                weights: tuple[float, ...] = SOURCE_WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """How many copies of each document the mix takes.

    ``docs`` has a key, ``source`` and ``size``.  Returns the key, ``source``, ``size``,
    ``source_size``, ``target`` and ``copies`` for every row.  Within a source, documents are taken
    by Pareto rank up to the border where their sizes reach what is still wanted; further rounds
    fill the gap that a long document leaves there with later ones that fit.  At last one document
    that is longer than the gap is taken where that brings the source nearer to its target.  Rows of equal key
    are taken together.  Rows of size 0 get the whole copies only, and an empty table gives none.
    """
    rows = docs.select(key_col, "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    sizes = stored(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.pow("size", F.lit(1.5))).alias("spread")), "source_sizes")
    targets = source_targets(sizes, weights, max_copies)
    targets = stored(_with_source(targets, sizes.select("source", "spread")), "source_targets")
    whole = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size")) + 1e-12), F.lit(0))
    targets = (targets.withColumn("whole", whole.cast("int"))
               .withColumn("gap", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))))
    # Chances that make up the gap when multiplied by the sizes and summed.
    share = F.coalesce(F.try_divide(F.col("gap") * F.sqrt("size"), F.col("spread")), F.lit(0.0))
    inclusion = F.least(F.greatest(share, F.lit(1e-9)), F.lit(1 - 1e-9))
    rows = (_with_source(rows, targets).withColumn("rank", pareto_rank(F.col(key_col), inclusion, seed))
            .withColumn("copies", F.col("whole")).withColumn("taken", F.lit(False)))
    for _ in range(ROUNDS):
        border = stored(_border(rows.filter(~F.col("taken"))), "mix_border")
        rows = _with_source(rows, border).withColumn("gap", F.coalesce("rest", "gap"))
        takes = (~F.col("taken") & F.col("size").between(F.lit(1), F.col("limit"))
                 & ((_rank_range() < F.col("below")) | (F.col("rank") <= F.col("last"))))
        rows = (rows.withColumn("takes", F.coalesce(takes, F.lit(False)))
                .withColumn("copies", F.col("copies") + F.col("takes").cast("int"))
                .withColumn("taken", F.col("taken") | F.col("takes"))
                .drop("takes", "limit", "below", "last", "rest"))
    rows = _with_source(rows, stored(_nearest(rows.filter(~F.col("taken"))), "mix_nearest"))
    takes = ~F.col("taken") & _is_nearer(F.col("size")) & (F.col("rank") == F.col("next"))
    rows = rows.withColumn("copies", F.col("copies") + F.coalesce(takes, F.lit(False)).cast("int"))
    return rows.select(key_col, "source", "size", "source_size", "target", "copies")


def _with_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """Join a table of one row for each source; null is a source too."""
    per_source = per_source.withColumnRenamed("source", "_source")
    return rows.join(per_source, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def _rank_range() -> Column:
    return F.floor(F.col("rank") * RANK_RANGES).cast("int")


def _border(rows: DataFrame) -> DataFrame:
    """How far each source's documents of at most ``gap`` words fit into its gap, by rank.

    Sizes are summed by range of ranks first, so a source of any size sorts only the range that
    holds its border.  Returns ``limit`` (the gap before), ``below`` (ranges taken whole),
    ``last`` (the last rank taken in the border range) and ``rest`` (the gap that stays).
    """
    fit = (rows.filter(F.col("size").between(F.lit(1), F.col("gap")))
           .select("source", "gap", "size", "rank", _rank_range().alias("range")))
    ranges = fit.groupBy("source", "range").agg(F.sum("size").alias("words"), F.max("gap").alias("gap"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
    ranges = ranges.withColumn("upto", upto)
    inside = F.col("upto") <= F.col("gap")
    borders = ranges.groupBy("source").agg(
        F.max("gap").alias("limit"),
        F.coalesce(F.min(F.when(~inside, F.col("range"))), F.lit(RANK_RANGES + 1)).alias("below"),
        F.coalesce(F.max(F.when(inside, F.col("upto"))), F.lit(0)).alias("before"))
    at_border = _with_source(fit, borders).filter(F.col("range") == F.col("below"))
    upto = F.col("before") + F.sum("size").over(
        Window.partitionBy("source").orderBy("rank").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    last = (at_border.withColumn("upto", upto).filter(F.col("upto") <= F.col("gap"))
            .groupBy("source").agg(F.max("rank").alias("last"), F.max("upto").alias("used")))
    return _with_source(borders, last).select(
        "source", "limit", "below", F.coalesce("last", F.lit(-1.0)).alias("last"),
        (F.col("limit") - F.coalesce("used", "before")).alias("rest"))


def _is_nearer(size: Column) -> Column:
    """Whether taking ``size`` more words leaves a source nearer to its target than its gap does."""
    return (size > 0) & (size < 2 * F.col("gap"))


def _nearest(rows: DataFrame) -> DataFrame:
    """Each source's ``next`` rank to take over its target, or within it if no such rank is nearer."""
    words = (rows.filter(_is_nearer(F.col("size"))).groupBy("source", "rank")
             .agg(F.sum("size").alias("words"), F.max("gap").alias("gap")).filter(_is_nearer(F.col("words"))))
    return words.groupBy("source").agg(F.min(F.struct(F.col("words") < F.col("gap"), "rank"))["rank"].alias("next"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document, against its source's target."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document_sizes")
    return mix_sources(sizes).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
