"""Code dictionaries: decode coded columns to labels, rule by rule.

A dictionary lives in ``code_lists`` as ``(dictionary, client, code, label)`` rows,
keyed on the folded code (white space stripped, accents dropped, case kept).  A
dictionary whose size is checked to be small (code lists hold a few hundred codes)
becomes a literal map evaluated inside whole-stage codegen, so decoding fourteen
columns costs no join and no exchange; a larger one is decoded by a left join
against it, broadcast after its size check, so no report row is shuffled either way.  When two codes fold alike, the one already in folded form wins, then the
greater code: a plain 'N1' beats 'Ñ1'.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legajo.functions.text import fold_accents
from legajo.operators.dimensions import broadcast_if_small

log = logging.getLogger(__name__)
DICTIONARY_BROADCAST_ROWS = 1_000_000
# Dictionaries up to this many codes are inlined as literal maps; a map lookup scans its
# keys, so longer dictionaries are decoded by a broadcast hash join instead.
MAP_LITERAL_ENTRIES = 64
# Code lists up to this many entries are fetched once and broadcast from the driver.
LOCAL_DICTIONARY_ENTRIES = 50_000
ON_MISS = ("keep", "none", "error")


@dataclass(frozen=True)
class MappingRule:
    """Decode ``column`` with ``dictionary``.

    ``normalize`` folds both sides before comparing; ``on_miss`` is ``keep`` (the
    original value), ``none`` (null) or ``error`` (fail the job).  Null counts as a
    miss.  The result replaces ``column`` unless ``target`` names a new column.
    """
    column: str
    dictionary: str
    normalize: bool = True
    on_miss: str = "keep"
    target: str | None = None

    def __post_init__(self):
        if self.on_miss not in ON_MISS:
            raise ValueError(f"on_miss must be one of {ON_MISS}, not {self.on_miss!r}")


# The fourteen coded contract columns and their dictionaries, in the order they apply.
CONTRACT_RULES: tuple[MappingRule, ...] = (
    MappingRule("comuna", "comunas"),
    MappingRule("comuna_celebracion", "comunas"),
    MappingRule("faena_comuna", "comunas"),
    MappingRule("rem_periodo_pago", "rem_periodo_pago"),
    MappingRule("rem_forma_pago", "rem_forma_pago"),
    MappingRule("grat_forma_pago", "grat_forma_pago"),
    MappingRule("rem_afp", "rem_afp"),
    MappingRule("rem_anticipo", "rem_anticipo"),
    MappingRule("rem_salud", "rem_salud"),
    MappingRule("tipo_jornada", "tipo_jornada"),
    MappingRule("turnos", "turnos"),
    MappingRule("tipo_contrato", "tipo_contrato"),
    MappingRule("categoria_contrato", "categoria_contrato"),
    MappingRule("afecto_a", "afecto_a"),
)


def dictionary_entries(code_lists: DataFrame, dictionaries, normalize: bool) -> DataFrame:
    """``(dictionary, key, label)``, one label per key; keys folded when ``normalize``."""
    rows = code_lists.filter(F.col("dictionary").isin(list(dictionaries)))
    key: Column = fold_accents(F.col("code")) if normalize else F.col("code")
    rows = rows.withColumn("key", key).filter(F.col("key").isNotNull())
    preference = F.struct((F.col("code") == F.col("key")).alias("canonical"), F.col("code"))
    return rows.groupBy("dictionary", "key").agg(F.max_by("label", preference).alias("label"))


def _decoded(rule: MappingRule, value: Column, label: Column) -> Column:
    if rule.on_miss == "keep":
        return F.when(label.isNotNull(), label).otherwise(value)
    if rule.on_miss == "none":
        return label
    return F.when(label.isNull(), F.raise_error(
        F.concat(F.lit(f"no code in dictionary {rule.dictionary} for {rule.column}: "),
                 F.coalesce(value, F.lit("null"))))).otherwise(label).cast("string")


def _decode_with_join(df: DataFrame, rule: MappingRule, entries: DataFrame, n: int) -> DataFrame:
    key_col, label_col = f"_dk{n}", f"_dl{n}"
    side = (entries.filter(F.col("dictionary") == F.lit(rule.dictionary))
            .select(F.col("key").alias(key_col), F.col("label").alias(label_col)))
    value = F.col(rule.column)
    probe = fold_accents(value) if rule.normalize else value
    joined = df.join(side, probe == F.col(key_col), "left")
    return (joined.withColumn(rule.target or rule.column, _decoded(rule, value, F.col(label_col)))
            .drop(key_col, label_col))


def fetch_small(entries: DataFrame, max_entries: int = LOCAL_DICTIONARY_ENTRIES) -> list | None:
    """All dictionary entries when there are at most ``max_entries``, else None.

    At most ``max_entries + 1`` rows are fetched, so an unexpectedly large dictionary
    costs a bounded read before it is joined as a distributed table instead.
    """
    rows = entries.limit(max_entries + 1).collect()
    return rows if len(rows) <= max_entries else None


def _lookups(spark, rows: list) -> tuple[dict[str, Column], DataFrame | None]:
    """Literal maps for short dictionaries and one local (broadcast) table for the rest."""
    by_dict: dict[str, list] = {}
    for r in rows:
        by_dict.setdefault(r["dictionary"], []).append((r["key"], r["label"]))
    maps = {d: F.create_map(*[F.lit(x) for kv in pairs for x in kv])
            for d, pairs in by_dict.items() if len(pairs) <= MAP_LITERAL_ENTRIES}
    long_rows = [(d, k, v) for d, pairs in by_dict.items() if d not in maps for k, v in pairs]
    table = (F.broadcast(spark.createDataFrame(long_rows, "dictionary string, key string, label string"))
             if long_rows else None)
    return maps, table


@dataclass
class Lookups:
    """Decoding lookups built once from the code lists: literal maps for short
    dictionaries and a broadcast table for the others, per folding mode."""
    maps: dict
    joins: dict

    @classmethod
    def build(cls, code_lists: DataFrame, rules: tuple[MappingRule, ...] = CONTRACT_RULES) -> "Lookups":
        maps: dict[bool, dict[str, Column]] = {}
        joins: dict[bool, DataFrame | None] = {}
        for normalize in {r.normalize for r in rules}:
            names = {r.dictionary for r in rules if r.normalize == normalize}
            entries = dictionary_entries(code_lists, names, normalize)
            rows = fetch_small(entries)
            if rows is None:
                maps[normalize] = {}
                joins[normalize] = broadcast_if_small(entries, DICTIONARY_BROADCAST_ROWS)
            else:
                maps[normalize], joins[normalize] = _lookups(code_lists.sparkSession, rows)
        return cls(maps, joins)


def apply_mapping_rules(df: DataFrame, code_lists: DataFrame,
                        rules: tuple[MappingRule, ...] = CONTRACT_RULES,
                        skipped: list[str] | None = None,
                        lookups: Lookups | None = None) -> DataFrame:
    """Apply ``rules`` in order, so a later rule sees an earlier rule's result.

    Rules whose column is absent are skipped (and named in ``skipped`` when given).
    ``lookups`` built once with ``Lookups.build`` can be shared by several calls.
    """
    present = [r for r in rules if r.column in df.columns]
    for r in rules:
        if r.column not in df.columns:
            log.info("mapping rule skipped, column %s is absent", r.column)
            if skipped is not None:
                skipped.append(r.column)
    if not present:
        return df
    if lookups is None or any(r.normalize not in lookups.maps for r in present):
        lookups = Lookups.build(code_lists, tuple(present))
    out = df
    for n, rule in enumerate(present):
        mapping = lookups.maps[rule.normalize].get(rule.dictionary)
        value = F.col(rule.column)
        join_side = lookups.joins.get(rule.normalize)
        if mapping is not None:
            probe = fold_accents(value) if rule.normalize else value
            out = out.withColumn(rule.target or rule.column,
                                 _decoded(rule, value, F.try_element_at(mapping, probe)))
        elif join_side is not None:
            out = _decode_with_join(out, rule, join_side, n)
        else:
            out = out.withColumn(rule.target or rule.column,
                                 _decoded(rule, value, F.lit(None).cast("string")))
    return out
