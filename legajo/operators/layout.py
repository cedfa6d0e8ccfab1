"""Column layouts: projections, renames, superseded columns and stamped constants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_strict(df: DataFrame, columns: list[str]) -> DataFrame:
    """Ordered projection; a missing column fails the plan."""
    return df.select(*columns)


def project_present(df: DataFrame, layout: list[str], extra: list[str] = ()) -> DataFrame:
    """The layout's columns that exist, in layout order (then ``extra``)."""
    return df.select(*[c for c in layout if c in df.columns], *extra)


def project_padded(df: DataFrame, layout: dict[str, str]) -> DataFrame:
    """Every layout column in order; absent ones are added as typed nulls."""
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c)
                       for c, t in layout.items()])


def rename_columns(df: DataFrame, mapping: dict[str, str], upper: bool = False) -> DataFrame:
    """Rename by ``mapping`` (absent names ignored); optionally upper-case every header
    first (``mapping`` then uses the upper-cased names)."""
    if upper:
        df = df.toDF(*[c.upper() for c in df.columns])
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def drop_superseded(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop the columns another source supplies (absent ones ignored)."""
    return df.drop(*[c for c in columns if c in df.columns])


def stamp_constants(df: DataFrame, constants: dict[str, object]) -> DataFrame:
    """Add or overwrite columns with constant values (Columns are used as given)."""
    return df.withColumns({k: v if isinstance(v, Column) else F.lit(v) for k, v in constants.items()})
