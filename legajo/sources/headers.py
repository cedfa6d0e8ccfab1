"""Raw report headers to the lower-case snake-case names the jobs use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters deleted from headers, and the accented letters replaced by plain ones.
DELETED = ".%()°"
ACCENTS = {"á": "a", "é": "e", "í": "i", "ó": "o", "ú": "u", "ñ": "n"}


def normalize_header(name: str) -> str:
    """Lower-case; space and '-' become '_'; '.', '%', '(', ')', '°' are deleted;
    á é í ó ú ñ lose their accent.  No trimming; other characters stay."""
    out = name.lower().replace(" ", "_").replace("-", "_")
    for ch in DELETED:
        out = out.replace(ch, "")
    for src, dst in ACCENTS.items():
        out = out.replace(src, dst)
    return out


def normalized_header(name: Column) -> Column:
    """``normalize_header`` for names held in a column."""
    plain = " -" + "".join(ACCENTS)
    return F.translate(F.lower(name), plain + DELETED, "__" + "".join(ACCENTS.values()))


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column; ``toDF`` avoids quoting names that hold dots."""
    return df.toDF(*[normalize_header(c) for c in df.columns])
