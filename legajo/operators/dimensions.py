"""Small dimension tables: broadcast only after their size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legajo.session import reliable_checkpoint

# Rows a derived dimension may hold before it is joined by shuffle instead of broadcast.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when it holds at most ``max_rows`` rows; otherwise checkpoint it
    and let the join shuffle.

    Meant for derived tables whose size Spark cannot estimate statically, such as one
    flag per client computed from a large report.  At most ``max_rows + 1`` rows are
    fetched: within the limit they become a local relation that is broadcast (the
    rows live with the plan, so no executor loss can lose them, and an empty result
    lets Catalyst drop the join altogether).  Beyond it the table is checkpointed to
    the shared checkpoint folder and joined by shuffle (sort-merge, split by AQE when
    skewed).
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) <= max_rows:
        return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
    return reliable_checkpoint(df)
