"""Each document beside the one that follows it in the order of ids.

Documents meet in blocks of ids, and the first one of each block also visits
the block before, as the follower of its last document. So texts are shuffled
once and are never sorted as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keytally.llm.storage import materialize
from keytally.operators.ordered import previous_values, sorted_parts

BLOCK_IDS = 2048


def with_next(docs: DataFrame, columns: Sequence[str], id_column: str = "doc_id") -> DataFrame:
    """``id_column`` and ``columns`` of each row, and as ``next_<column>`` those of the next row.

    Rows follow each other by ascending numeric id, those sharing an id by
    their other ``columns``. After the last row comes the first, so a single
    row follows itself. A row with a NULL id has no place in this order: it
    is returned with NULLs as its next values and follows no other row.
    """
    home = F.floor(F.col(id_column) / BLOCK_IDS).alias("home")
    placed = docs.where(F.col(id_column).isNotNull())
    blocks = sorted_parts(placed.groupBy(home).agg(F.min(id_column).alias("first")), ["home"])
    last = blocks.agg(F.max("home")).scalar()
    visited = F.coalesce("before", last).alias("visited")
    visits = materialize(previous_values(blocks, [], {"before": "home"}).select("first", visited), "visits")

    placed = placed.select(id_column, *columns, home).join(visits, F.col(id_column) == F.col("first"), "left")
    where = F.posexplode(F.array_compact(F.array("home", "visited"))).alias("visits", "block")
    by_id = Window.partitionBy("block").orderBy("visits", id_column, *columns)
    following = {f"next_{c}": F.lead(c).over(by_id) for c in columns}
    placed = placed.select(id_column, *columns, where).withColumns(following).where("visits = 0").drop("visits", "block")
    unplaced = docs.where(F.col(id_column).isNull()).select(id_column, *columns)
    return placed.unionByName(unplaced, allowMissingColumns=True)
