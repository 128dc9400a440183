"""Left joins on a low-cardinality key whose right side grows with the data.

Joining seat-periods to all polls of their period has four distinct keys: a plain
sort-merge join would run in four tasks. The left side (seats x periods) is bounded by
the geography, so when its measured row count is under ``max_broadcast_rows`` it is
broadcast and the large side streams past it; otherwise both sides are salted so each
key spreads over ``salt`` tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.session import ensure_checkpoint_dir

MAX_BROADCAST_ROWS = 2_000_000


def fanout_left_join(left: DataFrame, right: DataFrame, key: Sequence[str], right_id: str,
                     max_broadcast_rows: int = MAX_BROADCAST_ROWS, salt: int = 64) -> DataFrame:
    """Every left row once per matching right row; once with nulls when none match.

    The left side is read three times (its size, the matches, the misses), so it is
    checkpointed once to the shared folder and never recomputed.
    """
    key = list(key)
    right_cols = [c for c in right.columns if c not in key]
    ensure_checkpoint_dir(left.sparkSession)
    left = left.checkpoint(eager=True)
    n_left = left.count()
    if n_left <= max_broadcast_rows:
        # A right row is small but becomes many, so the rows are spread over tasks first.
        tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        matched = right.repartition(tasks, right_id).join(F.broadcast(left), key)
    else:
        salted_right = right.withColumn("_salt", (F.xxhash64(F.col(right_id)) % salt + salt) % salt)
        salted_left = left.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))))
        matched = salted_right.join(salted_left, [*key, "_salt"]).drop("_salt")
    keys_with_match = right.select(*key).distinct()
    unmatched = left.join(keys_with_match, key, "left_anti")
    for c in right_cols:
        unmatched = unmatched.withColumn(c, F.lit(None).cast(right.schema[c].dataType))
    return matched.select(*left.columns, *right_cols).unionByName(unmatched.select(*left.columns, *right_cols))
