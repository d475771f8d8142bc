"""Joins that stay balanced when one key holds a large share of the rows.

Graphs have hub vertices and streams have hot items: a plain shuffle join sends every row of a hot
key to one task.  ``salted_join`` spreads the rows of each hot key over several salts and copies
the matching row of the other side once per salt, so no task receives more than about
``split_rows`` rows of one key.  Hot keys are found from a table of per-key counts. They
are broadcast only when few enough; beyond that, Spark chooses the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.storage import materialize

# Rows of one key that one task should receive at most, and the most hot keys to broadcast.
DEFAULT_SPLIT_ROWS = 1 << 20
DEFAULT_MAX_HOT = 100_000
# Session setting that overrides DEFAULT_SPLIT_ROWS for every job of the session.
SPLIT_ROWS_CONF = "trisketch.skew.splitRows"


def find_hot_keys(counts: DataFrame, keys: Sequence[str], count_col: str,
                  split_rows: int | None = None, max_hot: int = DEFAULT_MAX_HOT) -> DataFrame | None:
    """Keys with more than ``split_rows`` rows and the number of salts for each, or ``None`` without any.

    The table is stored, and marked for broadcast if it has at most ``max_hot`` keys.

    ``counts`` should itself be stored: it is scanned once for the test and, when hot keys
    exist, once more to store them.
    """
    if split_rows is None:
        split_rows = int(counts.sparkSession.conf.get(SPLIT_ROWS_CONF, str(DEFAULT_SPLIT_ROWS)))
    is_hot = F.col(count_col) > F.lit(split_rows)
    number = counts.agg(F.count_if(is_hot)).first()[0]
    if not number:
        return None
    hot = materialize(counts.where(is_hot)
                      .select(*keys, F.ceil(F.col(count_col) / F.lit(split_rows)).cast("int").alias("_salts")))
    return F.broadcast(hot) if number <= max_hot else hot


def salted_join(big: DataFrame, small: DataFrame, on: Sequence[str], hot: DataFrame | None,
                salt_from: Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``big`` to ``small`` on ``on``, where ``small`` has at most one row per key.

    Rows of ``big`` with a hot key get a salt from a hash of ``salt_from`` (a deterministic
    choice, so a recomputed task sends every row to the same place); the row of ``small`` for that
    key is copied once per salt.  Other keys use salt 0.  ``how`` is ``inner`` or ``left``.
    With ``hot=None`` (no hot key was found) this is a plain join.
    """
    on = list(on)
    if hot is None:
        return big.join(small, on, how)
    big_s = (big.join(hot, on, "left")
             .withColumn("_salt", F.coalesce(F.pmod(F.xxhash64(*salt_from), F.col("_salts")).cast("int"),
                                             F.lit(0)))
             .drop("_salts"))
    small_s = (small.join(hot, on, "left")
               .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
               .drop("_salts"))
    return big_s.join(small_s, [*on, "_salt"], how).drop("_salt")
