"""Fan-out aware equi-join.

AQE splits join partitions whose *input* is large, but a key with a few
thousand rows on each side can still produce hundreds of millions of output
rows in one task: a heavy user in the item self-join, or a popular item in
the scoring join. ``fanout_join`` measures each key's output size
(left rows x right rows) and spreads hot keys over several tasks by salting:
the left rows of a hot key are hashed into ``b`` buckets and its right rows
are copied into all ``b`` buckets, so every task produces about
``rows_per_task`` rows. Cold keys keep salt 0 and are joined as usual.

The table of hot keys has at most ``total output / rows_per_task`` rows;
Spark's adaptive planner broadcasts it when it is small and shuffles it
otherwise, so no side is broadcast without a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_TASK = 4_000_000


def hot_keys(left: DataFrame, right: DataFrame, on: Sequence[str], rows_per_task: int) -> DataFrame:
    """Keys whose join output exceeds ``rows_per_task``, with their salt fan-out ``_fan``."""
    nl = left.groupBy(*on).agg(F.count(F.lit(1)).alias("_nl"))
    nr = right.groupBy(*on).agg(F.count(F.lit(1)).alias("_nr"))
    fan = F.least(F.ceil(F.col("_nl") * F.col("_nr") / F.lit(rows_per_task)), F.col("_nl"), F.lit(1 << 20))
    return (nl.join(nr, list(on))
            .select(*on, fan.cast("int").alias("_fan"))
            .where(F.col("_fan") > 1))


def fanout_join(left: DataFrame, right: DataFrame, on: Sequence[str], spread: Sequence[str],
                rows_per_task: int | None = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Inner join of ``left`` and ``right`` on ``on`` with hot keys salted.

    ``spread`` names left columns whose hash decides a left row's bucket; it
    should vary within a key (for example the item of a user's rating).
    ``rows_per_task=None`` gives a plain join. The result has the columns of
    both sides, join keys once, and does not depend on the salting.
    """
    on = list(on)
    if rows_per_task is None:
        return left.join(right, on)
    hot = hot_keys(left, right, on, rows_per_task)
    salted_left = (left.join(hot, on, "left")
                   .withColumn("_salt", F.when(F.col("_fan").isNull(), F.lit(0))
                               .otherwise(F.pmod(F.xxhash64(*spread), F.col("_fan")).cast("int")))
                   .drop("_fan"))
    copied_right = (right.join(hot, on, "left")
                    .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_fan"), F.lit(1)) - 1)))
                    .drop("_fan"))
    # the inputs are small next to the output, so their size must not decide the number of join tasks
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = on + ["_salt"]
    return (salted_left.repartition(tasks, *keys)
            .join(copied_right.repartition(tasks, *keys), keys).drop("_salt"))
