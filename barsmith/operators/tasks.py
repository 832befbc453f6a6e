"""Shuffles whose tasks keep their size: a larger table makes more of them."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Bytes of a table that one task sorts or groups.
TASK_BYTES = 8 << 20


def tasks_for(df: DataFrame, task_bytes: int) -> int | None:
    """How many tasks share ``df`` out at ``task_bytes`` each; None if adaptive execution can do it.

    That is so for a small table, which it shares out among the cores. It would give every
    task a larger share of a larger table, since it never makes more tasks than the session's
    shuffle partitions.
    """
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    tasks = -(-size // task_bytes)
    unknown = tasks > 1 << 20            # rows that come from no file count as endless
    return None if unknown or tasks <= df.sparkSession.sparkContext.defaultParallelism else tasks


def deal(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partitions a large ``df`` by ``keys`` for the window or aggregate that follows; a small one is left as it is."""
    tasks = tasks_for(df, TASK_BYTES)
    return df if tasks is None else df.repartition(tasks, *keys)
