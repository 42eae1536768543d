"""Dense, gap-free sequence ids in key order without a single-partition window.

A global ``row_number()`` moves every row into one task. Instead the distinct keys are
range-partitioned (Spark samples split points, so partitions are balanced whatever the
key distribution), numbered inside their partition, and shifted by the number of keys
in earlier partitions -- a distributed running count (see ``running_sum``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refaudit.operators.running import running_sum

# Keys per range partition the numbering aims for.
KEYS_PER_PARTITION = 2_000_000


def dense_sequence_ids(df: DataFrame, key: str, id_col: str = "sequence_id") -> DataFrame:
    """Number the distinct non-null values of ``key`` 1..n in ascending order.

    Strings order by UTF-8 bytes. Returns ``(key, id_col)``, one row per distinct key.
    The distinct keys are checkpointed once; their count sizes the partitioning.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct().checkpoint(eager=True)
    n = keys.count()
    parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(n / KEYS_PER_PARTITION), 1)
    numbered = running_sum(keys, [], [F.col(key)], F.lit(1), id_col, num_partitions=parts)
    return numbered.select(key, F.col(id_col).cast("long").alias(id_col))
