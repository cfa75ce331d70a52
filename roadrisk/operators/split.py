"""Exact time-ordered train / validation / test split without a single-partition sort.

Rows are ordered by the raw publish-date text (byte order, null first), ties
by ``ingest_seq``; the first floor(0.7 n) rows are train, the next
floor(0.15 n) validation and the rest test.

A global ``row_number`` would pull every row into one task. Instead the
order key is made total by a per-row id taken right after the scan, only the
narrow key columns are range-sorted and checkpointed (so partition contents
are stable), per-partition counts locate the two boundary rows, and every
row is labelled by comparing its key with the two boundary keys. Hot keys
(for example many null dates) are spread over partitions, because the id
makes every key distinct.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLITS = ("train", "validation", "test")
_UID = "_row_uid"


def split_sizes(n: int, train_ratio: float = 0.7, val_ratio: float = 0.15) -> tuple[int, int, int]:
    """Exact split sizes; cut points in double precision (90 rows give 62, 13, 15)."""
    n_train = int(math.floor(train_ratio * n))
    n_val = int(math.floor(val_ratio * n))
    return n_train, n_val, n - n_train - n_val


def _order_key(text: Column, seq: Column, uid: Column) -> Column:
    return F.struct(
        text.isNotNull().cast("int").alias("k0"),
        F.coalesce(text, F.lit("")).alias("k1"),
        seq.alias("k2"),
        uid.alias("k3"),
    )


def _key_literal(row) -> Column:
    return F.struct(F.lit(row["k0"]).cast("int").alias("k0"), F.lit(row["k1"]).alias("k1"),
                    F.lit(row["k2"]).cast("bigint").alias("k2"), F.lit(row["k3"]).cast("bigint").alias("k3"))


def _rows_at_ranks(keys: DataFrame, ranks: list[int]) -> dict[int, object]:
    """Key structs at the given 0-based global ranks of a checkpointed, range-sorted key table."""
    tagged = keys.select("key", F.spark_partition_id().alias("pid"),
                         F.monotonically_increasing_id().alias("mid"))
    counts = {r["pid"]: r["n"] for r in tagged.groupBy("pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = {}, 0
    for pid in sorted(counts):
        offsets[pid] = running
        running += counts[pid]
    wanted = []
    for rank in ranks:
        for pid in sorted(counts):
            if offsets[pid] <= rank < offsets[pid] + counts[pid]:
                local = rank - offsets[pid]
                wanted.append((rank, pid, local))
                break
    if not wanted:
        return {}
    cond = None
    for _, pid, local in wanted:
        hit = (F.col("pid") == pid) & ((F.col("mid") - F.shiftleft(F.col("pid").cast("bigint"), 33)) == local)
        cond = hit if cond is None else (cond | hit)
    found = tagged.where(cond).select("pid", (F.col("mid") - F.shiftleft(F.col("pid").cast("bigint"), 33))
                                      .alias("local"), "key").collect()
    by_pos = {(r["pid"], r["local"]): r["key"] for r in found}
    return {rank: by_pos[(pid, local)] for rank, pid, local in wanted}


def assign_split(raw: DataFrame, order_col: str = "published_date", seq_col: str = "ingest_seq",
                 train_ratio: float = 0.7, val_ratio: float = 0.15) -> DataFrame:
    """Add a ``split`` column to every raw row (repeats included).

    ``raw`` should be a file scan (or another input with deterministic
    partitioning), because the per-row tie-breaking id is taken from it.
    """
    keyed = raw.withColumn(_UID, F.monotonically_increasing_id())
    key = _order_key(F.col(order_col), F.col(seq_col), F.col(_UID))
    n = keyed.count()
    n_train, n_val, _ = split_sizes(n, train_ratio, val_ratio)
    ranks = [r for r in (n_train, n_train + n_val) if r < n]
    bounds: dict[int, object] = {}
    if ranks:
        sorted_keys = keyed.select(key.alias("key")).orderBy("key").checkpoint(eager=True)
        bounds = _rows_at_ranks(sorted_keys, ranks)
    label = F.lit("test")
    if n_train + n_val in bounds:
        label = F.when(key < _key_literal(bounds[n_train + n_val]), F.lit("validation")).otherwise(label)
    else:
        label = F.lit("validation")
    if n_train in bounds:
        label = F.when(key < _key_literal(bounds[n_train]), F.lit("train")).otherwise(label)
    else:
        label = F.lit("train")
    return keyed.withColumn("split", label).drop(_UID)
