"""Near-duplicate embeddings by lattice hashing.

Several random projections map a unit vector to eight dimensions each, where the
nearest point of the E8 lattice names its cell. A vector is stored in its own cell
and looked up there and in the neighbouring cells closest to it, so a close pair
is missed only if every table separates it by more than that. Pairs that meet are
verified by their cosine in double precision.

Only vectors with equal labels are compared. Identical vectors with one label form
a class, which is compared once and counted with its size, so thousands of copies
cost one lookup. Vectors that are null, zero or hold null or non-finite components,
and vectors without a label, are linked with nothing and still get their row. A null
``vec_id`` has no row; repeated rows of one ``vec_id`` count as one vector.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.components import connected_components
from roadrisk.llm.staging import staged
from roadrisk.llm.textblocks import mix64

#: At cosine 0.98 in 64 dimensions one table joins a pair with probability 0.68, so 8 tables miss one in 8,000.
TABLES, PROBES, SCALE = 8, 4, 8.0


def _shortest() -> np.ndarray:
    """The 240 shortest lattice vectors: steps to the neighbouring cells."""
    steps = []
    for i, j in combinations(range(8), 2):
        for a, b in product((1.0, -1.0), repeat=2):
            step = np.zeros(8)
            step[[i, j]] = a, b
            steps.append(step)
    return np.array(steps + [s for s in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0])


def _even_integers(x: np.ndarray) -> np.ndarray:
    """Nearest integer point with an even sum: round, and if the sum is odd round the worst coordinate the other way."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(x - near)[odd].argmax(axis=1)
    near[odd, worst] += np.where(x[odd, worst] >= near[odd, worst], 1, -1)
    return near


def nearest_cell(x: np.ndarray) -> np.ndarray:
    """Nearest E8 point of each row: the better of the even integer points and their copy shifted by one half."""
    whole, half = _even_integers(x), _even_integers(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1))[:, None], whole, half)


def _cell_names(cells: np.ndarray) -> np.ndarray:
    name = np.zeros(cells.shape[:-1], np.uint64)
    for k in range(8):
        name = mix64(name * np.uint64(31) + (2 * cells[..., k]).astype(np.int64).view(np.uint64))
    return name.view(np.int64)


def _cells(tables: int, probes: int, scale: float):
    """For each vector and table its own cell and the cells to look in, own cell first."""
    steps = _shortest()

    def run(batches):
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                x = rows.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)
                x = x / np.linalg.norm(x, axis=1, keepdims=True)
                random = np.random.default_rng(int(size))
                for table in range(tables):
                    axes = np.linalg.qr(random.normal(size=(max(int(size), 8), 8)))[0][:int(size)]
                    y = x @ axes * scale
                    own = nearest_cell(y)
                    order = np.argsort(-((y - own) @ steps.T), axis=1, kind="stable")[:, :probes]
                    look = np.concatenate([own[:, None], own[:, None] + steps[order]], axis=1)
                    names = _cell_names(look)
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("id"), rows.column("label"), pa.array(np.full(len(x), table, np.int32)),
                         pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * (probes + 1), names.reshape(-1))],
                        ["id", "label", "table", "cells"])
    return run


def _close(cosine: float):
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                a, b = (batch.column(c) for c in ("vector_a", "vector_b"))
                ends = np.cumsum([0, *batch.column("size").to_pylist()])[:-1]
                x, y = (v.flatten().to_numpy(zero_copy_only=False) for v in (a, b))
                dot, xx, yy = (np.add.reduceat(p, ends) for p in (x * y, x * x, y * y))
                yield batch.select(["a", "b"]).filter(pa.array(dot >= cosine * np.sqrt(xx) * np.sqrt(yy)))
    return run


def embedding_duplicates(vectors: DataFrame, cosine: float = 0.98, tables: int = TABLES, probes: int = PROBES,
                         scale: float = SCALE) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    ``n_links`` counts the other vectors with the same label at ``cosine`` or more;
    ``component_id`` is the smallest ``vec_id`` reachable over links, itself included.
    """
    vectors = (vectors.where("vec_id is not null").groupBy(F.col("vec_id").cast("long").alias("vec_id"))
               .agg(F.max(F.struct("label", F.col("embedding").cast("array<double>").alias("vector"))).alias("v"))
               .select("vec_id", "v.*"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    # scaled by the largest component, squares neither overflow nor vanish
    largest = F.array_max(F.transform("vector", F.abs))
    classes = staged(vectors.where(usable).withColumn("vector", F.transform("vector", lambda x: x / largest))
                     .groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"))
                     .withColumn("size", F.size("vector")), "vectors")
    cells = staged(classes.select("id", "label", "size", "vector").mapInArrow(
        _cells(tables, probes, scale), f"id long, label {classes.schema['label'].dataType.simpleString()}, table int,"
        " cells array<long>"), "cells")
    stored = cells.select("label", "table", F.col("cells")[0].alias("cell"), F.col("id").alias("x"))
    sought = cells.select("label", "table", F.explode("cells").alias("cell"), F.col("id").alias("y"))
    pairs = (stored.join(sought, ["label", "table", "cell"]).where("x != y")
             .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    side = {s: classes.select(F.col("id").alias(s), F.col("vector").alias(f"vector_{s}"), F.col("size").alias(f"size_{s}"))
            for s in "ab"}
    links = staged(pairs.join(side["a"], "a").join(side["b"], "b").where("size_a = size_b")
                   .select("a", "b", F.col("size_a").alias("size"), "vector_a", "vector_b")
                   .mapInArrow(_close(cosine), "a long, b long"), "vector-links")
    sizes = classes.select("id", "n")
    beside = (links.select(F.col("a").alias("first"), F.col("b").alias("id"))
              .union(links.select(F.col("b").alias("first"), F.col("a").alias("id")))
              .join(sizes, "id").groupBy("first").agg(F.sum("n").alias("beside")))
    group = connected_components(links, "a", "b").withColumnRenamed("id", "first")
    found = (classes.select("label", "vector", "n", F.col("id").alias("first")).join(beside, "first", "left")
             .join(group, "first", "left")
             .select("first", (F.col("n") - 1 + F.coalesce("beside", F.lit(0))).alias("n_links"),
                     F.coalesce("component_id", "first").alias("component_id"), "label", "vector"))
    scaled = F.when(usable, F.transform("vector", lambda x: x / largest))
    return (vectors.select("vec_id", "label", scaled.alias("vector")).join(found, ["label", "vector"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
