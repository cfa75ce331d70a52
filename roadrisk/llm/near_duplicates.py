"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A document is the set of its word shingles. Fast similarity sketching throws
every shingle into a hashed bin, round after round, and keeps the smallest
value of each bin, earlier rounds first; later rounds send all shingles to one
given bin, so every coordinate fills even for tiny sets, and the share of equal
coordinates of two sketches concentrates around the Jaccard similarity.

Documents with equal sets form a class, and only its smallest member goes on.
Bands of the sketch form buckets, and every member of a bucket is compared with
the bucket's leader. Two members linked with their leader are in one group already.
If one of them is not, both can only be linked with each other if they differ from
the leader in the same places. So the members left meet on a shared difference, not
on the bucket, and a large group of copies with edits of their own takes a few pairs
per member and not one per pair of members. All proposed pairs are verified on the
full sets.

With 24 bands of 5 coordinates a pair at similarity 0.85 shares a band with
probability above 0.999999. A null or empty text has an empty set and is linked
with nothing. A null ``doc_id`` cannot be linked and its row is left out. Rows
that repeat a ``doc_id`` are all kept as input; they share one result row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.llm.components import connected_components
from roadrisk.llm.staging import staged
from roadrisk.llm.textblocks import mix64, shingles_of, text_blocks, words_of

BANDS, BAND_ROWS = 24, 5
#: Hashes that draw the leaders of buckets.
DRAWS = 6
#: Sketches of pairs at the threshold agree in fewer coordinates than this margin allows about once in 10**6 pairs.
SKETCH_MARGIN = 0.17


def similarity_sketch(items: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Fast similarity sketches, one row of ``size`` values for each item set; sets without items stay at the maximum."""
    n = len(bounds) - 1
    row = np.repeat(np.arange(n), np.diff(bounds))
    sketch = np.full(n * size, np.iinfo(np.uint64).max)
    for i in range(2 * size):
        x = mix64(items + np.uint64((i + 1) * 0xD1342543DE82EF95 % 2**64))
        coordinate = (x >> np.uint64(40)) % np.uint64(size) if i < size else np.uint64(i - size)
        np.minimum.at(sketch, row * size + coordinate.astype(np.int64),
                      np.uint64(i << 40) | (x & np.uint64(2**40 - 1)))
        open_rows = (sketch.reshape(n, size) == np.iinfo(np.uint64).max).any(axis=1)
        keep = open_rows[row]
        if not keep.any():
            break
        items, row = items[keep], row[keep]
    return sketch.reshape(n, size)


def _features(shingle_words: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()),
                        ("set_b", pa.int64()), ("bands", pa.list_(pa.int64())), ("sketch", pa.binary())])

    def run(batches):
        for batch in batches:
            ids = batch.column("doc_id")
            for block in text_blocks(batch.column("text")):
                items, bounds = shingles_of(words_of(block), len(block), shingle_words)
                sketch = similarity_sketch(items, bounds, BANDS * BAND_ROWS)
                folded = np.zeros((len(block), BANDS), np.uint64)
                for k in range(BAND_ROWS):
                    folded = mix64(folded * np.uint64(31) + sketch.reshape(-1, BANDS, BAND_ROWS)[:, :, k])
                sums = [np.concatenate(([0], np.cumsum(mix64(items ^ np.uint64(s)), dtype=np.uint64))).astype(np.uint64)
                        for s in (0x5851F42D4C957F2D, 0x14057B7EF767814F)]
                low = sketch.astype(np.uint16)
                yield pa.RecordBatch.from_arrays([
                    ids.slice(block.first_row, len(block)), pa.array(np.diff(bounds)),
                    *(pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums),
                    pa.ListArray.from_arrays(np.arange(len(block) + 1, dtype=np.int32) * BANDS,
                                             folded.reshape(-1).view(np.int64)),
                    pa.array([x.tobytes() for x in low], pa.binary())], schema=schema)
    return run


def _plausible(min_share: float):
    """Pairs whose sketches agree in enough coordinates to be worth reading both texts."""
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(batch.num_rows, -1)
                    for c in ("sketch_a", "sketch_b"))
            yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(axis=1) >= min_share))
    return run


def _shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """The sorted shingle hashes of each text."""
    sets = []
    for block in text_blocks(texts):
        items, bounds = shingles_of(words_of(block), len(block), shingle_words)
        sets += [items[i:j] for i, j in zip(bounds[:-1], bounds[1:])]
    return sets


def _linked(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both > 0 and 100 * both >= percent * (len(x) + len(y) - both)


def _confirmed(shingle_words: int, percent: int):
    """Pairs whose full shingle sets reach the similarity."""
    def run(batches):
        for batch in batches:
            sides = (_shingle_sets(batch.column(c), shingle_words) for c in ("text_a", "text_b"))
            yield batch.select(["a", "b"]).filter(pa.array([_linked(x, y, percent) for x, y in zip(*sides)], pa.bool_()))
    return run


def _compared(shingle_words: int, percent: int):
    """Members with their leader: whether they are linked, which shingles only one of them has, and the member's set size.

    ``differing`` stays empty for pairs that share no bucket with a third text.
    """
    schema = pa.schema([("leader", pa.int64()), ("doc_id", pa.int64()), ("linked", pa.bool_()),
                        ("differing", pa.list_(pa.int64())), ("size", pa.int64())])

    def run(batches):
        for batch in batches:
            linked, differing, whole = [], [], []
            for x, y, crowded in zip(*(_shingle_sets(batch.column(c), shingle_words) for c in ("text_a", "text_b")),
                                     batch.column("crowded").to_pylist()):
                linked.append(_linked(x, y, percent))
                whole.append(len(y))
                differing.append(np.concatenate([np.setdiff1d(y, x, True), np.setdiff1d(x, y, True)]).view(np.int64)
                                 if crowded else np.zeros(0, np.int64))
            sizes = np.array([len(d) for d in differing], np.int64)
            lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32),
                                             np.concatenate([np.zeros(0, np.int64), *differing]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("leader"), batch.column("doc_id"), pa.array(linked, pa.bool_()), lists,
                 pa.array(whole, pa.int64())], schema=schema)
    return run


def _verified(pairs: DataFrame, reps: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The distinct pairs (a, b) that are linked."""
    size_ok = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    side = {s: reps.select(F.col("doc_id").alias(s), F.col("n_shingles").alias(f"n_{s}"),
                           F.col("sketch").alias(f"sketch_{s}")) for s in "ab"}
    near = (pairs.distinct().join(side["a"], "a").join(side["b"], "b").where(size_ok)
            .select("a", "b", "sketch_a", "sketch_b")
            .mapInArrow(_plausible(percent / 100 - SKETCH_MARGIN), "a long, b long"))
    near = staged(near, "near-pairs")
    texts = {s: docs.select(F.col("doc_id").alias(s), F.col("text").alias(f"text_{s}")) for s in "ab"}
    return staged(near.join(texts["a"], "a").join(texts["b"], "b").select("a", "b", "text_a", "text_b")
                  .mapInArrow(_confirmed(shingle_words, percent), "a long, b long").distinct(), "near-links")


def _share_differences(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of members of one leader and different parts that can be linked by what they share of their differences.

    Linked sets X and Y differ in at most ``c * (|X| + |Y|)`` shingles. They differ in what only one of them does not
    share with the leader, so of their differences dx and dy from it they share at least
    ``(|dx| + |dy| - c * (|X| + |Y|)) / 2``. With differences ordered from rare to frequent, the first shared one
    has at least that many from itself on in both. Pairs of which neither is apart from the leader are in one part.
    """
    c = (100 - percent) / (100 + percent)
    rows = staged(members.select("leader", "doc_id", "part", "size", (F.col("part") != F.col("main")).alias("apart"),
                                 F.size("differing").alias("differences"), F.explode("differing").alias("shingle")),
                  "differences")
    common = (rows.groupBy("leader", "shingle").agg(F.count("*").alias("n"), F.max("apart").alias("open"))
              .where("n > 1 AND open").drop("open"))
    order = Window.partitionBy("leader", "doc_id").orderBy(F.desc("n"), "shingle")
    ranked = (rows.join(common, ["leader", "shingle"]).withColumn("left", F.row_number().over(order))
              .withColumn("spare", F.col("differences") - c * F.col("size")).drop("n", "size", "differences"))
    x = staged(ranked, "ranked-differences")
    y = x.where("apart").select("leader", "shingle", *(F.col(k).alias(f"{k}_y") for k in ("doc_id", "part", "left", "spare")))
    return (x.join(y, ["leader", "shingle"])
            .where((F.col("part") != F.col("part_y")) & (~F.col("apart") | (F.col("doc_id") < F.col("doc_id_y")))
                   & (2 * F.least("left", "left_y") >= F.col("spare") + F.col("spare_y") - 1e-6))
            .select(F.least("doc_id", "doc_id_y").alias("a"), F.greatest("doc_id", "doc_id_y").alias("b")))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked if ``100 * |intersection| >= percent * |union|`` of their shingle sets;
    ``component_id`` is the smallest ``doc_id`` reachable over links, itself included.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    features = staged(docs.mapInArrow(_features(shingle_words), "doc_id long, n_shingles long, set_a long, set_b long,"
                                      " bands array<long>, sketch binary"), "sketches")
    sets = ["n_shingles", "set_a", "set_b"]
    reps = staged(features.where("n_shingles > 0").groupBy(*sets)
                  .agg(F.min("doc_id").alias("doc_id"),
                       F.min_by(F.struct("bands", "sketch"), "doc_id").alias("best")).select(*sets, "doc_id", "best.*"),
                  "sets")
    rows = reps.select("doc_id", F.posexplode("bands").alias("band", "bucket"))
    buckets = rows.groupBy("band", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    rows = staged(rows.join(buckets, ["band", "bucket"]), "buckets")
    # the member that meets most others is the closest to what a group of copies has in common
    meets = rows.groupBy("doc_id").agg(F.sum("n").alias("meets"))
    leaders = (rows.join(meets, "doc_id").groupBy("band", "bucket")
               .agg(F.max_by("doc_id", F.struct("meets", "doc_id")).alias("a")))
    # buckets of two need no direction, so that a pair is compared once
    crowded = F.col("n") > 2
    met = (rows.join(leaders, ["band", "bucket"]).where("doc_id != a")
           .select(F.when(crowded, F.col("a")).otherwise(F.least("a", "doc_id")).alias("leader"),
                   F.when(crowded, F.col("doc_id")).otherwise(F.greatest("a", "doc_id")).alias("doc_id"),
                   crowded.alias("crowded"))
           .groupBy("leader", "doc_id").agg(F.max("crowded").alias("crowded")))
    texts = docs.select("doc_id", "text")
    met = staged(met.join(texts.select(F.col("doc_id").alias("leader"), F.col("text").alias("text_a")), "leader")
                 .join(texts.withColumnRenamed("text", "text_b"), "doc_id")
                 .mapInArrow(_compared(shingle_words, percent), "leader long, doc_id long, linked boolean,"
                             " differing array<long>, size long"), "leader-pairs")
    first = met.where("linked").select(F.col("leader").alias("a"), F.col("doc_id").alias("b"))
    group = connected_components(first, "a", "b")
    parts = (met.where(F.size("differing") > 0)
             .join(group.select(F.col("id").alias("doc_id"), F.col("component_id").alias("part")), "doc_id", "left")
             .join(group.select(F.col("id").alias("leader"), F.col("component_id").alias("main")), "leader", "left")
             .withColumns({"part": F.coalesce("part", "doc_id"), "main": F.coalesce("main", "leader")}))
    second = _verified(_share_differences(parts, percent), reps, docs, shingle_words, percent)
    group = connected_components(first.union(second), "a", "b").withColumnRenamed("id", "first_id")
    classes = (reps.select(*sets, F.col("doc_id").alias("first_id")).join(group, "first_id", "left")
               .select(*sets, F.coalesce("component_id", "first_id").alias("component_id")))
    return (features.groupBy("doc_id").agg(F.max(F.struct(*sets)).alias("s")).select("doc_id", "s.*")
            .join(classes, sets, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
