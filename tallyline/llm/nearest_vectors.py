"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut in half and each half gets its own codebook, so that two small
codebooks span ``codes`` x ``codes`` cells.  A query visits cells in order of the
summed distance of its halves to the two centroids, which a heap gives without
sorting all cells, until the cells hold a certain share of all vectors.  That share
follows from the data: sampled queries tell how far their true neighbours lie, which
is near for vectors in clusters and far for vectors without structure.  The vectors of
visited cells are ranked by exact cosine.

Equal vectors are one entry that carries its smallest ids, and they share one
query, so copies cost nothing.  Cells are grouped by their first centroid into
shards; a shard is cut into blocks of bounded size on both sides.  Queries of one block
lie close together, and a vector only meets the blocks that visit its cell.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from tallyline.llm.shipping import ship_package
from tallyline.llm.texts import per_text
from tallyline.operators.joins import checked_broadcast, materialised
from tallyline.operators.ordinal import row_ordinal
from tallyline.session import working_dir
from tallyline.sources.tables import read_table

#: Centroids of each half: at least, and at most for large tables.
CODES, MOST_CODES = 32, 512
#: Vectors for each pair of centroids from which on codebooks grow with the table.
VECTORS_PER_CELL = 1000
#: Vectors that the codebooks are learned from, at most.
SAMPLE_VECTORS = 20_000
#: Share of the true neighbours that queries should find, and sampled queries that tell
#: how many vectors they must visit for it.
RECALL = 0.96
SAMPLE_QUERIES = 256
#: Distinct vectors and queries that are compared at a time.
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 2048
_ROUNDS = 15


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((rows ** 2).sum(1)[:, None] - 2 * rows @ centres.T + (centres ** 2).sum(1)).clip(0)


def codebook(rows: np.ndarray, codes: int) -> np.ndarray:
    """Centroids of ``rows`` by k-means, started from evenly spaced rows."""
    centres = rows[np.linspace(0, len(rows) - 1, min(codes, len(rows))).astype(int)]
    for _ in range(_ROUNDS):
        nearest = _distances(rows, centres).argmin(1)
        centres = np.array([rows[nearest == c].mean(0) if (nearest == c).any() else centres[c]
                            for c in range(len(centres))])
    return centres


def _halves(vectors: list) -> tuple[np.ndarray, np.ndarray]:
    rows = np.array([np.asarray(v, float) for v in vectors])
    rows = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    return rows[:, :rows.shape[1] // 2], rows[:, rows.shape[1] // 2:]


def share_to_visit(sample: list, books: list[np.ndarray], k: int, recall: float) -> float:
    """Share of all vectors that queries must visit to find ``recall`` of their ``k`` nearest.

    Measured within the sample.  In the whole table neighbours lie closer, so the share
    found there is rather higher.
    """
    if len(sample) < 2:
        return 1.0
    halves = _halves(sample)
    asking = np.unique(np.linspace(0, len(sample) - 1, SAMPLE_QUERIES).astype(int))
    near = sum(half[asking] @ half.T for half in halves)
    near[np.arange(len(asking)), asking] = -np.inf
    k = min(k, len(sample) - 1)
    nearest = np.argpartition(-near, k - 1, axis=1)[:, :k]
    # Cells are visited by their distance, so each vector has that of its cell.
    far = sum(_distances(half[asking], book)[:, _distances(half, book).argmin(1)] for half, book in zip(halves, books))
    shares = [(row <= row[n]).mean() for row, at in zip(far, nearest) for n in at]
    return float(np.quantile(shares, recall, method="higher"))


def visited_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> list[tuple[int, int]]:
    """Centroid pairs by rising sum of ``first`` and ``second``, the distances to
    each centroid, until their ``sizes`` add up to ``wanted``."""
    one, two = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    a, b = first[one].tolist(), second[two].tolist()
    heap, cells, found = [(a[0] + b[0], 0, 0)], [], 0
    while heap and found < wanted:
        _, i, j = heappop(heap)
        cell = int(one[i]), int(two[j])
        if sizes[cell]:
            cells.append(cell)
            found += int(sizes[cell])
        if j + 1 < len(b):
            heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heappush(heap, (a[i + 1] + b[0], i + 1, 0))
    return cells


def _usable(vector: Column) -> Column:
    x = vector.cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(x, lambda v: v != 0), F.lit(False))


def _top(df: DataFrame, by: list[str], order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each group; tasks keep only ``k`` of a group each
    before rows are exchanged."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def _compare(k: int):
    """Rank a block of vectors for a block of queries that visit its shard."""
    def run(key, queries: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        out = {"query": [], "ids": [], "score": []}
        if len(queries) and len(entries):
            rows = np.array([np.asarray(v, float) for v in entries["vector"]])
            lengths = np.sqrt((rows * rows).sum(1))
            second = entries["second"].to_numpy()
            for query, vector, cells in zip(queries["query"], queries["vector"], queries["cells"]):
                at = np.flatnonzero(np.isin(second, cells))
                vector = np.asarray(vector, float)
                near = rows[at] @ vector / lengths[at]
                if len(at) > 4 * k:  # a few more than needed, since the exact order comes below
                    at = at[np.argpartition(-near, 2 * k)[:2 * k]]
                exact = (rows[at] * vector).sum(1) / (lengths[at] * np.sqrt((vector * vector).sum()))
                for i in np.argsort(-exact, kind="stable")[:k]:
                    out["query"].append(query)
                    out["ids"].append(entries["ids"].iat[at[i]])
                    out["score"].append(float(exact[i]))
        return pd.DataFrame(out)

    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                    vector: str = "embedding", codes: int | None = None, recall: float = RECALL) -> DataFrame:
    """``query_id``, ``rank`` (from 1), the neighbour's id and ``score``.

    For each row where ``is_query`` holds: the ``k`` other rows of highest
    cosine among those found, ties to the smaller id; fewer if there are fewer
    rows.  About ``recall`` of the true neighbours are found.  ``codes`` is the number of
    centroids of each half; by default it grows with the table.  Vectors that are NULL, empty, zero or hold NULL or non-finite
    components take no part, nor do rows without an id or with another number
    of components than most.  Rows that repeat an id count once.
    """
    spark = vectors.sparkSession
    working_dir(spark), ship_package(spark)
    rows = vectors.select(vectors[id_col].cast("bigint").alias("id"), vectors[vector].alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & _usable(F.col("vector")))
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (sizes["n"] if sizes else 0))

    # One entry per distinct vector, with the smallest ids that could be asked for.
    smallest = _top(rows.groupBy("vector", "id").agg(F.max("asks").alias("asks")), ["vector"], ["id"], k + 1)
    entries = (smallest.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
               .withColumn("entry", F.col("ids")[0]).checkpoint())
    count = entries.count()
    if not count:
        return spark.createDataFrame([], f"query_id bigint, rank int, {id_col} bigint, score double")
    codes = codes or int(min(max(CODES, (count / VECTORS_PER_CELL) ** 0.5), MOST_CODES))
    sample = (entries.select("vector", "entry").orderBy(F.xxhash64("entry")).limit(SAMPLE_VECTORS)
              .toPandas().sort_values("entry")["vector"].tolist())
    books = [codebook(half, codes) for half in _halves(sample)]

    def code(batch: list) -> list:
        if not batch:
            return [[], []]
        return [_distances(half, book).argmin(1) for half, book in zip(_halves(batch), books)]

    coded = per_text(entries.withColumn("_v", F.col("vector")), code,
                     [StructField("first", IntegerType()), StructField("second", IntegerType())],
                     "_v", ["entry", "ids", "vector"]).checkpoint()
    cell_sizes = np.zeros((codes, codes), np.int64)
    for r in coded.groupBy("first", "second").count().collect():  # at most codes x codes rows
        cell_sizes[r["first"], r["second"]] = r["count"]
    wanted = max(int(np.ceil(share_to_visit(sample, books, k, recall) * count)), 20 * k)

    asked = rows.where("asks").select("vector", "id").distinct()
    asking = (asked.groupBy("vector").agg(F.min("id").alias("query")).checkpoint())
    visit = ArrayType(StructType([StructField("first", IntegerType()),
                                  StructField("cells", ArrayType(IntegerType()))]))

    def plan(batch: list) -> list:
        if not batch:
            return [[], []]
        out, homes = [], []
        for a, b in zip(*[_distances(half, book) for half, book in zip(_halves(batch), books)]):
            shards: dict[int, list[int]] = {}
            cells = visited_cells(a, b, cell_sizes, wanted)
            for i, j in cells:
                shards.setdefault(i, []).append(j)
            homes.append(cells[0][0] * codes + cells[0][1])
            out.append([{"first": i, "cells": js} for i, js in shards.items()])
        return [out, homes]

    blocks = F.array(*[F.lit(int(-(-n // BLOCK_VECTORS) or 1)) for n in cell_sizes.sum(1)])
    planned = per_text(asking.withColumn("_v", F.col("vector")), plan,
                       [StructField("visits", visit), StructField("home", IntegerType())],
                       "_v", ["query", "vector"]).checkpoint()
    # Queries with the same nearest cell visit much the same cells, so they share a block.
    numbered = row_ordinal(planned.select("home", "query"), ["home", "query"], "at")
    visits = materialised(planned.join(numbered.select("query", "at"), "query").select(
        "query", "vector", F.floor(F.col("at") / BLOCK_QUERIES).cast("int").alias("qb"), F.inline("visits")))
    visiting = visits.select(F.col("qb").alias("block"), "first", F.explode("cells").alias("second")).distinct()
    visits = visits.select("*", F.explode(F.sequence(F.lit(0), blocks[F.col("first")] - 1)).alias("eb"))
    shards = (coded.withColumn("eb", F.pmod(F.xxhash64("entry"), blocks[F.col("first")]).cast("int"))
              .join(checked_broadcast(visiting), ["first", "second"]).withColumnRenamed("block", "qb"))
    key = ["first", "eb", "qb"]
    found = visits.groupBy(*key).cogroup(shards.groupBy(*key)).applyInPandas(
        _compare(k + 1), StructType([StructField("query", LongType()), StructField("ids", ArrayType(LongType())),
                                     StructField("score", DoubleType())]))
    # One neighbour more than asked for, since one may be the asking row itself.
    best = _top(found.select("query", "score", F.explode("ids").alias("near")),
                ["query"], [F.desc("score"), "near"], k + 1)
    answers = best.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("rank", "near", "score"))).alias("near"))
    own = asked.join(asking, "vector").select("id", "query").join(answers, "query")
    others = F.slice(F.filter("near", lambda n: n["near"] != F.col("id")), 1, k)
    return (own.select(F.col("id").alias("query_id"), F.posexplode(others).alias("at", "n"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("n.near").alias(id_col), "n.score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
