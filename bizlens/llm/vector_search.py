"""Nearest-neighbour search with one vantage-point tree per shard.

Each tree halves its shard again and again by the distance to a vantage point.  The
triangle inequality then rules out whole branches.  ``relaxation`` above one rules out
more of them, at the price of missed neighbours; at one the search is exact.

The measure is the inner product.  One more coordinate gives all vectors of a shard the
same length, and then the largest inner product is the smallest distance.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF_ROWS = 128
#: Differences that rounding can make between equal products of a pair of vectors.
ROUNDING = 1e-9
_PAIRS = 1_000_000

_INDEX = "width int, shard int, ids binary, vectors binary, nodes binary"


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """id and vector (doubles) of the rows whose vectors are finite and not zero."""
    vector = F.col(vector_column).cast("array<double>")
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    return table.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False)))


def build_index(vectors: DataFrame, shard_rows: int = 8192) -> DataFrame:
    """A vantage-point tree for each shard of about ``shard_rows`` vectors.

    ``vectors`` has id and vector.  Every row is indexed; vectors of different widths go
    to different shards, as they have no inner product.
    """
    shards = max(1, math.ceil(vectors.count() / shard_rows))
    placed = vectors.select("id", "vector", F.size("vector").alias("width"), _part("id", shards).alias("shard"))
    return placed.groupBy("width", "shard").applyInPandas(_build_tree, _INDEX)


def search(index: DataFrame, queries: DataFrame, k: int = 20, relaxation: float = 1.0,
           block_rows: int = 4096) -> DataFrame:
    """The ``k`` indexed vectors with the largest inner product with each query.

    ``queries`` has id and vector; a vector of the query's own id is no candidate.  Returns
    query_id, rank (from 1), vec_id and score, ties going to the smaller id.  Queries are
    cut into blocks and every block meets every shard in a task of its own, which returns
    ``k`` rows a query.
    """
    blocks = max(1, math.ceil(queries.count() / block_rows))
    cut = queries.select("id", "vector", F.size("vector").alias("width"), _part("id", blocks).alias("block"))
    packed = cut.groupBy("width", "block").applyInPandas(
        _pack, "width int, block int, ids binary, vectors binary")
    shards = index.select(F.col("width").alias("width"), F.col("shard").alias("shard")).distinct()
    trees = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = packed.join(shards, "width")

    def nearest(tree: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if tree.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _search_tree(tree.iloc[0], block.iloc[0], k, relaxation)

    keys = ("width", "shard", "block")
    found = trees.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        nearest, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _part(column: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({
        "width": rows["width"].iloc[:1], "block": rows["block"].iloc[:1],
        "ids": [rows["id"].to_numpy(np.int64).tobytes()],
        "vectors": [_matrix(rows["vector"]).tobytes()]})


#: A node covers the rows from ``start`` to ``end`` of its shard.  Its two children, or
#: none, lie at distances ``low`` to ``high`` from the vector in row ``vantage``.
_NODE = np.dtype([
    ("start", "i8"), ("end", "i8"), ("vantage", "i8"), ("children", "i8", 2),
    ("low", "f8", 2), ("high", "f8", 2)])


def _build_tree(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("id")
    vectors, ids = _matrix(rows["vector"]), rows["id"].to_numpy(np.int64)
    longest = np.square(vectors).sum(axis=1).max()
    order, nodes, todo = np.arange(len(ids)), [], [(0, len(ids), -1, 0)]
    vantages = []
    while todo:
        start, end, parent, side = todo.pop()
        number, node = len(nodes), np.zeros((), _NODE)
        node["start"], node["end"], node["children"] = start, end, -1
        nodes.append(node)
        if parent >= 0:
            nodes[parent]["children"][side] = number
        if end - start <= LEAF_ROWS:
            vantages.append(-1)
            continue
        own = order[start:end]
        vantage = own[0]
        away = _distances(vectors[own], vectors[vantage], longest)
        by_distance = np.argsort(away, kind="stable")
        order[start:end], away = own[by_distance], away[by_distance]
        half = (end - start) // 2
        node["low"], node["high"] = (away[0], away[half]), (away[half - 1], away[-1])
        vantages.append(vantage)
        todo += [(start, start + half, number, 0), (start + half, end, number, 1)]
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    table = np.stack(nodes)
    table["vantage"] = [place[v] if v >= 0 else -1 for v in vantages]
    return pd.DataFrame({
        "width": rows["width"].iloc[:1].to_numpy(), "shard": rows["shard"].iloc[:1].to_numpy(),
        "ids": [ids[order].tobytes()], "vectors": [vectors[order].tobytes()], "nodes": [table.tobytes()]})


def _distances(vectors: np.ndarray, vantage: np.ndarray, longest: float) -> np.ndarray:
    """Distances within a shard after all its vectors got the length of the longest."""
    def missing(x: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(longest - np.square(x).sum(axis=-1), 0))

    products = vectors @ vantage + missing(vectors) * missing(vantage)
    return np.sqrt(np.maximum(2 * (longest - products), 0))


def _search_tree(tree: pd.Series, block: pd.Series, k: int, relaxation: float) -> pd.DataFrame:
    ids, nodes = np.frombuffer(tree["ids"], np.int64), np.frombuffer(tree["nodes"], _NODE)
    query_ids = np.frombuffer(block["ids"], np.int64)
    vectors = np.frombuffer(tree["vectors"]).reshape(len(ids), -1)
    queries = np.frombuffer(block["vectors"]).reshape(len(query_ids), -1)
    longest = np.square(vectors).sum(axis=1).max()
    lengths = np.square(queries).sum(axis=1)
    slack = ROUNDING * (1 + longest + lengths)
    best = _Best(ids, vectors, query_ids, queries, k, slack)

    def to_vantage(node: np.void, asked: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(longest + lengths[asked] - 2 * (queries[asked] @ vectors[node["vantage"]]), 0))

    def limit(asked: np.ndarray) -> np.ndarray:
        """The distance within which a better neighbour must lie."""
        return np.sqrt(np.maximum(longest + lengths[asked] - 2 * best.worst[asked] + 4 * slack[asked], 0))

    # Each query first looks into the leaf nearest to it, for a bound that prunes well.
    home = np.zeros(len(query_ids), np.int64)
    todo = [(0, np.arange(len(query_ids)))]
    while todo:
        number, asked = todo.pop()
        node = nodes[number]
        home[asked] = number
        if node["vantage"] < 0:
            best.look(node, asked)
        else:
            far = to_vantage(node, asked) > node["low"][1]
            todo += [(node["children"][s], asked[far == s]) for s in (0, 1) if (far == s).any()]
    best.settle()

    todo = [(0, np.arange(len(query_ids)), np.zeros(len(query_ids)))]
    while todo:
        number, asked, bound = todo.pop()
        node = nodes[number]
        near = relaxation * bound <= limit(asked)
        asked, bound = asked[near], bound[near]
        if not len(asked):
            continue
        if node["vantage"] < 0:
            best.look(node, asked[home[asked] != number])
            continue
        away = to_vantage(node, asked)
        for side in (1, 0):
            gap = np.maximum(node["low"][side] - away, away - node["high"][side])
            todo.append((node["children"][side], asked, np.maximum(bound, gap)))
    best.settle()
    return best.rows()


class _Best:
    """The ``k`` best candidates so far of each query."""

    def __init__(self, ids, vectors, query_ids, queries, k, slack):
        self._ids, self._vectors, self._query_ids, self._queries = ids, vectors, query_ids, queries
        self._k, self._slack = k, slack
        self._kept = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        self._new, self._size = [], 0
        self.worst = np.full(len(query_ids), -np.inf)

    def look(self, node: np.void, asked: np.ndarray) -> None:
        """Note the node's rows that may be among the best of the queries ``asked``."""
        for at in range(0, len(asked), 1024):
            own = asked[at:at + 1024]
            products = self._queries[own] @ self._vectors[node["start"]:node["end"]].T
            row, column = np.nonzero(products >= (self.worst[own] - self._slack[own])[:, None])
            self._new.append((own[row], column + node["start"]))
            self._size += len(row)
            if self._size > _PAIRS:
                self.settle()

    def settle(self) -> None:
        """Score what was noted and keep the best."""
        parts = [self._kept]
        for query, row in self._new:
            other = self._query_ids[query] != self._ids[row]
            query, row = query[other], row[other]
            for at in range(0, len(query), 1 << 16):
                q, r = query[at:at + (1 << 16)], row[at:at + (1 << 16)]
                # Summed row by row, so that equal vectors have equal scores.
                parts.append((q, r, (self._queries[q] * self._vectors[r]).sum(axis=1)))
        self._new, self._size = [], 0
        query, row, score = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.lexsort((self._ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        keep = rank < self._k
        last = rank == self._k - 1
        self.worst[query[last]] = score[last]
        self._kept = query[keep], row[keep], score[keep]

    def rows(self) -> pd.DataFrame:
        query, row, score = self._kept
        return pd.DataFrame({"query_id": self._query_ids[query], "vec_id": self._ids[row], "score": score})
