"""Nearest neighbours by cosine, with a tree of k-means clusters.

The tree is fitted on a bounded sample, and every vector goes to one of its
leaves. A query walks the tree best branch first: a priority queue holds all
branches seen so far by their similarity to the query, and the most similar is
opened next. How many leaves a query visits is calibrated on the sample, where
the true neighbours are known. Queries and vectors then meet branch by branch,
in blocks of bounded size, and a query is compared there with the leaves that
it visits.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import read_table, store

#: Vectors that the tree and the number of visits are fitted on, at most.
SAMPLE_VECTORS = 16_000
BRANCHES = 8
#: Sample vectors in a leaf, at most.
LEAF_VECTORS = 160
#: Part of the true neighbours in the sample that the visited leaves must hold.
CALIBRATED_RECALL = 0.97
#: Vectors of a branch that one task compares with queries.
BLOCK_VECTORS = 4000


@dataclass
class Node:
    centre: np.ndarray
    children: list[Node]
    leaf: int = -1
    first_leaf: int = 0


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _k_means(vectors: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Cluster numbers after a few rounds of spherical k-means."""
    centres = vectors[rng.choice(len(vectors), k, replace=False)]
    for _ in range(10):
        nearest = (vectors @ centres.T).argmax(axis=1)
        for c in range(k):
            if len(own := vectors[nearest == c]) and (length := np.linalg.norm(total := own.sum(axis=0))) > 0:
                centres[c] = total / length
    return (vectors @ centres.T).argmax(axis=1)


class ClusterTree:
    def __init__(self, sample: np.ndarray, seed: int = 5) -> None:
        """``sample``: unit vectors, one a row; may be empty."""
        self.leaves = 0
        self._rng = np.random.default_rng(seed)
        self.root = self._grow(sample)
        self.visits = self._calibrate(sample) if len(sample) else 1

    def _grow(self, vectors: np.ndarray) -> Node:
        node = Node(vectors.mean(axis=0) if len(vectors) else np.zeros(0), [], first_leaf=self.leaves)
        if len(vectors) > LEAF_VECTORS:
            cluster = _k_means(vectors, BRANCHES, self._rng)
            parts = [vectors[cluster == c] for c in range(BRANCHES)]
            parts = [p for p in parts if len(p)]
            if len(parts) > 1:
                node.children = [self._grow(p) for p in parts]
                return node
        node.leaf = self.leaves
        self.leaves += 1
        return node

    def leaf_of(self, vector: np.ndarray) -> int:
        node = self.root
        while node.children:
            node = max(node.children, key=lambda child: float(child.centre @ vector))
        return node.leaf

    def branches(self) -> np.ndarray:
        """The branch at the root that each leaf belongs to."""
        firsts = [child.first_leaf for child in self.root.children] or [0]
        return np.searchsorted(firsts, np.arange(self.leaves), side="right") - 1

    def visit(self, vector: np.ndarray) -> Iterator[int]:
        """Leaves from the most promising on."""
        queue, pushed = [(0.0, 0, self.root)], 0
        while queue:
            node = heapq.heappop(queue)[2]
            if not node.children:
                yield node.leaf
            for child in node.children:
                pushed += 1
                heapq.heappush(queue, (-float(child.centre @ vector), pushed, child))

    def _calibrate(self, sample: np.ndarray, nearest: int = 5) -> int:
        """Widen the visits until they hold enough of the neighbours of some sample vectors."""
        queries = self._rng.choice(len(sample), min(300, len(sample)), replace=False)
        leaves = np.array([self.leaf_of(v) for v in sample])
        places = []
        for q in queries:
            similar = sample @ sample[q]
            similar[q] = -2
            order = {leaf: i for i, leaf in enumerate(self.visit(sample[q]))}
            places += [order[leaves[i]] for i in np.argpartition(-similar, min(nearest, len(sample) - 1))[:nearest] if i != q]
        return int(np.quantile(places, CALIBRATED_RECALL, method="higher")) + 1 if places else 1


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """Each row times a power of two, so that no product of tiny or huge components is lost."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Rounded once from a longer type, so that vectors in the same direction score the same."""
    vectors, query = vectors.astype(np.longdouble), query.astype(np.longdouble)
    lengths = np.sqrt((vectors * vectors).sum(axis=1) * (query * query).sum())
    return ((vectors * query).sum(axis=1) / lengths).astype(np.float64)


def _vectors(column: pa.Array) -> np.ndarray:
    """Vectors by row, scaled."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if not len(column):
        return values.reshape(0, 0)
    return _scaled(values.reshape(len(column), -1))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score: the ``nearest`` rows of ``vectors`` found for each row of ``queries``.

    Both have vec_id and embedding. Score is the cosine in double precision;
    equal scores go by vec_id. A query is not its own neighbour. Rows without
    a vec_id and vectors that are null, zero, or hold null or non-finite
    components take no part; nor do vectors of another length than most.
    Repeated rows count once.
    """
    vectors, queries = _sound(vectors), _sound(queries)
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("embedding").collect()
    lengths = [len(r.embedding) for r in rows]
    length = max(set(lengths), key=lengths.count) if lengths else 0
    sample = np.array([r.embedding for r in rows if len(r.embedding) == length], np.float64)
    tree = vectors.sparkSession.sparkContext.broadcast(ClusterTree(_unit(_scaled(sample)) if len(sample) else sample))
    vectors, queries = (df.where(F.size("embedding") == length) for df in (vectors, queries))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [tree.value.leaf_of(v) for v in _unit(_vectors(batch["embedding"]))]
            yield pa.RecordBatch.from_arrays([pa.array(leaves, pa.int32()), *batch.columns], ["leaf", *batch.schema.names])

    placed = store(vectors.mapInArrow(place, "leaf int, vec_id long, embedding array<double>"), "leaves")
    sizes = {r.leaf: r["count"] for r in placed.groupBy("leaf").count().collect()}  # as many rows as the tree has leaves
    branches = tree.value.branches()
    blocks = {b: int(-(-sum(n for leaf, n in sizes.items() if branches[leaf] == b) // BLOCK_VECTORS)) for b in map(int, {branches[leaf] for leaf in sizes})}

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, leaves = [], []
            for i, vector in enumerate(_unit(_vectors(batch["embedding"]))):
                seen, visited = 0, []
                for leaf in tree.value.visit(vector):
                    visited.append(leaf)
                    seen += sizes.get(leaf, 0)
                    if len(visited) >= tree.value.visits and seen > 2 * nearest:
                        break
                for branch in {int(b) for b in branches[visited]}:
                    own = [leaf for leaf in visited if branches[leaf] == branch]
                    cells += [(branch, block, i) for block in range(blocks.get(branch, 0))]
                    leaves += [own] * blocks.get(branch, 0)
            branch, block, row = np.array(cells, np.int32).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(branch), pa.array(block), pa.array(leaves, pa.list_(pa.int32())), *(c.take(pa.array(row)) for c in batch.columns)],
                ["branch", "block", "leaves", *batch.schema.names],
            )

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            left = left.sort_by("leaf")
            all_ids, query_ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
            starts = np.searchsorted(left["leaf"].to_numpy(), np.arange(tree.value.leaves + 1))
            own, asked = _vectors(left["embedding"].combine_chunks()), _vectors(right["embedding"].combine_chunks())
            all_units = _unit(own)
            for query_id, query, leaves in zip(query_ids, asked, right["leaves"].to_pylist(), strict=True):
                rows = np.concatenate([np.arange(starts[leaf], starts[leaf + 1]) for leaf in leaves])
                if not len(rows):
                    continue
                ids = all_ids[rows]
                rough = all_units[rows] @ _unit(query)
                rough[ids == query_id] = -2
                least = np.partition(rough, -nearest)[-nearest] if len(rough) > nearest else -1.5
                near = np.flatnonzero((rough >= least - 1e-9) & (rough > -1.5))
                exact = _cosines(own[rows[near]], query)
                order = np.lexsort((ids[near], -exact))[:nearest]
                found += [(query_id, ids[near[i]], exact[i]) for i in order]
        query, vec, score = zip(*found, strict=True) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(vec, pa.int64()), "score": pa.array(score, pa.float64())})

    n_blocks = F.create_map(*(F.lit(x) for pair in blocks.items() for x in pair)) if blocks else F.create_map(F.lit(0), F.lit(1))
    branch_of = F.array(*map(F.lit, branches.tolist()))
    cells = placed.withColumn("branch", F.get(branch_of, F.col("leaf")).cast("int"))
    cells = cells.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.element_at(n_blocks, F.col("branch"))).cast("int"))
    routed = queries.mapInArrow(route, "branch int, block int, leaves array<int>, vec_id long, embedding array<double>")
    found = cells.groupBy("branch", "block").cogroup(routed.groupBy("branch", "block")).applyInArrow(compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def _sound(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).dropDuplicates(["vec_id"])


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector of ``embeddings``."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))
