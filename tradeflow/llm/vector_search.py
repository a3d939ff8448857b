"""Exact top-k search by inner product in a paged M-tree.

The largest inner product becomes a nearest neighbour in a metric space when
every vector gets one more component that brings all to the same length. The
tree's top level is a bounded number of routing vectors; each region below is
split into pages that fit in memory. A page is a small M-tree of its own: leaf
nodes with covering radii and every entry's distance to its parent.

A query enters only the regions that may hold one of its results, and visits a
page's nodes best first. The triangle inequality over stored parent distances
rules out nodes and vectors before any distance to them is computed.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

PAGE_ROWS = 16_384
MOST_REGIONS = 256
_LEAF_ROWS = 256
_QUERY_BLOCK = 16_384

# Distances are compared with this relative slack; scores are exact integers.
_SLACK = 1e-9


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with the component that brings their squared length to ``longest``."""
    real = vectors.astype(np.float64)
    missing = np.maximum(0.0, longest - (real * real).sum(axis=1))
    return np.hstack([real, np.sqrt(missing)[:, None]])


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squares = (left * left).sum(axis=1)[:, None] + (right * right).sum(axis=1) - 2 * left @ right.T
    return np.sqrt(np.maximum(0.0, squares))


@dataclass
class Page:
    """A two-level M-tree over ``vectors``, the entries of leaf ``i`` being
    ``first[i]`` to ``first[i + 1]``."""

    ids: np.ndarray
    vectors: np.ndarray
    root: np.ndarray
    centres: np.ndarray
    first: np.ndarray
    to_root: np.ndarray  # distance of each centre to the root
    radius: np.ndarray  # covering radius of each leaf
    to_centre: np.ndarray  # distance of each vector to its leaf's centre
    longest: float

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, longest: float) -> Page:
        points = _lifted(vectors, longest)
        leaves = max(1, len(ids) // _LEAF_ROWS)
        centres = points[np.linspace(0, len(ids) - 1, leaves).astype(int)]
        away = _distances(points, centres)
        leaf = away.argmin(axis=1)
        order = np.argsort(leaf, kind="stable")
        near = away[np.arange(len(ids)), leaf]
        radius = np.zeros(leaves)
        np.maximum.at(radius, leaf, near)
        root = points.mean(axis=0)
        return cls(
            ids[order], vectors[order], root, centres, np.searchsorted(leaf[order], np.arange(leaves + 1)),
            _distances(centres, root[None])[:, 0], radius, near[order], longest,
        )

    def search(self, query_id: int, query: np.ndarray, k: int, least: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k`` vectors other than the query's own.
        Scores below ``least`` may be left out."""
        point = np.append(query.astype(np.float64), 0.0)
        size = float(point @ point) + self.longest
        slack = _SLACK * size + 1e-6

        def reach(score: float | None) -> float:
            """The distance within which a vector has at least this score."""
            return np.inf if score is None else np.sqrt(max(0.0, size - 2 * float(score)) + slack)

        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        limit = reach(least)
        from_root = np.sqrt(((point - self.root) ** 2).sum())
        # A bound from stored distances only; the true distance comes later.
        guess = np.maximum(0.0, np.abs(from_root - self.to_root) - self.radius)
        queue = [(g, 0, i) for i, g in enumerate(guess.tolist()) if self.first[i] < self.first[i + 1]]
        heapq.heapify(queue)
        while queue:
            bound, measured, leaf = heapq.heappop(queue)
            if bound > limit:
                break
            if not measured:
                away = np.sqrt(((point - self.centres[leaf]) ** 2).sum())
                heapq.heappush(queue, (max(0.0, away - self.radius[leaf]), away + 1.0, leaf))
                continue
            a, b = self.first[leaf], self.first[leaf + 1]
            some = a + np.flatnonzero(np.abs(measured - 1.0 - self.to_centre[a:b]) <= limit + 1e-6)
            some = some[self.ids[some] != query_id]
            ids = np.concatenate([ids, self.ids[some]])
            scores = np.concatenate([scores, self.vectors[some] @ query])
            order = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[order], scores[order]
            if len(ids) == k:
                limit = min(limit, reach(scores[-1]))
        return ids, scores


def top_inner_products(
    vectors: DataFrame, is_query: str, k: int = 10, identifier: str = "vec_id", vector: str = "vector",
    page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k``
    largest inner products of every row for which the SQL condition ``is_query``
    holds, against all rows but those with its own id; ties go to the smaller id.

    ``vector`` is an array of whole numbers; scores must fit in 64 bits. Shorter
    vectors count as filled up with zeros. Null vectors and rows without an id
    take no part. Repeated candidates are separate results; a repeated query is
    answered once per row with the same results counted once. Without queries or
    candidates the result is empty.
    """
    rows = stored(
        vectors.where(F.col(vector).isNotNull() & F.col(identifier).isNotNull()).select(
            F.col(identifier).cast("long").alias("id"),
            F.col(vector).cast("array<bigint>").alias("v"),
            F.coalesce(F.expr(is_query), F.lit(False)).alias("asks"),
        )
    )
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    count, width, longest, asking = rows.agg(
        F.count(F.lit(1)), F.max(F.size("v")), F.max(square), F.count_if("asks")
    ).first()
    width, longest = width or 0, longest or 0.0
    regions = max(k + 1, min(MOST_REGIONS, -(-count // page_rows)))
    # A bounded number of routing vectors, drawn by a seeded hash.
    chosen = rows.select("id", "v").orderBy(F.xxhash64(F.lit(7), "id"), "id").limit(regions).toArrow()
    routing_ids, routing = chosen["id"].to_numpy(), _matrix(chosen["v"], width)
    centres = _lifted(routing, longest)

    def assign(batches):
        for batch in batches:
            away = _distances(_lifted(_matrix(batch.column(1), width), longest), centres)
            region = away.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(region), pa.array(away.min(axis=1))], ["id", "v", "region", "away"]
            )

    placed = stored(rows.select("id", "v").mapInArrow(assign, "id long, v array<bigint>, region long, away double"))
    sizes = {r["region"]: r for r in placed.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.max("away").alias("far")).collect()}
    pages = {region: -(-r["n"] // page_rows) for region, r in sizes.items()}
    present = np.array(sorted(sizes), np.int64)
    radii = np.array([sizes[r]["far"] for r in present.tolist()])
    blocks = max(1, -(-asking // _QUERY_BLOCK))

    def enter(batches):
        """Send each query to the pages of the regions that it cannot rule out."""
        for batch in batches:
            out = []
            ids, found = batch.column(0).to_numpy(), _matrix(batch.column(1), width)
            points = np.hstack([found.astype(np.float64), np.zeros((len(found), 1))])
            away = _distances(points, centres[present]) if len(found) else np.zeros((0, len(present)))
            for i, query in enumerate(found):
                scores = np.sort((routing @ query)[routing_ids != ids[i]])[::-1]
                least = int(scores[k - 1]) if len(scores) >= k else None
                size = float(points[i] @ points[i]) + longest
                limit = np.inf if least is None else np.sqrt(max(0.0, size - 2.0 * least) + _SLACK * size + 1e-6)
                for region in present[away[i] - radii <= limit + 1e-6].tolist():
                    for page in range(pages[region]):
                        out.append((region, page, int(ids[i]) // 100 % blocks, i, least))
            regions_, pages_, blocks_, which, least_ = zip(*out) if out else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(regions_, pa.int64()), pa.array(pages_, pa.int64()), pa.array(blocks_, pa.int64()),
                    batch.column(0).take(pa.array(which, pa.int64())), batch.column(1).take(pa.array(which, pa.int64())),
                    pa.array(least_, pa.int64()),
                ],
                ["region", "page", "block", "id", "v", "least"],
            )

    queries = rows.where("asks").dropDuplicates(["id", "v"]).select("id", "v").mapInArrow(
        enter, "region long, page long, block long, id long, v array<bigint>, least long"
    )
    of_region = F.create_map(*[F.lit(x).cast("long") for pair in pages.items() for x in pair]) if pages else F.lit(None)
    entries = placed.select(
        "region",
        (F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), of_region[F.col("region")]) if pages else F.lit(0).cast("long")).alias("page"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
        "id",
        "v",
    )

    def search(held: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if held.num_rows and asked.num_rows:
            page = Page.build(held["id"].to_numpy(), _matrix(held["v"], width), longest)
            for i, query, least in zip(asked["id"].to_pylist(), _matrix(asked["v"], width), asked["least"].to_pylist()):
                ids, scores = page.search(i, query, k, least)
                out += [(i, a, b) for a, b in zip(ids.tolist(), scores.tolist())]
        columns = zip(*out) if out else ((),) * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    keys = ["region", "page", "block"]
    found = entries.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int"), F.col("vec_id"), "score")
    )


def nearest_vectors_job(spark, source_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    embeddings = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    real = F.transform("embedding", lambda x: x.cast("double"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.when(~odd, F.transform(real, lambda x: F.floor(x * 1024)))
    return top_inner_products(embeddings.select("vec_id", whole.alias("vector")), "vec_id % 100 = 0")
