"""Near-duplicate embeddings by product quantisation.

Unit vectors are filed under the nearest of a few coarse centroids and stored as codes of
their residuals, one code per subspace.  A query probes every list in which a vector of the
least cosine with it can be expected, by how widely the vectors spread.  Sums of table look-ups approximate its cosine with the members; as
each member knows its coding error, no member that could reach the limit is passed over.
Those that remain are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.components import connected_components, local_roots
from fareflow.llm.tables import hash_place, read_table, written

LEAST_COSINE = 0.95
#: Distinct vectors the index is fitted on, at most about so many.
SAMPLE = 20_000
#: The lists grow with the square root of the vectors, from the first number to the second.
LISTS = 128, 5000
SUBSPACES = 16
CODES = 256
#: Linked vectors part along the line between two centroids by fewer standard deviations.
PROBE_DEVIATIONS = 4
#: Members or queries of one list that a task takes at once.
BLOCK = 4096


def _centres(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Means of ``count`` clusters at most (k-means from evenly spaced points)."""
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _nearest(points, centres)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _parts(points: np.ndarray, centres: np.ndarray) -> list[np.ndarray]:
    """``points`` in parts whose table of distances to all centres stays small."""
    return np.array_split(points, len(points) * len(centres) // 5_000_000 + 1)


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    lengths = (centres ** 2).sum(axis=1) / 2
    return np.concatenate([np.argmax(some @ centres.T - lengths, axis=1) for some in _parts(points, centres)])


@dataclass
class ProductIndex:
    """Coarse centroids and the codebook of each subspace of the residuals.

    ``spread`` is the standard deviation of residuals along their widest direction, as a
    part of their length.
    """

    coarse: np.ndarray
    subspaces: list[np.ndarray]
    codebooks: list[np.ndarray]
    spread: float

    @classmethod
    def fit(cls, vectors: np.ndarray, lists: int) -> ProductIndex:
        coarse = _centres(vectors, lists)
        residuals = vectors - coarse[_nearest(vectors, coarse)]
        subspaces = np.array_split(np.arange(vectors.shape[1]), min(SUBSPACES, vectors.shape[1]))
        variances = np.linalg.eigvalsh(residuals.T @ residuals)
        spread = np.sqrt(variances[-1] / variances.sum()) if variances.sum() > 0 else 1.0
        return cls(coarse, subspaces, [_centres(residuals[:, part], CODES) for part in subspaces], float(spread))

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and coding error of each vector."""
        lists = _nearest(vectors, self.coarse)
        residuals = vectors - self.coarse[lists]
        codes = np.stack([_nearest(residuals[:, part], book)
                          for part, book in zip(self.subspaces, self.codebooks)], axis=1)
        for place, (part, book) in enumerate(zip(self.subspaces, self.codebooks)):
            residuals[:, part] -= book[codes[:, place]]
        return lists, codes.astype(np.uint8), np.linalg.norm(residuals, axis=1)

    def probes(self, vectors: np.ndarray, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
        """(vector, list) for every list to search for each vector.

        A linked vector is at most ``reach`` away, and its part along any one direction is
        that times ``spread`` on average.  Where it can cross the plane between the own
        centroid and another, the other's list is searched too.
        """
        reach = np.sqrt(2 - 2 * least_cosine) * min(1.0, PROBE_DEVIATIONS * self.spread)
        lengths = (self.coarse ** 2).sum(axis=1)
        found, first = [], 0
        for some in _parts(vectors, self.coarse):
            near = some @ self.coarse.T - lengths / 2
            own = near.argmax(axis=1)
            apart = lengths[own][:, None] + lengths - 2 * self.coarse[own] @ self.coarse.T
            behind = near[np.arange(len(some)), own][:, None] - near
            rows, lists = np.nonzero(behind <= reach * np.sqrt(np.maximum(apart, 0)) + 1e-9)
            found.append((rows + first, lists))
            first += len(some)
        return tuple(map(np.concatenate, zip(*found)))

    def approximate(self, queries: np.ndarray, which: int, codes: np.ndarray) -> np.ndarray:
        """Inner products of queries with the coded members of list ``which``."""
        total = np.repeat((self.coarse[which] @ queries.T)[None, :], len(codes), axis=0)
        for place, (part, book) in enumerate(zip(self.subspaces, self.codebooks)):
            total += np.take(book @ queries[:, part].T, codes[:, place], axis=0)
        return total.T


def _unit(column: pa.Array | pd.Series) -> np.ndarray:
    values = column.to_pandas() if isinstance(column, pa.Array) else column
    vectors = np.stack(values.to_numpy()).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def similar_vectors(embeddings: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row.

    Two vectors are linked if their cosine, in double precision, is ``least_cosine`` or
    more.  component_id is the smallest vec_id reachable; kept marks that vector.  Equal
    vectors are searched once and counted as often as they occur.  A vector that is null,
    empty or zero, or holds null or non-finite components, links with nothing.  All other
    vectors have one length.  Columns besides vec_id and embedding are ignored.
    """
    rows = embeddings.select("vec_id", "embedding", F.expr(
        "coalesce(forall(embedding, x -> x is not null and not isnan(x) and "
        "abs(cast(x as double)) < double('infinity')) and exists(embedding, x -> x <> 0), false)")
        .alias("usable"))
    distinct = written(rows.where("usable").groupBy("embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    count = distinct.count()
    unlinked = rows.where("not usable").select(
        "vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"),
        F.lit(True).alias("kept"))
    if not count:
        return unlinked
    sample = distinct.where(hash_place("id") < SAMPLE / count).orderBy("id")
    index = ProductIndex.fit(_unit(sample.select("embedding").toPandas()["embedding"]),
                             int(min(max(count ** 0.5 / 2, LISTS[0]), LISTS[1])))
    found = _searched(distinct, index, least_cosine)
    groups = connected_components(found.where("n_links is null").select(F.col("id").alias("a"), "other")
                                  .withColumnRenamed("other", "b"))
    links = found.where("n_links is not null").groupBy("id").agg(F.sum("n_links").alias("n_links"))
    described = (distinct.join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
                 .select("embedding", F.expr("coalesce(n_links, copies) - 1").alias("n_links"),
                         F.coalesce("component", "id").alias("component_id")))
    return rows.where("usable").join(described, "embedding").select(
        "vec_id", "n_links", "component_id", F.expr("vec_id = component_id").alias("kept")
    ).unionByName(unlinked)


def _searched(distinct: DataFrame, index: ProductIndex, least_cosine: float) -> DataFrame:
    """Rows (id, n_links, null) that count each vector's links, itself included, in one block,
    and rows (id, null, other) that connect the linked vectors of a block."""
    spark = distinct.sparkSession
    shared = spark.sparkContext.broadcast(index)

    def filed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lists, codes, errors = shared.value.encode(_unit(batch.column("embedding")))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(lists.astype(np.int32)),
                     pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(errors)],
                    [*batch.schema.names, "list", "codes", "error"])

    def probing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                places, lists = shared.value.probes(_unit(batch.column("embedding")), least_cosine)
                yield pa.RecordBatch.from_arrays(
                    [*batch.take(pa.array(places)).columns, pa.array(lists.astype(np.int32))],
                    [*batch.schema.names, "list"])

    fields = f"embedding {distinct.schema['embedding'].dataType.simpleString()}, id bigint, "
    narrow = distinct.select("embedding", F.col("id").cast("bigint").alias("id"), "copies")
    members = written(narrow.mapInArrow(
        filed, fields + "copies bigint, list int, codes binary, error double"), "vector-lists")
    queries = written(narrow.select("embedding", "id").mapInArrow(probing, fields + "list int"), "probes")

    # A list with many members or queries is dealt over several tasks.
    sizes = {row["list"]: row for row in members.groupBy("list").count().withColumnRenamed("count", "members")
             .join(queries.groupBy("list").count(), "list", "full").collect()}
    number = max(sizes, default=0) + 1
    member_blocks = [(sizes[n]["members"] or 0) // BLOCK + 1 if n in sizes else 1 for n in range(number)]
    query_blocks = [(sizes[n]["count"] or 0) // BLOCK + 1 if n in sizes else 1 for n in range(number)]

    def dealt(table: DataFrame, own: str, blocks: list[int], other: str, others: list[int]) -> DataFrame:
        def number_of(counts: list[int]) -> F.Column:
            return F.element_at(F.array(*map(F.lit, counts)), F.col("list") + 1)

        return (table.withColumn(own, F.pmod(F.xxhash64("id"), number_of(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), number_of(others) - 1))))

    def compared(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"id": [], "n_links": [], "other": []})]
        if left.empty or right.empty:
            return out[0]
        asked, kept = _unit(left["embedding"]), _unit(right["embedding"])
        codes = np.frombuffer(b"".join(right["codes"]), np.uint8).reshape(len(right), -1)
        reach, copies = right["error"].to_numpy() + 1e-9, right["copies"].to_numpy()
        ids, others = left["id"].to_numpy(), right["id"].to_numpy()
        for first in range(0, len(left), 256):
            some = asked[first:first + 256]
            near = shared.value.approximate(some, int(left["list"].iloc[0]), codes) + reach >= least_cosine
            rows, places = np.nonzero(near)
            exact = np.concatenate([
                np.einsum("ij,ij->i", some[rows[n:n + 50_000]], kept[places[n:n + 50_000]])
                for n in range(0, len(rows), 50_000)]) if rows.size else np.zeros(0)
            same = ids[first + rows] == others[places]
            linked = (exact >= least_cosine) | same
            rows, places = rows[linked], places[linked]
            counts = np.bincount(rows, copies[places], minlength=len(some)).astype(np.int64)
            there = np.flatnonzero(counts)
            out.append(pd.DataFrame({"id": ids[first + there], "n_links": counts[there], "other": None}))
            apart = ids[first + rows] != others[places]
            nodes, ends = np.unique(np.concatenate(
                (ids[first + rows[apart]], others[places[apart]])), return_inverse=True)
            roots = local_roots(len(nodes), *np.split(ends, 2))
            joined = np.flatnonzero(roots != np.arange(len(nodes)))
            out.append(pd.DataFrame({"id": nodes[joined], "n_links": None, "other": nodes[roots[joined]]}))
        return pd.concat([part.astype("Int64") for part in out], ignore_index=True)

    block = ["list", "member_block", "query_block"]
    asked = dealt(queries, "query_block", query_blocks, "member_block", member_blocks)
    filed_members = dealt(members, "member_block", member_blocks, "query_block", query_blocks)
    return written(asked.groupBy(*block).cogroup(filed_members.groupBy(*block)).applyInPandas(
        compared, "id bigint, n_links bigint, other bigint"), "vector-links")


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the embeddings table."""
    return similar_vectors(read_table(spark, folder, "embeddings"))
