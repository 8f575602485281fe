"""Exact top-k search by inner product with a uniform threshold in three phases.

The dimensions are dealt over several score lists; a candidate's score is the sum of its
partial scores.  First, every list reports its best partial scores per query; the k-th best
sum among the candidates reported is a bound that the k best reach.  Second, every list
sends the candidates whose partial score is at least the bound's equal share: one below it
in all lists stays below the bound.  Third, the candidates sent get their exact scores.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.llm.tables import read_table, written

TOP = 20
SCALE = 64
LISTS = 2
#: Rows of a block of queries and of a block of candidates; a task holds one of each.
QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 8192
#: Queries scored at once within a task.
STEP = 256


def integer_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector) with components floor(scale * x); vectors with a gap are left out."""
    return embeddings.where(
        "embedding is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and "
        "not isnan(x) and abs(cast(x as double)) < double('infinity'))").select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def top_scores(queries: DataFrame, candidates: DataFrame, k: int = TOP, lists: int = LISTS) -> DataFrame:
    """query_id, rank, vec_id and score of each query's ``k`` best candidates.

    Both tables hold (vec_id, vector) with integer components of one length, whose sums
    stay below 2**53.  A query is not its own candidate; equal scores go to the smaller
    vec_id; a query with fewer than ``k`` candidates gets them all.
    """
    query_blocks = queries.count() // QUERY_BLOCK + 1
    candidate_blocks = candidates.count() // CANDIDATE_BLOCK + 1

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Every row, once for every block on the other side."""
        return (table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    def parts(table: DataFrame) -> DataFrame:
        """Each list's dimensions of every vector."""
        width = F.ceil(F.size("vector") / lists).cast("int")
        return (table.withColumn("list", F.explode(F.sequence(F.lit(0), F.lit(lists - 1))))
                .withColumn("vector", F.slice("vector", F.col("list") * width + 1, width)))

    def matched(left: DataFrame, right: DataFrame, keys: list[str], function, schema: str) -> DataFrame:
        """``function`` of the queries and the candidates of each block; both may stem from one table."""
        return left.toDF(*left.columns).groupBy(*keys).cogroup(
            right.toDF(*right.columns).groupBy(*keys)).applyInPandas(function, schema)

    blocks = ["query_block", "candidate_block"]
    asked = dealt(queries, "query_block", query_blocks, "candidate_block", candidate_blocks)
    offered = dealt(candidates, "candidate_block", candidate_blocks, "query_block", query_blocks)

    def score_lists(left: pd.DataFrame, right: pd.DataFrame):
        """Ids of some queries, the block's ids and their partial scores, the query's own lowest."""
        if len(left) and len(right):
            vectors, ids = _matrix(right["vector"]).T, right["vec_id"].to_numpy()
            for first in range(0, len(left), STEP):
                some = left.iloc[first:first + STEP]
                scores = _matrix(some["vector"]) @ vectors
                scores[some["vec_id"].to_numpy()[:, None] == ids] = -np.inf
                yield some, ids, scores

    def pairs_of(found: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        none = np.zeros(0, np.int64)
        return pd.DataFrame(dict(zip(("query_id", "vec_id"),
                                     map(np.concatenate, zip(*[(none, none), *found])))))

    def best(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        for some, ids, scores in score_lists(left, right):
            take = min(k, len(ids))
            places = np.argpartition(-scores, take - 1, axis=1)[:, :take].ravel()
            rows = np.repeat(np.arange(len(some)), take)
            there = scores[rows, places] > -np.inf
            found.append((some["vec_id"].to_numpy()[rows[there]], ids[places[there]]))
        return pairs_of(found)

    def reaching(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        for some, ids, scores in score_lists(left, right):
            least = np.maximum(some["cutoff"].to_numpy(), np.finfo(np.float64).min)
            rows, places = np.nonzero(scores >= least[:, None])
            found.append((some["vec_id"].to_numpy()[rows], ids[places]))
        return pairs_of(found)

    def exact(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        """The k best of a block among the candidates wanted, by their whole vectors."""
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        if len(left) and len(right):
            right = right.sort_values("vec_id")
            vectors, ids = _matrix(right["vector"]), right["vec_id"].to_numpy()
            for query, vector, wanted in zip(left["vec_id"], left["vector"], left["wanted"]):
                places = np.unique(np.searchsorted(ids, wanted))
                scores = vectors[places] @ np.asarray(vector, np.float64)
                order = np.lexsort((ids[places], -scores))[:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[places][order],
                                           "score": scores[order].astype(np.int64)}))
        return pd.concat(found, ignore_index=True)

    def resolved(pairs: DataFrame) -> DataFrame:
        """The k best of ``pairs`` for each query, with rank."""
        wanted = pairs.groupBy(
            F.col("query_id").alias("vec_id"),
            F.pmod(F.xxhash64("vec_id"), F.lit(candidate_blocks)).cast("int").alias("candidate_block")
        ).agg(F.collect_set("vec_id").alias("wanted"))
        whole = asked.join(wanted, ["vec_id", "candidate_block"])
        scores = matched(whole, offered, blocks, exact, "query_id bigint, vec_id bigint, score bigint")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    keys, schema = [*blocks, "list"], "query_id bigint, vec_id bigint"
    reported = matched(parts(asked), parts(offered), keys, best, schema)
    # A query with fewer than k candidates in sight wants every one there is.
    cutoffs = written(resolved(reported).groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") == k, F.min("score") / lists).otherwise(F.lit(float("-inf"))).alias("cutoff")), "cutoffs")
    sent = matched(parts(asked).join(cutoffs, "vec_id"), parts(offered), keys, reaching, schema)
    return resolved(sent).select("query_id", "rank", "vec_id", "score")


def embedding_top_scores(spark: SparkSession, folder: str) -> DataFrame:
    """For every embedding whose id is divisible by 20, its 20 best others."""
    vectors = integer_vectors(read_table(spark, folder, "embeddings"))
    return top_scores(vectors.where("vec_id % 20 = 0"), vectors)
