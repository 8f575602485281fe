"""Best-fit packing of documents into training sequences under conflicts.

Open bins are held in order of the room they have left, each with a bitmap of its sources
and one of its duplicate clusters.  A document, longest first, tries the bins from the
tightest that has room upwards and goes to the first that holds neither its source nor
its cluster, or else to a new bin.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.tables import read_table, written
from fareflow.llm.token_count import CONTEXT_TOKENS, VOCABULARY, count_tokens

#: Documents packed together in one task; each such group has bins of its own.
GROUP = 5000


def pack_group(rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Bin number of each piece (n_tokens, source, cluster), in the order of ``rows``."""
    source_bits = {source: 1 << bit for bit, source in enumerate(rows["source"].dropna().unique())}
    repeated = rows["cluster"].value_counts()
    cluster_bits = {cluster: 1 << bit for bit, cluster in enumerate(repeated.index[repeated > 1])}
    sources, clusters, bins = [], [], [0] * len(rows)
    by_room: list[tuple[int, int]] = []
    order = rows.reset_index(drop=True).sort_values(["n_tokens", "doc_id", "start"],
                                                    ascending=[False, True, True])
    for place, size, source, cluster in zip(order.index, order["n_tokens"], order["source"], order["cluster"]):
        source, cluster = source_bits.get(source, 0), cluster_bits.get(cluster, 0)
        at = bisect_left(by_room, (size, -1))
        while at < len(by_room) and (sources[by_room[at][1]] & source or clusters[by_room[at][1]] & cluster):
            at += 1
        if at < len(by_room):
            room, number = by_room.pop(at)
            sources[number] |= source
            clusters[number] |= cluster
        else:
            room, number = capacity, len(sources)
            sources.append(source)
            clusters.append(cluster)
        if room > size:
            insort(by_room, (room - size, number))
        bins[place] = number
    return rows.assign(bin=bins)


def pack(documents: DataFrame, capacity: int = CONTEXT_TOKENS) -> DataFrame:
    """doc_id, start, n_tokens and bin_id of every piece of every document.

    ``documents`` has doc_id, n_tokens, source and cluster.  Documents longer than
    ``capacity`` are cut into pieces of that length and a rest.  No bin exceeds
    ``capacity`` or holds two pieces of one source or one cluster; a null source or
    cluster conflicts with nothing.  A document without tokens gets a row without bin.
    """
    groups = documents.count() // GROUP + 1
    pieces = documents.select(
        "doc_id", "source", "cluster", F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("group"),
        F.col("n_tokens").alias("whole"),
        F.explode(F.sequence(F.lit(0), F.expr(f"greatest(n_tokens - 1, 0) div {capacity}"))).alias("piece")
    ).select("doc_id", "source", "cluster", "group", F.expr(f"piece * {capacity}").cast("bigint").alias("start"),
             F.expr(f"least(whole - piece * {capacity}, {capacity})").cast("bigint").alias("n_tokens"))

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        done = pack_group(rows, capacity)
        done["bin_id"] = (done["group"] * (1 << 32) + done["bin"]).where(done["n_tokens"] > 0).astype("Int64")
        return done[["doc_id", "start", "n_tokens", "bin_id"]]

    schema = pieces.select("doc_id").schema.add("start", "long").add("n_tokens", "long").add(
        "bin_id", "long")
    return pieces.groupBy("group").applyInPandas(packed, schema)


def pack_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Pack whole texts by their tokens; equal texts, case and white space aside, form a cluster."""
    same = F.xxhash64(F.regexp_replace(F.lower("text"), r"\s+", " "))
    labelled = documents.select(F.struct("doc_id", "source", same.alias("cluster")).alias("doc_id"), "text")
    return pack(written(count_tokens(labelled, vocabulary).select("doc_id.*", "n_tokens"), "lengths"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
