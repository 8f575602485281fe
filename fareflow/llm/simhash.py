"""Near-duplicate documents by SimHash fingerprints within a bit distance.

Fingerprints are embedded as counts of set bits per two-bit segment.  The Manhattan
distance of two such embeddings never exceeds the bit distance, so a distance of at
most d leaves all but d blocks of segments with equal counts.  Every choice of blocks
makes one grid over the embeddings; fingerprints that share a grid cell are compared,
first by Manhattan distance and then bit by bit.  No pair within d is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.components import connected_components
from fareflow.llm.tables import read_table, run_starts, whole_runs, written

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Cells up to this size are compared pair by pair; larger ones by growing components.
SMALL_CELL = 32


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles; a bit is set if over half the shingles set it."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    hashed = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for first in range(0, len(ends), 1 << 16):
        some = slice(first, first + (1 << 16))
        hashes = np.array([hashed(joined[a:b], SEED) for a, b in zip(starts[some], ends[some])],
                          dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                                bitorder="little").sum(axis=0, dtype=np.int64)
    majority = counts * 2 > len(ends)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def segment_counts(prints: np.ndarray) -> np.ndarray:
    """Set bits in each of the 32 two-bit segments of each fingerprint."""
    shifts = np.arange(0, 64, 2, dtype=np.uint64)
    return np.bitwise_count((prints[:, None] >> shifts) & np.uint64(3))


def grid_cells(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """One cell number per grid (columns) for each fingerprint (rows).

    The segments form ``max_bits`` + 4 blocks, so at least four blocks of two linked
    fingerprints have equal counts, and some grid puts both in one cell.
    """
    counts = segment_counts(prints).astype(np.uint64)
    blocks = np.array_split(np.arange(32), max_bits + 4)
    codes = np.stack([(counts[:, block] * np.uint64(3) ** np.arange(len(block), dtype=np.uint64))
                      .sum(axis=1) for block in blocks], axis=1)
    grids = list(combinations(range(len(blocks)), 4))
    cells = np.empty((len(prints), len(grids)), np.uint64)
    for number, chosen in enumerate(grids):
        cell = np.full(len(prints), number, np.uint64)
        for block in chosen:
            cell = cell * np.uint64(3 ** len(blocks[block])) + codes[:, block]
        cells[:, number] = cell
    return cells.view(np.int64)


def _links_in_cells(cells: np.ndarray, prints: np.ndarray, max_bits: int):
    """Links that join the fingerprints of each cell (sorted) as all pairs within reach would."""
    starts = run_starts(cells)
    sizes = np.diff(np.append(starts, len(cells)))
    small = np.repeat(sizes <= SMALL_CELL, sizes)
    left, right = [], []
    for lag in range(1, SMALL_CELL):
        first = np.flatnonzero((cells[lag:] == cells[:-lag]) & small[lag:])
        if not first.size:
            break
        left.append(first)
        right.append(first + lag)
    if left:
        a, b = prints[np.concatenate(left)], prints[np.concatenate(right)]
        for some in np.array_split(np.arange(len(a)), len(a) // 100_000 + 1):
            x, y = a[some], b[some]
            apart = np.abs(segment_counts(x).astype(np.int8) - segment_counts(y).astype(np.int8))
            close = apart.sum(axis=1) <= max_bits
            x, y = x[close], y[close]
            linked = np.bitwise_count(x ^ y) <= max_bits
            yield x[linked], y[linked]
    for run in np.flatnonzero(sizes > SMALL_CELL):
        yield from _grown_links(prints[starts[run]:starts[run] + sizes[run]], max_bits)


def _grown_links(prints: np.ndarray, max_bits: int):
    """Links that span each component: compare every member only with those not yet reached."""
    waiting, reached = prints[1:], [prints[0]]
    while waiting.size:
        if not reached:
            reached, waiting = [waiting[0]], waiting[1:]
        member = reached.pop()
        near = np.bitwise_count(waiting ^ member) <= max_bits
        found = waiting[near]
        if found.size:
            yield np.full(len(found), member), found
            reached.extend(found)
            waiting = waiting[~near]


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints of ``prints`` at ``max_bits`` or fewer."""

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for some in np.array_split(values, len(values) // 2000 + 1):
                cells = grid_cells(some.view(np.uint64), max_bits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cells.ravel()), pa.array(np.repeat(some, cells.shape[1]))],
                    ["cell", "print"])

    def linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_runs(batches, "cell"):
            cells, values = rows["cell"].to_numpy(), rows["print"].to_numpy().view(np.uint64)
            for a, b in _links_in_cells(cells, values, max_bits):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return (prints.select("print").distinct().mapInArrow(placed, "cell bigint, print bigint")
            .repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(linked, "a bigint, b bigint"))


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    Documents whose fingerprints differ in ``max_bits`` bits or fewer are linked;
    component_id is the smallest doc_id reachable over links.  Copies share a
    fingerprint and are handled as one.  A text without words (null, empty, blank) has
    fingerprint zero and is linked like any other; one with fewer words than a shingle
    is a single shingle.  Other columns are ignored; an empty table gives an empty result.
    """

    def printed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(text.as_py(), shingle_words)
                               for text in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "print"])

    prints = written(documents.selectExpr("cast(doc_id as bigint) as doc_id", "text")
                     .mapInArrow(printed, "doc_id bigint, print bigint"), "fingerprints")
    groups = connected_components(link_fingerprints(prints, max_bits))
    rooted = prints.join(groups, prints["print"] == groups["node"], "left").select(
        "doc_id", "print", F.coalesce("component", "print").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(smallest, "root").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(read_table(spark, folder, "documents"))
