"""Removal of word sequences that an earlier document has already.

A sequence of 13 words counts as repeated if it also occurs in a document with a smaller
doc_id.  Every such window is filed under its anchor, the smallest hash among its short
word groups, so that equal windows always meet; neighbouring windows with one anchor form
a segment.  Segments whose anchor occurs in one document only are done with.  The others
are dealt by anchor into shards.  Each shard gets an FM-index, in which a backward search
finds all occurrences of each window and so the first document that has it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.fm_index import FMIndex
from fareflow.llm.tables import read_table, run_starts, whole_runs, written

WINDOW = 13
#: Words of the groups among which a window's anchor is chosen.
GROUP = 5
#: Words whose hashes a worker remembers; beyond it the memory starts afresh.
REMEMBERED = 600_000
_MIX, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_hashes = _WordHashes()


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of a text, split at ASCII white space."""
    words = (text or "").encode().split()
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def anchored_segments(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, content hash, first word and end word of each segment of a text."""
    count = len(words) - WINDOW + 1
    if count <= 0:
        none = np.zeros(0, np.int64)
        return none.view(np.uint64), none.view(np.uint64), none, none
    groups = np.zeros(len(words) - GROUP + 1, np.uint64)
    for place in range(GROUP):
        groups = groups * _STEP + words[place:place + len(groups)]
    groups = (groups ^ (groups >> np.uint64(32))) * _MIX
    groups ^= groups >> np.uint64(29)
    least, covered = groups, 1
    while covered < WINDOW - GROUP + 1:
        step = min(covered, WINDOW - GROUP + 1 - covered)
        least, covered = np.minimum(least[:-step], least[step:]), covered + step
    starts = run_starts(least)
    ends = np.append(starts[1:], count) + WINDOW - 1
    powers = np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(len(words), _STEP))))
    back = np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(len(words), _BACK))))
    sums = np.concatenate(([np.uint64(0)], np.cumsum(words * powers[:-1], dtype=np.uint64)))
    content = (sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64) * _MIX
    return least[starts], content, starts, ends


def first_documents(segments: list[np.ndarray], documents: np.ndarray) -> list[np.ndarray]:
    """For each window of each segment, the smallest of ``documents`` in which it occurs.

    ``segments`` are hashes of words; ``documents`` has the number of each one's document.
    """
    sizes = np.array([len(segment) for segment in segments])
    vocabulary, symbols = np.unique(np.concatenate(segments), return_inverse=True)
    owner = np.repeat(np.arange(len(segments)), sizes + 1)
    text = np.zeros(len(owner), np.int64)
    breaks = np.cumsum(sizes + 1) - 1
    inside = np.ones(len(owner), bool)
    inside[breaks] = False
    text[inside] = symbols + 1
    index = FMIndex(text, len(vocabulary) + 1, WINDOW)
    starts = np.concatenate([np.arange(end - size, end - WINDOW + 1) for end, size in zip(breaks, sizes)])
    low, high = index.find(starts, WINDOW)
    first = documents[owner[starts]].copy()
    several = high - low > 1
    intervals, which = np.unique(low[several], return_inverse=True)
    if intervals.size:
        ends = np.zeros(len(intervals), np.int64)
        ends[which] = high[several]
        numbers = np.append(documents[owner[index.suffixes]], 0)
        smallest = np.minimum.reduceat(numbers, np.stack((intervals, ends), axis=1).ravel())[::2]
        first[several] = smallest[which]
    return np.split(first, np.cumsum(sizes - WINDOW + 1)[:-1])


def _shared_segments(documents: DataFrame) -> DataFrame:
    """Segments (anchor, doc_id, begin, end) whose anchor occurs in several documents.

    ``repeated`` marks those found to equal a segment of an earlier document already
    within one batch; only the earliest of such copies goes on to its anchor's others.
    """

    def anchored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            parts = [anchored_segments(word_hashes(text.as_py())) for text in batch.column("text")]
            if not parts:
                continue
            owners = np.repeat(ids, [len(part[0]) for part in parts])
            anchors, content, starts, ends = map(np.concatenate, zip(*parts))
            order = np.lexsort((owners, content))
            firsts = run_starts(content[order])
            earliest = np.empty_like(owners)
            earliest[order] = np.repeat(owners[order][firsts], np.diff(np.append(firsts, len(order))))
            repeated = owners > earliest
            # Decided segments need no company, so they are spread by document.
            key = np.where(repeated, owners.astype(np.uint64) * _MIX, anchors)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(owners), pa.array(starts.astype(np.int32)),
                 pa.array(ends.astype(np.int32)), pa.array(repeated)],
                ["anchor", "doc_id", "begin", "end", "repeated"])

    def shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_runs(batches, "anchor"):
            anchors, ids = rows["anchor"].to_numpy(), rows["doc_id"].to_numpy()
            starts = run_starts(anchors)
            several = np.minimum.reduceat(ids, starts) != np.maximum.reduceat(ids, starts)
            kept = np.repeat(several, np.diff(np.append(starts, len(ids)))) | rows["repeated"].to_numpy()
            yield from rows.filter(pa.array(kept)).to_batches()

    schema = "anchor bigint, doc_id bigint, begin int, end int, repeated boolean"
    return (documents.mapInArrow(anchored, schema).repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(shared, schema))


def _by_document(spans: DataFrame, *columns: str) -> DataFrame:
    return spans.groupBy(F.col("doc_id").alias("owner")).agg(
        F.collect_list(F.struct(*columns)).alias("spans"))


def _repeats(texts: DataFrame) -> DataFrame:
    """Word ranges to remove from ``texts`` (doc_id, text): owner and its spans (begin, end)."""
    segments = written(_shared_segments(texts), "segments")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for owner, text, spans in zip(*map(pa.Array.to_pylist, batch.columns)):
                words = word_hashes(text)
                rows += [(span["anchor"], owner, span["begin"], words[span["begin"]:span["end"]].tobytes())
                         for span in spans]
            columns = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in
                 zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                ["anchor", "doc_id", "begin", "words"])

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_runs(batches, "anchor"):
            ids, begins = rows["doc_id"].to_numpy(), rows["begin"].to_numpy()
            distinct: dict[bytes, int] = {}
            places = np.array([distinct.setdefault(words, len(distinct)) for words in rows["words"].to_pylist()])
            earliest = np.full(len(distinct), np.iinfo(np.int64).max)
            np.minimum.at(earliest, places, ids)
            firsts = first_documents([np.frombuffer(words, np.uint64) for words in distinct], earliest)
            sizes = np.array([len(first) for first in firsts])
            offsets = np.concatenate(([0], np.cumsum(sizes)))
            windows = np.repeat(offsets[places] - np.concatenate(([0], np.cumsum(sizes[places])[:-1])),
                                sizes[places]) + np.arange(sizes[places].sum())
            row = np.repeat(np.arange(len(ids)), sizes[places])
            repeated = np.concatenate(firsts)[windows] < ids[row]
            place = windows - offsets[places][row]
            row, place = row[repeated], place[repeated]
            if not row.size:
                continue
            edge = np.flatnonzero((np.diff(row) != 0) | (np.diff(place) != 1))
            first, last = np.append(0, edge + 1), np.append(edge, len(row) - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[row[first]]), pa.array((begins[row[first]] + place[first]).astype(np.int32)),
                 pa.array((begins[row[last]] + place[last] + WINDOW).astype(np.int32))],
                ["doc_id", "begin", "end"])

    doubtful = _by_document(segments.where("not repeated"), "anchor", "begin", "end")
    found = (texts.join(doubtful, F.col("doc_id") == F.col("owner")).select("doc_id", "text", "spans")
             .mapInArrow(cut, "anchor bigint, doc_id bigint, begin int, words binary")
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(searched, "doc_id bigint, begin int, end int"))
    return _by_document(found.unionByName(segments.where("repeated").select("doc_id", "begin", "end")),
                        "begin", "end")


def _kept_words(text: str | None, spans: list[dict] | None) -> tuple[list[bytes], int]:
    """The words outside ``spans``, and how many there were."""
    words = (text or "").encode().split()
    if not spans:
        return words, len(words)
    kept = np.ones(len(words), bool)
    for span in spans:
        kept[span["begin"]:span["end"]] = False
    return [words[place] for place in np.flatnonzero(kept)], len(words)


def without_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated word sequences taken out of text, and n_removed.

    Words are parted by ASCII white space and compared as they are.  Every window is judged
    on the texts as given.  A text that loses words is the rest joined by single spaces;
    others, null and empty ones too, stay as they are.  Rows with one doc_id are never
    repeats of each other and must have one text; a row without doc_id stays whole.
    """
    others = [name for name in documents.columns if name not in ("doc_id", "text", "n_removed")]
    packed = documents.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("others"))
    return _removed(packed, ["doc_id", "others"], digest=False).select(
        *[name if name in ("doc_id", "text") else F.col("others")[name].alias(name)
          for name in documents.columns if name != "n_removed"], "n_removed")


def repeat_summary(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and the SHA-256 of the words kept, joined by single spaces."""
    return _removed(documents, ["doc_id"], digest=True)


def _removed(documents: DataFrame, columns: list[str], digest: bool) -> DataFrame:
    documents = documents.select(*columns, "text")
    # The same shuffle of the texts serves the search for repeats and their removal.
    numbered = documents.where("doc_id is not null")
    repeats = _repeats(numbered.select("doc_id", "text"))
    rows = (numbered.join(repeats, F.col("doc_id") == F.col("owner"), "left").drop("owner")
            .unionByName(documents.where("doc_id is null"), allowMissingColumns=True))
    schema = documents.select(*columns).schema
    if digest:
        schema = schema.add("n_words", "long").add("n_removed", "long").add("kept_sha256", "string")
    else:
        schema = schema.add("text", "string").add("n_removed", "long")

    def removed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                text = text.as_py()
                kept, count = _kept_words(text, spans.as_py())
                gone = count - len(kept)
                if digest:
                    results.append((count, gone, hashlib.sha256(b" ".join(kept)).hexdigest()))
                else:
                    results.append((b" ".join(kept).decode() if gone else text, gone))
            added = schema.names[len(columns):]
            values = zip(*results) if results else [()] * len(added)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(columns)],
                 *(pa.array(value, pa.string() if name in ("text", "kept_sha256") else pa.int64())
                   for name, value in zip(added, values))], schema.names)

    return rows.mapInArrow(removed, schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What substring removal leaves of each document of the table."""
    return repeat_summary(read_table(spark, folder, "documents"))
