"""Stretches of a text that repeat with a period, such as a looping generator leaves.

Matches between a text and itself lie on diagonals, one for each lag.  Going along the
words, the latest earlier occurrence of each one's group continues the diagonal of its lag
or ends it, and a diagonal that ends long enough is a run.  A group is as long as the
periods sought with it, so a place in a run has no nearer occurrence than one period back
and only one diagonal is active for each group size.  Groups double from 16 words on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType

from fareflow.llm.tables import run_starts

#: A run has at least so many words and so many periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Every run has so many words in a row that equal the word one period before.
FIRST_GROUP = 16
#: Texts are searched together up to about so many words.
WORDS_AT_ONCE = 1 << 18
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def periodic_stretches(words: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run in a sequence of word numbers from 0, in order.

    Texts laid end to end are searched apart if no two share a number.
    """
    found = [np.zeros((0, 3), np.int64)]
    groups = np.where(np.bincount(words)[words] > 1, words, -1) if words.size else words
    size = 1
    while LEAST_PERIODS * (size + 1) <= max(len(words), LEAST_WORDS * 2):
        places = np.flatnonzero((groups[:-size] >= 0) & (groups[size:] >= 0))
        keys = groups[places] * len(words) + groups[places + size]
        order = np.argsort(keys, kind="stable")
        again = np.flatnonzero(keys[order[1:]] == keys[order[:-1]]) + 1
        if not again.size:
            break
        size *= 2
        lags = np.zeros(len(words), np.int64)
        lags[places[order[again]]] = places[order[again]] - places[order[again - 1]]
        groups = np.full(len(words), -1)
        numbers = np.cumsum(np.concatenate(([0], keys[order[1:]] != keys[order[:-1]])))
        repeated = np.union1d(again, again - 1)
        groups[places[order[repeated]]] = numbers[repeated]
        if size >= FIRST_GROUP:
            found.append(_ended_diagonals(lags, size))
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _ended_diagonals(lags: np.ndarray, size: int) -> np.ndarray:
    """The runs whose period belongs to groups of ``size`` words."""
    starts = run_starts(lags)
    matched = np.diff(np.append(starts, len(lags))) + size - 1
    period = lags[starts]
    own = (period > (size // 2 if size > FIRST_GROUP else 0)) & (period <= size)
    length = matched + period
    own &= length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    return np.stack((starts - period, length, period), axis=1)[own]


def _numbered(texts: list[list[bytes]]) -> np.ndarray:
    """Each word as a number that only equal words of the same text have."""
    numbers, used = [], 0
    for words in texts:
        known: dict[bytes, int] = {}
        numbers.append(np.fromiter((known.setdefault(word, len(known)) for word in words), np.int64, len(words)) + used)
        used += len(known)
    return np.concatenate(numbers)


def _searched(texts: list[list[bytes]]) -> Iterator[tuple[list[dict], str]]:
    """The runs of each text and the words outside their repeats."""
    ends = np.cumsum([len(words) for words in texts])
    runs = periodic_stretches(_numbered(texts))
    owners = np.searchsorted(ends, runs[:, 0], side="right")
    firsts = np.searchsorted(owners, np.arange(len(texts) + 1))
    for number, words in enumerate(texts):
        own = runs[firsts[number]:firsts[number + 1]] - [ends[number] - len(words), 0, 0]
        if own.size:
            kept = np.ones(len(words), bool)
            for start, length, period in own.tolist():
                kept[start + period:start + length] = False
            words = [words[place] for place in np.flatnonzero(kept)]
        yield [dict(zip(("start", "length", "period"), run)) for run in own.tolist()], b" ".join(words).decode()


def find_repetitions(documents: DataFrame) -> DataFrame:
    """The columns of ``documents`` with runs and collapsed for each whole text.

    Words are parted by ASCII white space and numbered from 0.  A run (start, length,
    period) is a stretch of words with that smallest period, of 24 words and three periods
    at least, which no neighbouring word continues.  collapsed has the words that no run
    repeats, joined by single spaces.  A null, empty or blank text has no runs and an empty
    collapsed text.  Existing columns named runs or collapsed are replaced.
    """
    columns = [name for name in documents.columns if name not in ("runs", "collapsed")]
    schema = (documents.select(*columns).schema
              .add("runs", ArrayType(from_arrow_type(RUNS.value_type))).add("collapsed", "string"))

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, texts, count = 0, [], 0
            for place, text in enumerate(batch.column("text"), 1):
                texts.append((text.as_py() or "").encode().split())
                count += len(texts[-1])
                if count >= WORDS_AT_ONCE or place == batch.num_rows:
                    runs, collapsed = zip(*_searched(texts))
                    yield pa.RecordBatch.from_arrays(
                        [*batch.slice(first, len(texts)).columns, pa.array(runs, RUNS), pa.array(collapsed, pa.string())],
                        schema.names)
                    first, texts, count = place, [], 0

    return documents.select(*columns).mapInArrow(searched, schema)


def repetition_summary(documents: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the one with most periods, and digests.

    start, length and period are those of the run whose length is most periods (the first
    such; of several there the shortest period), with exponent_milli, that number in
    thousandths; all are null without a run.  runs_sha256 stands for the list of runs and
    collapsed_sha256 for the text without repeats.
    """
    found = find_repetitions(documents.select("doc_id", "text")).drop("text")
    most = F.expr("""array_sort(runs, (a, b) -> case
        when a.length * b.period > b.length * a.period then -1
        when a.length * b.period < b.length * a.period then 1
        when a.start < b.start or a.start = b.start and a.period < b.period then -1
        when a.start = b.start and a.period = b.period then 0 else 1 end)""")
    listed = F.expr("""array_join(transform(runs, run ->
        concat(run.start, ',', run.length, ',', run.period, '\n')), '')""")
    return found.withColumn("most", F.get(most, F.lit(0))).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
