"""Rare spellings of words grouped under the common form one edit away.

Two words that differ by one inserted, deleted or replaced letter keep most of their
letters in place.  One of them is cut into two disjoint chunks, each in two halves; the
edit leaves one chunk whole and half of the other.  The other word offers all letters that
can stand at these places, moved by one where it is longer.  Words that agree in such a
pattern are compared exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.tables import written

LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A common form occurs at least so many times as often as its variant.
FORM_RATIO = 10
#: Distinct words a task counts before it passes its counts on.
COUNTED_AT_ONCE = 200_000
#: Bytes of Latin-1 text: letters stay, ASCII ones in lower case, and the rest parts words.
LETTERS = bytes(byte if 97 <= byte <= 122 or byte >= 192 else byte + 32 if 65 <= byte <= 90 else 32
                for byte in range(256))


def latin_words(text: str | None) -> list[bytes]:
    """The letter sequences of a text in Latin-1, with ASCII letters in lower case.

    Letters are A to Z and U+00C0 to U+00FF; any other character ends a word.
    """
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def count_words(documents: DataFrame) -> DataFrame:
    """word and n, its occurrences in all texts, for every letter sequence; null texts have none."""

    def passed_on(counts: Counter) -> pa.RecordBatch:
        words = pa.array([word.decode("latin-1") for word in counts], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(latin_words(text.as_py()))
                if len(counts) >= COUNTED_AT_ONCE:
                    yield passed_on(counts)
                    counts.clear()
        yield passed_on(counts)

    return (documents.select("text").mapInArrow(counted, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _patterns(words: DataFrame, longer: int) -> DataFrame:
    """``words`` with a hash of the letters around each quarter of a word ``longer`` letters shorter."""
    quarters = F.explode(F.expr("sequence(0, 3)")).alias("quarter")
    sized = words.select("word", "n", F.expr(f"char_length(word) - {longer}").alias("size"), quarters)
    return sized.select("word", "n", "quarter", F.expr(
        f"""xxhash64(quarter, size, left(word, size * quarter div 4),
            substring(word, size * (quarter + 1) div 4 + {longer + 1}))""").alias("pattern"))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, n, other, other_n) of distinct words one edit apart, in both directions.

    A pair that agrees around several quarters is compared only at the first of them.
    """
    chunks = _patterns(words, 0)
    offered = chunks.unionByName(_patterns(words, 1)).select(
        "pattern", F.col("word").alias("other"), F.col("n").alias("other_n"))
    places = chunks.join(offered, "pattern").selectExpr(
        "*", "char_length(other) - char_length(word) as longer",
        "char_length(word) * quarter div 4 as start", "char_length(word) * (quarter + 1) div 4 as stop")
    pairs = (places.where("longer = 1 or longer = 0 and word < other")
             .where("left(word, start) = left(other, start)")
             .where("substring(word, stop + 1) = substring(other, stop + 1 + longer)")
             .where("quarter = 0 or substring(word, start + 1) <> substring(other, start + 1 + longer)")
             .where("levenshtein(word, other, 1) = 1").select("word", "n", "other", "other_n"))
    return pairs.selectExpr("""inline(array(
        struct(word, n, other, other_n), struct(other as word, other_n as n, word as other, n as other_n)))""")


def _roots(forms: DataFrame) -> DataFrame:
    """word and root, the end of the chain of forms that starts at the word.

    Each round doubles the steps taken.  Counts grow tenfold with each form, so chains are short.
    """
    reached = written(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(onward, "root").isEmpty():
            return reached
        reached = written(reached.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")), "forms")


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Every word of 7 letters that occurs twice or more: word, n, n_near, form, form_n and root.

    n_near counts the words one edit away.  form is the most frequent of them (of equally
    frequent ones the first in code-point order) if it occurs at least ten times as often,
    else null.  root is where the forms of forms end, or the word itself.  Null texts have
    no words; copies of a document count again; other columns are ignored.
    """
    words = written(count_words(documents).where(
        (F.col("n") >= LEAST_COUNT) & (F.char_length("word") >= LEAST_LETTERS)), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    described = written(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(-F.col("best.less") >= FORM_RATIO * F.col("n"),
               F.struct(F.col("best.other").alias("form"), (-F.col("best.less")).alias("form_n"))).alias("found")
    ).select("word", "n", "n_near", "found.form", "found.form_n"), "near-words")
    return described.join(_roots(described.where("form is not null")), "word", "left").withColumn(
        "root", F.coalesce("root", "word"))
