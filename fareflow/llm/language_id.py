"""Language identification by n-gram filters whose entries are language bitmasks.

One bit-sliced Bloom filter holds, for every n-gram, the set of languages in which it
is common: each slot is a mask with one bit per language, and the masks in an n-gram's
slots, combined by AND, name all its languages in one look-up.  A text goes to the
language with the most hits after the hits expected by chance are taken off.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.tables import hash_place, read_table, written

#: Bytes per n-gram, taken from lower-cased text; word ends count as a byte.
GRAM_BYTES = 5
#: An n-gram is common in a language from this share of the language's n-grams.
COMMON_SHARE = 2e-5
#: Labelled documents learnt from per language; the documents of smallest hash are taken.
SAMPLE_PER_LANGUAGE = 2000
SLOTS_BITS = 19
HASHES = 2
UNDETERMINED = "und"
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_LETTER = regex.compile(r"\p{L}")


def gram_codes(text: str) -> np.ndarray:
    """The byte n-grams of a text as numbers, with one space around and between words."""
    data = b" " + b" ".join(text.lower().encode().split()) + b" "
    units = np.frombuffer(data, np.uint8).astype(np.uint64)
    size = len(units) - GRAM_BYTES + 1
    if size <= 0:
        units = np.concatenate((units, np.zeros(GRAM_BYTES - len(units), np.uint64)))
        size = 1
    codes = units[:size].copy()
    for place in range(1, GRAM_BYTES):
        codes |= units[place:place + size] << np.uint64(8 * place)
    return codes


def _slots(codes: np.ndarray) -> list[np.ndarray]:
    shift = np.uint64(64 - SLOTS_BITS)
    return [(codes * np.uint64(factor)) >> shift for factor in _MULTIPLIERS[:HASHES]]


@dataclass
class LanguageFilter:
    """The bitmask filter; ``chance`` is each language's rate of false hits.

    Each row of ``masks`` has the slots' bits of another 64 languages.
    """

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilter:
        """From the codes of the common n-grams of each language."""
        languages = sorted(grams)
        masks = np.zeros((-(-len(languages) // 64), 1 << SLOTS_BITS), np.uint64)
        for number, language in enumerate(languages):
            for slots in _slots(grams[language]):
                masks[number // 64, slots] |= np.uint64(1 << number % 64)
        filled = np.array([((masks[number // 64] >> np.uint64(number % 64)) & np.uint64(1)).mean()
                           for number in range(len(languages))])
        return cls(languages, masks, filled ** HASHES)

    def identify(self, text: str | None) -> tuple[str, float]:
        """(language, score from 0 to 1); ``und`` and 0 for a text without a letter."""
        if not text or not _LETTER.search(text) or not self.languages:
            return UNDETERMINED, 0.0
        hits, total = np.zeros(len(self.languages)), 0
        for first in range(0, len(text), 1 << 20):
            codes = gram_codes(text[first:first + (1 << 20)])
            one, *others = _slots(codes)
            for row, masks in enumerate(self.masks):
                found = masks[one]
                for slots in others:
                    found &= masks[slots]
                part = hits[64 * row:64 * row + 64]
                part += [np.count_nonzero(found & np.uint64(1 << bit)) for bit in range(len(part))]
            total += len(codes)
        shares = (hits / total - self.chance) / (1 - self.chance)
        best = int(np.argmax(shares))
        return self.languages[best], float(min(1.0, max(0.0, shares[best])))


def learn_filter(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageFilter:
    """A filter from rows of (doc_id, text, lang); rows without text or lang are passed over.

    The hash of doc_id picks about ``per_language`` documents of each language.  Spark
    counts their n-grams; only those above ``COMMON_SHARE``, at most 1 / ``COMMON_SHARE``
    per language, reach the driver.
    """

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for lang in sorted(set(langs)):
                own = [gram_codes(text.as_py())
                       for text, other in zip(batch.column("text"), langs) if other == lang]
                codes, counts = np.unique(np.concatenate(own), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(codes)), pa.array(codes.view(np.int64)),
                     pa.array(counts)], ["lang", "gram", "n"])

    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilter.build({})
    share = F.create_map(*[F.lit(part) for lang, size in sizes.items()
                           for part in (lang, per_language / size)])
    sample = labelled.where(hash_place("doc_id") < share[F.col("lang")])
    grams = (sample.mapInArrow(counted, "lang string, gram bigint, n bigint")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    grams = written(grams, "language-grams")
    totals = grams.groupBy("lang").agg((F.sum("n") * COMMON_SHARE).alias("least"))
    common = (grams.join(F.broadcast(totals), "lang").where("n >= least")
              .groupBy("lang").agg(F.collect_list("gram").alias("grams")).collect())
    return LanguageFilter.build(
        {row["lang"]: np.array(row["grams"], np.int64).view(np.uint64) for row in common})


def identify_languages(documents: DataFrame, known: LanguageFilter) -> DataFrame:
    """The columns of ``documents`` with lang_pred and score (0 to 1) for each whole text.

    A text that is null or has no letter is ``und`` with score 0; one with letters always
    gets a learnt language, with score 0 if none of its n-grams is known.  Existing columns
    named lang_pred or score are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(known)
    columns = [name for name in documents.columns if name not in ("lang_pred", "score")]
    schema = documents.select(*columns).schema.add("lang_pred", "string").add("score", "double")

    def identified(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.identify(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([lang for lang, _ in found], pa.string()),
                 pa.array([score for _, score in found], pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    return documents.select(*columns).mapInArrow(identified, schema)


def held_out() -> F.Column:
    """Whether a document is kept from learning, a quarter of all by a checksum of doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from those not held out."""
    documents = read_table(spark, folder, "documents")
    known = learn_filter(documents.where(~held_out()))
    texts = documents.select("doc_id", held_out().alias("held_out"), "text")
    return identify_languages(texts, known).drop("text")
