"""Toxic documents found by how well dictionaries of toxic and ordinary text compress them.

One zstandard dictionary is made of the words that most ordinary texts hold, another of
those that toxic texts hold far more often.  Words are first spelled as codes of equal
length, so that a match in a dictionary is a whole word in any script.  Each window of a
text is compressed with the ordinary dictionary alone and with both; a window that gets
much shorter with both is a hit.  How large that gain must be, and how many hits make a
text toxic, is calibrated on labelled texts that neither dictionary has seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.tables import hash_place, read_table, written

#: Labelled documents learnt from, at most about so many toxic and as many ordinary ones.
LEARNT_PER_LABEL = 4000
WINDOW_WORDS = 8
#: Words in each dictionary at most.
ORDINARY_WORDS = 12_500
TOXIC_WORDS = 200
#: A toxic word is in more toxic texts than ordinary ones suggest, by so many standard deviations.
LEAST_DEVIATIONS = 10
#: Gains are counted up to this many bytes; more counts as this.
MOST_GAIN = 40
#: A text is compressed in parts of about so many characters, each cut at white space.
PART = 1 << 20
#: Lower-cased ASCII letters and all bytes of other letters stay; the rest parts words.
_WORD_BYTES = bytes(byte if 97 <= byte <= 122 or byte >= 128 else 32 for byte in range(256))


def word_codes(text: str | None) -> Iterator[list[bytes]]:
    """A 16-byte code for each word of a text, part by part."""
    text, first = text or "", 0
    while first < len(text):
        end = len(text)
        if first + PART < end:
            cut = text.find(" ", first + PART)
            end = cut if cut >= 0 else end
        words = text[first:end].lower().encode().translate(_WORD_BYTES).split()
        yield [xxhash.xxh128_digest(word) for word in words]
        first = end


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=18, hash_log=16, chain_log=16, search_log=1, min_match=6, target_length=1,
        strategy=zstandard.STRATEGY_DFAST, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_checksum=False, write_content_size=False, write_dict_id=False)
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings)


@dataclass
class Dictionaries:
    """The ordinary dictionary, and the same followed by the toxic one."""

    ordinary: bytes
    both: bytes

    def gains(self, text: str | None) -> np.ndarray:
        """How many windows of a text get 0, 1, ... ``MOST_GAIN`` bytes shorter by the toxic part."""
        plain, wide = _compressor(self.ordinary).compress, _compressor(self.both).compress
        counts = np.zeros(MOST_GAIN + 1, np.int64)
        for codes in word_codes(text):
            windows = [b"".join(codes[first:first + WINDOW_WORDS])
                       for first in range(0, len(codes), WINDOW_WORDS)]
            gained = [len(plain(window)) - len(wide(window)) for window in windows]
            counts += np.bincount(np.clip(gained, 0, MOST_GAIN).astype(np.int64), minlength=MOST_GAIN + 1)
        return counts


@dataclass
class ToxicityModel:
    """Dictionaries with the gain that makes a hit and the weights of a text's hits and length."""

    dictionaries: Dictionaries | None
    least_gain: int = 1
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)

    def score(self, text: str | None) -> float:
        """The probability that a text is toxic; 0 for a model that has learnt nothing."""
        if self.dictionaries is None:
            return 0.0
        traits = _traits(self.dictionaries.gains(text)[None, :], self.least_gain)
        return float(_probability(traits @ np.array(self.weights))[0])


def _traits(gains: np.ndarray, least_gain: int) -> np.ndarray:
    """A constant, the hits and the windows of each text, the last two on a log scale."""
    return np.stack((np.ones(len(gains)), np.log1p(gains[:, least_gain:].sum(axis=1)),
                     np.log1p(gains.sum(axis=1))), axis=1)


def _probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def calibrate(dictionaries: Dictionaries, gains: np.ndarray, toxic: np.ndarray,
              weight: np.ndarray) -> ToxicityModel:
    """The least gain and weights under which weighted texts are likeliest to have their labels."""
    best, least_loss = ToxicityModel(None), np.inf
    for least_gain in range(1, MOST_GAIN + 1):
        traits, fitted = _traits(gains, least_gain), np.zeros(3)
        for _ in range(25):
            chance = _probability(traits @ fitted)
            slope = traits.T @ (weight * (toxic - chance)) - 0.01 * fitted
            bend = (traits * (weight * (chance * (1 - chance) + 1e-6))[:, None]).T @ traits
            fitted = fitted + np.linalg.solve(bend + 0.01 * np.eye(3), slope)
        chance = np.clip(_probability(traits @ fitted), 1e-9, 1 - 1e-9)
        loss = -(weight * np.log(np.where(toxic, chance, 1 - chance))).sum()
        if loss < least_loss:
            best, least_loss = ToxicityModel(dictionaries, least_gain, tuple(fitted)), loss
    return best


def train_dictionaries(texts: DataFrame) -> Dictionaries | None:
    """Dictionaries from rows of (text, toxic 0 or 1), or None without texts of both kinds.

    Words rank by the number of texts that hold them, toxic ones by how much they tell.
    The highest rank stands last, where a match costs least.
    """

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind in (0, 1):
                counts = Counter(chain.from_iterable(
                    {code for codes in word_codes(text.as_py()) for code in codes}
                    for text, toxic in zip(batch.column("text"), batch.column("toxic")) if toxic.as_py() == kind))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(counts, pa.binary()), pa.array([kind] * len(counts), pa.int32()),
                     pa.array(counts.values(), pa.int64())], ["code", "toxic", "n"])

    sizes = {row["toxic"]: row["count"] for row in texts.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    words = written(
        texts.select("text", "toxic").mapInArrow(counted, "code binary, toxic int, n bigint").groupBy("code").agg(
            F.sum(F.col("n") * F.col("toxic")).alias("toxic"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("ordinary"))
        .withColumn("expected", (F.col("ordinary") + 1) * (sizes[1] / (sizes[0] + 2))), "toxic-words")
    telling = F.col("toxic") - F.col("expected") > LEAST_DEVIATIONS * F.sqrt("expected")
    toxic = words.where(telling).orderBy((-F.col("toxic") * F.log(F.col("toxic") / F.col("expected"))), "code")
    toxic = [bytes(row["code"]) for row in toxic.limit(TOXIC_WORDS).select("code").collect()]
    common = words.where(~F.col("code").isin(toxic) & (F.col("ordinary") > 0)).orderBy(F.desc("ordinary"), "code")
    common = [bytes(row["code"]) for row in common.limit(ORDINARY_WORDS).select("code").collect()]
    return Dictionaries(b"".join(common[::-1]), b"".join(common[::-1] + toxic[::-1]))


def learn_toxicity(documents: DataFrame, labels: DataFrame,
                   per_label: int = LEARNT_PER_LABEL) -> ToxicityModel:
    """A model from texts (doc_id, text) and labels (doc_id, toxic 0 or 1).

    The hash of doc_id picks about ``per_label`` documents of each label; three quarters of
    them make the dictionaries and the others calibrate.  Null texts and labels are passed
    over.  Where either part lacks toxic or ordinary texts, the model scores everything 0.
    """
    labels = labels.where("toxic is not null").selectExpr("doc_id", "cast(toxic <> 0 as int) as toxic")
    sizes = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, per_label / sizes.get(1, 1)).otherwise(per_label / sizes.get(0, 1))
    chosen = labels.where(hash_place("doc_id") < share).withColumn("trains", hash_place("doc_id", "toxic") >= 0.25)
    # At most about 2 * per_label rows, so they are sent to the documents.
    sample = written(documents.where("text is not null").select("doc_id", "text")
                     .join(F.broadcast(chosen), "doc_id").select("text", "toxic", "trains"), "toxic-labels")
    dictionaries = train_dictionaries(sample.where("trains"))
    if dictionaries is None:
        return ToxicityModel(None)

    def gained(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gains = [dictionaries.gains(text.as_py()).tolist() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(gains, pa.list_(pa.int64())), batch.column("toxic")], ["gains", "toxic"])

    rows = sorted(map(tuple, sample.where("not trains").select("text", "toxic")
                      .mapInArrow(gained, "gains array<bigint>, toxic int").collect()))
    toxic = np.array([row[1] for row in rows])
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(None)
    # Each label weighs as much as all its documents, not only those picked.
    weight = np.where(toxic == 1, sizes[1] / toxic.sum(), sizes[0] / (1 - toxic).sum())
    return calibrate(dictionaries, np.array([row[0] for row in rows]), toxic, weight * len(rows) / sum(sizes.values()))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The columns of ``documents`` with score (0 to 1) and predicted (1 from 0.5) for each whole text.

    Null and empty texts are scored as texts without any window.  Equal texts have equal
    scores.  Existing columns named score or predicted are replaced.
    """
    columns = [name for name in documents.columns if name not in ("score", "predicted")]
    narrow = documents.select(*columns)
    schema = documents.select(*columns).schema.add("score", "double")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "score"])

    return narrow.mapInArrow(scored, schema).withColumn("predicted", F.expr("cast(score >= 0.5 as int)"))


def held_out() -> F.Column:
    """Whether a document's label is kept from learning, a fifth of all by a checksum of doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels not held out."""
    documents = read_table(spark, folder, "documents")
    model = learn_toxicity(documents, read_table(spark, folder, "labels").where(~held_out()))
    texts = documents.select("doc_id", held_out().alias("held_out"), "text")
    return score_toxicity(texts, model).drop("text")
