"""Mixing documents to target weights of domains they belong to only in part.

A classifier trained on the labelled documents gives every document a probability for
each domain.  A non-negative rate per document is then fitted by projected gradient
descent, so that the expected tokens of each domain match the targets in the least
squares sense.  Only two sums per domain leave the executors in each step.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.tables import hash_place, read_table, written

#: Domains in the order of their numbers, with the share of tokens each should have.
TARGETS = {"good": 0.88, "poor": 0.12, "toxic": 0.0}
#: Labelled documents the classifier is trained on, at most about so many.
SAMPLE = 20_000
FEATURES = 1 << 16
#: The fit ends when a step moves no domain by more than this part of its own way to the
#: target, however small the domain, or after STEPS.
TOLERANCE = 1e-3
STEPS = 200
#: Gaps below this share of all words are rounding.
LEAST_GAP = 1e-12


def domain_number() -> F.Column:
    """Domain of a labelled row: toxic, else good or poor by quality."""
    return F.when(F.col("toxic") == 1, 2.0).when(F.col("quality") == 1, 0.0).otherwise(1.0)


def domain_posteriors(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, n_words and posterior (one probability per domain of TARGETS) of every document.

    A null text counts as empty.  Without any labelled document of two domains or more,
    all domains are equally likely.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    labels = labels.where("quality is not null and toxic is not null").select(
        "doc_id", domain_number().alias("label"))
    part = SAMPLE / max(1, labels.count())
    sample = written(
        texts.join(labels.where(hash_place("doc_id") < part), "doc_id"), "labelled")
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[\s\p{Punct}]+")
    if sample.select("label").distinct().count() < 2:
        equal = F.array_repeat(F.lit(1.0 / len(TARGETS)), len(TARGETS))
        return words.transform(texts).select("doc_id", F.size("words").cast("bigint").alias("n_words"),
                                             equal.alias("posterior"))
    model = Pipeline(stages=[
        words, HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(regParam=0.003, elasticNetParam=1.0, maxIter=20,
                                                    family="multinomial")]).fit(sample)
    known = model.stages[-1].numClasses
    posterior = F.concat(vector_to_array("probability"),
                         F.array_repeat(F.lit(0.0), max(0, len(TARGETS) - known)))
    return model.transform(texts).select(
        "doc_id", F.size("words").cast("bigint").alias("n_words"), posterior.alias("posterior"))


def _rates(posteriors: np.ndarray, steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rates after the given steps down the gradient, from 1 each and never below 0.

    A document's step is as long as its domains are rare, so that a rare domain moves as
    fast as a common one.  ``steps`` has the error of all shares before each step, after the
    shares themselves.  The second array is where the next gradient is taken: ahead of the
    rates by momentum.  The third is how far the last step moved each rate.
    """
    rates = ahead = np.ones(len(posteriors))
    moved = np.zeros(len(posteriors))
    if steps:
        posteriors = posteriors / np.maximum(posteriors @ steps[0], np.finfo(float).tiny)[:, None]
    for number, step in enumerate(steps[1:]):
        before, rates = rates, np.maximum(0.0, ahead - posteriors @ step)
        moved = np.abs(ahead - rates)
        ahead = rates + number / (number + 3) * (rates - before)
    return rates, ahead, moved


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def fit_rates(documents: DataFrame, targets: list[float | None]) -> DataFrame:
    """``documents`` (doc_id, n_words, posterior) with the fitted rate of each.

    Over all documents, sum(rate * n_words * posterior) comes as close to ``targets``
    times all words as rates from 0 up allow; a target of None is what the domain has now.
    A rate states how often a document is to be used on average.  A document's rate follows
    from its posterior and the steps taken, so no rates are stored between steps.
    """
    width = len(targets)
    total = documents.agg(F.sum("n_words")).head()[0] or 0
    steps: list[np.ndarray] = []

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, width))
        for batch in batches:
            shares = _matrix(batch.column("posterior"), width)
            sums += (np.stack(_rates(shares, steps)[1:]) * batch.column("n_words").to_numpy()) @ shares
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(width), pa.int32()), pa.array(sums[0]), pa.array(sums[1])], ["domain", "words", "moved"])

    while total and len(steps) <= STEPS:
        sums = (documents.mapInArrow(summed, "domain int, words double, moved double")
                .groupBy("domain").agg(F.sum("words"), F.sum("moved")).collect())
        shares, moved = np.array([row[1:] for row in sorted(sums)]).T / total
        if not steps:
            wanted = np.array([share if target is None else target for share, target in zip(shares, targets)])
            gaps = np.abs(shares - wanted)
            if gaps.max() < LEAST_GAP:
                break
            # A domain that is on target is to stay there as exactly as the furthest one gets to its own.
            gaps = np.where(gaps < LEAST_GAP, gaps.max(), gaps)
            steps.append(shares)
        elif (moved <= TOLERANCE * gaps).all():
            break
        steps.append(shares - wanted)

    def rated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rates = _rates(_matrix(batch.column("posterior"), width), steps)[0]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rates)], [*batch.schema.names, "rate"])

    return documents.mapInArrow(rated, documents.select("*").schema.add("rate", "double"))


def mix(documents: DataFrame, labels: DataFrame, targets: dict[str, float | None] = TARGETS) -> DataFrame:
    """doc_id, n_words, posterior and rate of every document.

    ``targets`` are shares of all words by domain; None leaves a domain at its share.
    """
    posteriors = written(domain_posteriors(documents, labels), "posteriors")
    return fit_rates(posteriors, [targets[name] for name in TARGETS])


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rates of the documents table for the usual targets."""
    return mix(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
