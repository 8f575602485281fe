"""The stages from raw documents to training sequences, on made-up texts."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
STAGES = dict(corpus_pipeline.STAGES)
PASSAGE = " ".join(f"shared{letter}" for letter in "abcdefghijklmnopqrst")


@pytest.fixture(scope="module")
def texts():
    """Clean texts 0 to 79, toxic ones 80 to 99, then copies, a shared passage and odd ones."""
    rng = random.Random(11)

    def words(prefix, count):
        return [prefix + "".join(rng.choices("aeioulmnrst", k=5)) for _ in range(count)]

    plain, rude = words("", 300), words("zz", 12)
    made = [" ".join(rng.choices(plain, k=60)) for _ in range(80)]
    made += [" ".join(rng.choices(plain, k=30) + rng.choices(rude, k=30)) for _ in range(20)]
    made += [made[0], made[1].upper(), f"{PASSAGE} {' '.join(rng.choices(plain, k=40))}", f"{' '.join(rng.choices(plain, k=40))} {PASSAGE}"]
    return made + [PASSAGE, None, "", "12 345 -- 6"]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    table(spark, texts).write.parquet(f"{path}/documents.parquet")
    labels = [(number, 1, int(number >= 80)) for number in range(100) if number % 4]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def table(spark, texts):
    return spark.createDataFrame([(n, text, "en", "s", len(text or "")) for n, text in enumerate(texts)], SCHEMA)


def kept(spark, stage, texts, folder):
    documents = table(spark, texts)
    result = STAGES[stage](spark, documents, folder)
    assert result.columns == documents.columns
    return {row.doc_id: row for row in result.collect()}


def test_only_texts_without_a_language_go(spark, texts, folder):
    assert set(kept(spark, "language", texts, folder)) == set(range(105))


def test_the_first_of_near_duplicates_stays(spark, texts, folder):
    found = kept(spark, "near duplicates", [*texts[:100], texts[0], texts[1].upper(), None, ""], folder)
    assert set(found) == {*range(100), 102}


def test_later_copies_of_a_passage_are_cut(spark, texts, folder):
    found = kept(spark, "repeated passages", [*texts[:80], *texts[102:107]], folder)
    assert set(found) == {*range(82), 83, 84}  # nothing is left of text 82, the passage itself
    assert found[80].text == texts[102] and PASSAGE not in found[81].text
    assert f"{found[81].text} {PASSAGE}" == texts[103] and found[81].n_chars == len(found[81].text)


def test_mixing_leaves_toxic_texts_out(spark, texts, folder):
    assert set(kept(spark, "mixing", texts[:100], folder)) == set(range(80))


def test_all_stages_in_a_row(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert {row.doc_id for row in packed.select("doc_id").distinct().collect()} == {*range(80), 102, 103}
