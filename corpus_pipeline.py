"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before has kept.  All but the last return the columns of the
documents table, so a stage can be left out or run on its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.language_id import UNDETERMINED, held_out, identify_languages, learn_filter
from fareflow.llm.mixing import mix
from fareflow.llm.packing import pack_documents
from fareflow.llm.simhash import near_duplicates
from fareflow.llm.substring_dedup import without_repeats
from fareflow.llm.tables import read_table, written
from fareflow.llm.token_count import VOCABULARY

#: Clean domains keep their share of words; nothing toxic is wanted.
PIPELINE_TARGETS = {"good": None, "poor": None, "toxic": 0.0}


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose text is in some language."""
    known = learn_filter(docs.where(~held_out()))
    return identify_languages(docs, known).where(F.col("lang_pred") != UNDETERMINED).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    kept = near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that an earlier document has, and documents of which nothing is left."""
    rest = without_repeats(docs).where("n_removed = 0 or text <> ''")
    return rest.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose rate for the wanted mixture rounds to one or more."""
    rates = mix(docs, read_table(spark, sf_dir, "labels"), PIPELINE_TARGETS)
    return docs.join(rates.where("rate >= 0.5").select("doc_id"), "doc_id", "left_semi")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts into training sequences: doc_id, start, n_tokens and bin_id."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("language", drop_unknown_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each one keeps."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
