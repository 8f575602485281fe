"""Documents that are or hold a known licence text, by the digest of a canonical form.

Looked up are the whole text, each line and each paragraph.

Two texts have one canonical form if they differ only in case, punctuation, white space,
copyright lines and spellings that mean the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.license_texts import license_texts
from fareflow.llm.tables import read_table, written

#: Lines that state who holds the copyright, and when, and no more.
COPYRIGHT_LINE = (r"(?m)^[^\p{L}\n©]*(?:copyright|\(c\)|©)[^\n]*(?:\d{4}|<year>|\[year\]|\[yyyy\]|\(c\)|©)[^\n]*$"
                  r"|^[^\p{L}\n]*all rights reserved[^\p{L}\n]*$")
#: Spellings that mean the same in a licence, in lower case.
SPELLINGS = {
    "licence": "license", "sub-license": "sublicense", "sub license": "sublicense",
    "non-infringement": "noninfringement", "non-commercial": "noncommercial", "copyright owner": "copyright holder",
    "per cent": "percent", "acknowledgement": "acknowledgment", "organisation": "organization",
    "authorisation": "authorization", "authorised": "authorized", "favour": "favor", "behaviour": "behavior",
    "fulfilment": "fulfillment", "judgement": "judgment", "whilst": "while", "https://": "http://", "&": " and ",
}


def canonical_lines(text: Column) -> Column:
    """Lower-case words of a text, one space or line break apart, without copyright lines.

    Two line breaks or more part paragraphs.
    """
    plain = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    for spelling, usual in SPELLINGS.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(usual))
    return F.trim(F.regexp_replace(F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " "), " ?\n ?", "\n"))


def _joined(lines: Column) -> Column:
    return F.trim(F.regexp_replace(lines, "\n+", " "))


def canonical_text(text: Column) -> Column:
    """Lower-case words of a text, one space apart, without copyright lines."""
    return _joined(canonical_lines(text))


def scan_licenses(documents: DataFrame, known: DataFrame) -> DataFrame:
    """doc_id, digest, license and notices of every document.

    ``known`` has license and text.  ``digest`` is the SHA-256 of the canonical form, null
    for a null text.  ``notices`` names the known texts that are a line or a paragraph of
    the document, lines first.  ``license`` is the known text that the whole document is,
    else the first of its notices, else null.  Known texts of one canonical form count as the
    first by name; those with no words match nothing.  Repeated rows stay as they are.
    """
    # Written down, the known digests have a measured size by which Spark picks the hash join.
    names = written(known.where(canonical_text(F.col("text")) != "")
                    .groupBy(F.sha2(canonical_text(F.col("text")), 256).alias("digest"))
                    .agg(F.min("license").alias("license")), "license-digests")
    lines = documents.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    parts = F.concat(F.split("lines", "\n+"), F.transform(F.split("lines", "\n\n+"), _joined))
    digests = F.array_distinct(F.transform(parts, lambda part: F.sha2(part, 256)))
    texts = lines.select("doc_id", F.xxhash64("lines").alias("layout"), F.sha2(_joined(F.col("lines")), 256).alias("whole"),
                         F.coalesce(digests, F.array().cast("array<string>")).alias("parts"))
    # Place 0 is the whole text; it stays, so that every document does, whether known or not.
    looked_up = (texts.select("doc_id", "layout", "whole", F.posexplode(F.concat(F.array("whole"), "parts")).alias("place", "digest"))
                 .join(names, "digest", "left").where("place = 0 or license is not null"))
    notices = F.array_sort(F.collect_set(F.when(F.col("place") > 0, F.struct("place", "license"))))
    found = looked_up.groupBy("doc_id", "layout", "whole").agg(
        F.count_if(F.col("place") == 0).alias("copies"),
        F.max(F.when(F.col("place") == 0, F.col("license"))).alias("license"), notices.alias("notices"))
    return (found.withColumn("notices", F.array_distinct(F.col("notices.license")))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("doc_id", F.col("whole").alias("digest"),
                    F.coalesce("license", F.try_element_at("notices", F.lit(1))).alias("license"), "notices"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts in the documents table, by the texts that come with the library."""
    known = spark.createDataFrame(list(license_texts().items()), "license string, text string")
    return scan_licenses(read_table(spark, folder, "documents"), known)
