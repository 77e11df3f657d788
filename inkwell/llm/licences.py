"""Find licence texts and notices by the digest of their canonical form.

Copies of one licence differ in case, punctuation, line breaks, spelling and
the names in their copyright lines. With all that made equal, a text is a copy
exactly when its digest is that of a known licence, so a scan is one hash join
of digests, however long the texts and however many the licences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that count as the same word in licence texts: each maps to the form used in digests.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze", "artefact": "artifact",
    "authorisation": "authorization", "authorised": "authorized", "behaviour": "behavior", "cancelled": "canceled",
    "catalogue": "catalog", "centre": "center", "favour": "favor", "fulfil": "fulfill", "fulfilment": "fulfillment",
    "initialise": "initialize", "judgement": "judgment", "labelling": "labeling", "labour": "labor",
    "licence": "license", "licences": "licenses", "licenced": "licensed", "maximise": "maximize",
    "modelled": "modeled", "modelling": "modeling", "noncommercial": "non commercial", "offence": "offense",
    "optimise": "optimize", "organisation": "organization", "organise": "organize", "practise": "practice",
    "programme": "program", "realise": "realize", "recognise": "recognize", "signalling": "signaling",
    "sublicence": "sublicense", "utilisation": "utilization", "whilst": "while", "wilful": "willful",
}

# Short notices that stand for a licence, by SPDX identifier.
NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "This project is licensed under the MIT License."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License 2.0."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "Licensed under the GNU General Public License, version 3."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
}

# SHA-256 of the canonical form of whole licence texts, with and without their usual titles, by SPDX identifier.
TEXT_DIGESTS = {
    "MIT": [
        "0cf21bdfd1964a97a8615e128534845826afbc887edc95aa5c925cbf64386b5c",
        "35a446201226de6b27cfb7106d0f6c697f63bfeac2913dcf89024911e66ef164",
        "6c833965e9ca4cf8095655005226f24fe8bf7b1605dbe513204837a7371fa127",
    ],
    "ISC": [
        "217da0747cec63a2e734185db11cbaa819bcd9e5b83cd12f812128fffe66e26a",
        "f172f90a892d869d5d840d5f4363218a9b21bdb1bd3925ba9c752d1660134fee",
    ],
    "0BSD": [
        "25a274d52b3014d9bd64e0f3362fd279ac1655f163d5c518f6b9f6c43354802c",
    ],
    "BSD-2-Clause": [
        "a56fee4b2f66331ed54da4950ef9c9391453fd1490b4d8ea202bc29683bcbd30",
        "447686a56472ea2e9713ca89034ee666e6646bd1a33eba38690cb875708663e2",
    ],
    "BSD-3-Clause": [
        "9b83d3dee0616d07b82a272dd9bf5134a9f402b750f5ee6188458073b0a32ff2",
        "cc65957a28f15bbcef5b0c23770aae3bd8462cb25904250f77a812ab3b2efe15",
    ],
    "Apache-2.0": [
        "e87dea5078ce2faaea46d3475af18d30a5c0ac0f09425b60b3e0c6569f72f8d2",
    ],
    "GPL-2.0": [
        "331b500eb3c5ee796906547305df82fff4a35b3aa03c1d3ea84d32078292b2e6",
    ],
    "GPL-3.0": [
        "a8cd54d6683aa630f0b8d05d56184ad91dc486756da2df61c94d3e4e8d5ecb68",
    ],
    "LGPL-2.1": [
        "4d55922bdeafabde164d75448bbfb0b474bf952bbb541325364010900acd9891",
    ],
    "LGPL-3.0": [
        "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be",
    ],
    "MPL-2.0": [
        "f82071285728ca3ec7685ee9bc4acdae0b8267142a4d20b8f1805eabedb4a98a",
    ],
    "CC0-1.0": [
        "96bdc7f63190fb4bd1ae584b890300ed7517d858b34c945642a3b9b2f1612a5f",
    ],
}

_COPYRIGHT_LINE = (r"(?m)^[^\p{L}\p{N}\n(©]*(?:copyright\s*(?:\(c\)|©|[\d<\[{]|by\b)|\(c\)\s*[\d<\[{]|©)[^\n]*$"
                   r"|^[^\p{L}\p{N}\n]*all rights reserved[^\p{L}\p{N}\n]*$")


def canonical_lines(text: Column) -> Column:
    """Lower case, without copyright lines and punctuation, one spelling for each word; line breaks stay."""
    plain = F.regexp_replace(F.lower(F.regexp_replace(text, "\r\n?", "\n")), _COPYRIGHT_LINE, "")
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")
    words = F.create_map(*[F.lit(x) for pair in EQUIVALENT_WORDS.items() for x in pair])
    found = F.regexp_like(plain, F.lit(r"\b(?:" + "|".join(EQUIVALENT_WORDS) + r")\b"))
    respelled = F.array_join(F.transform(F.split(plain, "(?<=[ \n])|(?=[ \n])"), lambda w: F.coalesce(words[w], w)), "")
    return F.when(found, respelled).otherwise(plain)


def digest(canonical: Column) -> Column:
    """SHA-256 of canonical text, however it is broken into lines; null if nothing is left of it."""
    joined = F.trim(F.regexp_replace(canonical, r"[ \n]+", " "))
    return F.when(joined != "", F.sha2(joined, 256))


def known_licences(spark: SparkSession, texts: DataFrame | None = None) -> DataFrame:
    """(digest, license) of the built-in licences and notices, and of further ``texts`` (license, text)."""
    notices = [(name, text) for name, lines in NOTICES.items() for text in lines]
    more = spark.createDataFrame(notices, "license string, text string")
    if texts is not None:
        more = more.union(texts.select("license", "text"))
    listed = spark.createDataFrame([(d, name) for name, digests in TEXT_DIGESTS.items() for d in digests], "digest string, license string")
    both = listed.union(more.select(digest(canonical_lines(F.col("text"))), "license"))
    return both.where("digest is not null").groupBy("digest").agg(F.min("license").alias("license"))


def scan_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, text_digest, license and notices.

    ``license`` is the licence that the whole text is a copy of, or null;
    ``notices`` lists the licences (sorted, each once) of which a single line
    of the text is a copy. Null texts and texts without a letter or digit have
    a null digest and match nothing. Repeated rows stay; rows that share an id
    and differ in text keep their own results.
    """
    whole = docs.select(F.col(id_col).alias("id"), canonical_lines(F.col(text_col)).alias("text"),
                        F.xxhash64(text_col).alias("key"))
    digests = whole.select("id", "key", digest(F.col("text")).alias("digest"))
    lines = whole.select("id", "key", F.explode(F.array_distinct(F.split("text", "\n"))).alias("line")).select(
        "id", "key", digest(F.col("line")).alias("digest"))
    notices = lines.join(known, "digest").groupBy("id", "key").agg(
        F.sort_array(F.collect_set("license")).alias("notices")).withColumnRenamed("id", "of")
    named = digests.join(known, "digest", "left")
    return named.join(notices, named["id"].eqNullSafe(notices["of"]) & (named["key"] == notices["key"]), "left").select(
        F.col("id").alias(id_col), F.col("digest").alias("text_digest"), "license",
        F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
