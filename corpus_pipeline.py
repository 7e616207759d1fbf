"""From raw documents to packed token sequences: five stages, each a Spark job of its own.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  ``run`` writes it as Parquet to
the shared work folder and hands the written table to the next stage, so a lost executor costs the
current stage's tasks only.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedvault.llm.contamination import contamination, hit_words, item_blocks
from feedvault.llm.language import UNKNOWN, fit_languages, language
from feedvault.llm.near_duplicates import near_duplicates
from feedvault.llm.packing import pack
from feedvault.llm.personal_data import redact
from feedvault.llm.work import written

LEAST_SCORE = 0.4
MOST_LEAKED = 0.5


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language is recognised; rejected are texts without letters and those
    where no language has a probability of ``LEAST_SCORE``.  Where no document has a label to learn
    from, all texts with a letter are kept."""
    net = fit_languages(docs)
    if net is None:
        return docs.where(F.col("text").cast("string").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language(F.col("text"), net))
    return found.where((F.col("_found.lang_pred") != UNKNOWN) & (F.col("_found.score") >= LEAST_SCORE)).drop("_found")


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id."""
    copies = written(near_duplicates(docs).where("not kept").select("doc_id").distinct(), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts; drop documents that are more than
    ``MOST_LEAKED`` such passages."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = docs.select(*[c for c in docs.columns if c != "text"], contamination(F.col("text"), item_blocks(items), clean=True).alias("_found"))
    kept = found.where(hit_words("_found.spans") <= MOST_LEAKED * F.col("_found.n_words"))
    length = F.when(F.size("_found.spans") > 0, F.length("_found.text")).otherwise(F.col("n_chars"))
    changed = {"text": F.col("_found.text"), "n_chars": length}
    return kept.select(*[changed.get(c, F.col(c)).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    clean = redact(docs)
    return clean.withColumn("n_chars", F.coalesce(F.length("text"), F.col("n_chars")).cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the texts' token ids into sequences of at most 2048."""
    return pack(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", end_id=50256)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
