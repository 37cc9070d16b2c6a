"""From stored documents to packed training sequences.

Documents without an id leave at the first stage, as do those without text,
which have no words to judge.

Each stage takes the documents that the one before it kept, and all but the last
return the columns of ``documents``. ``run`` writes each stage's result to the
shared checkpoint folder and goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equimeans.llm.line_dedup import without_boilerplate
from equimeans.llm.line_labels import fit_on, judged
from equimeans.llm.mixing import mixed
from equimeans.llm.ngram_join import near_duplicates
from equimeans.llm.packing import packed
from equimeans.llm.staging import stage

#: Tokens in the mix, as a share of those that are left by then.
MIX_SHARE = 0.8

#: How often scarce documents are read at most.
EPOCHS = 4


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that are mostly content."""
    field = fit_on(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.join(judged(docs, field).where("kept").select("doc_id"), "doc_id", "left_semi")


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take boilerplate lines out of the texts; documents of which nothing is left go."""
    shorter = without_boilerplate(docs).where("lines_removed = 0 or trim(text) != ''")
    length = F.when(F.col("lines_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return shorter.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates: 5-word shingles, similarity 0.8.

    Of equal rows with the same id one stays; documents without words all stay.
    """
    first = near_duplicates(docs, width=5, percent=80).where("doc_id = component_id").select("doc_id")
    kept = docs.join(first, "doc_id", "left_semi")
    again = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(again, "doc_id", "left_anti").unionByName(once)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring domains and languages to their weights; a document stands as often as it is read."""
    times = mixed(docs, MIX_SHARE, EPOCHS).groupBy("doc_id").agg(F.max("times").alias("times")).where("times > 0")
    read = docs.join(times, "doc_id").withColumn("times", F.explode(F.sequence(F.lit(1), "times")))
    return read.select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packed(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicate_groups),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
