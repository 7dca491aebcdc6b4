"""A corpus made ready for training: documents in, packed token sequences out.

Toxic documents go, one document of each group of near duplicates stays, long
repeated strings are cut out, documents that hold benchmark passages go, and the
rest is packed.  Every stage reads what the one before it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.contamination import find_benchmark_passages
from tidemark.llm.neardup import link_near_duplicates
from tidemark.llm.packing import pack_documents
from tidemark.llm.substrings import remove_repeated_substrings
from tidemark.llm.toxicity import fit_toxicity, with_toxicity
from tidemark.sources.tables import written

#: A passage of 50 words of three letters, with the spaces between them.
PASSAGE_BYTES = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are less likely toxic than not."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return with_toxicity(docs, model, "_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id, null last.

    Rows are told apart by a number of their own, so that repeated and null ids are
    no exception.  Texts without words are in no group and stay."""
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()))
    linked = written(link_near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id"))
    members = rows.select("_row", "doc_id").join(linked, "_row")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("_row"))
    return rows.join(linked.select("_row").join(first, "_row", "left_anti"), "_row", "left_anti").select(*docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the strings that the corpus repeats, if as long as a passage of 50 short words.

    ``n_chars`` is counted anew."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text"))
    cut = remove_repeated_substrings(docs, PASSAGE_BYTES, whole_characters=True, carried=others)
    text = F.when(F.col("n_bytes") > 0, F.col("kept").cast("string")).otherwise(F.lit("")).alias("text")
    values = {"doc_id": F.col("doc_id"), "text": text} | {c: F.col("carried")[c].alias(c) for c in others}
    if "n_chars" in values:
        values["n_chars"] = F.length(F.col("kept").cast("string")).cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return cut.select(*(values[c] for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item, whatever their ids."""
    found = find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    # Whether a document holds a passage depends on its text alone.
    key = F.xxhash64(F.col("text").cast("string"))
    leaks = found.where("size(hits) > 0").select(key.alias("_text")).distinct()
    return docs.withColumn("_text", key).join(leaks, "_text", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("benchmark passages", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder that also holds labels and benchmark."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
