"""Fingerprints of texts that stay comparable however unequal the texts are.

The fingerprint of a text keeps the hashes of its word shingles that lie below a
fixed fraction of the hash range.  It thus grows with the text, the fingerprint
of joined texts is the union of theirs, and of a short text and a long one that
holds it the same hashes are kept.  The least hash is kept always, so that short
texts have a fingerprint too.  All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: One of so many hashes is kept.
SCALE = 8
#: Text that one task orders by id.
RANGE_BYTES = 8 << 20


def with_sketch(df: DataFrame, text: str, name: str, scale: int = SCALE) -> DataFrame:
    """Add the ascending distinct hashes that make up the fingerprint of a text column.

    Words are what white space parts, taken unchanged.  A text of fewer than five
    words is one shingle; a null or blank text has no hashes.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), lambda w: w != "")
    df = df.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    last = F.size("_words") - SHINGLE_WORDS
    at = lambda i, k: F.get("_words", i + k)
    shingles = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(at(i, k) for k in range(SHINGLE_WORDS))))
    df = df.withColumn("_hashes", F.when(last >= 0, shingles).when(F.size("_words") > 0, F.array(F.xxhash64("_words")))
                       .otherwise(F.expr("CAST(array() AS array<long>)")))
    limit = -(1 << 63) + (1 << 64) // scale
    kept = F.when(F.size("_hashes") > 0, F.array_sort(F.array_union(
        F.filter("_hashes", lambda h: h < limit), F.array(F.array_min("_hashes"))))).otherwise(F.col("_hashes"))
    return df.withColumn(name, kept).drop("_words", "_hashes")


def containment(a: str, b: str) -> Column:
    """The share of the smaller text's shingles that the other text holds too, estimated from
    two sketches; 1 for two empty ones, 0 if one is empty."""
    least = F.least(F.size(a), F.size(b))
    return F.when(least > 0, F.size(F.array_intersect(a, b)) / least).otherwise((F.size(a) == F.size(b)).cast("double"))


def resemblance(a: str, b: str) -> Column:
    """The shared part of all shingles of two texts, estimated from two sketches."""
    either = F.size(F.array_union(a, b))
    return F.when(either > 0, F.size(F.array_intersect(a, b)) / either).otherwise(F.lit(1.0))


def hex_digits(sketch: str) -> Column:
    return F.concat_ws("", F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")))


def _range_of(ids: list[int]) -> Column:
    """How many of the sorted ids are at most doc_id, found in two steps."""
    if not ids:
        return F.lit(0)
    step = max(1, int(len(ids) ** 0.5))
    blocks = [ids[i:i + step] for i in range(0, len(ids), step)]
    doc = F.coalesce("doc_id", F.lit(2**63 - 1))
    below = lambda values: F.size(F.filter(values, lambda x: x <= doc))
    block = F.greatest(below(F.lit([b[0] for b in blocks])) - 1, F.lit(0))
    return block * step + below(F.get(F.lit([b + [2**63 - 1] * (step - len(b)) if len(b) < step else b for b in blocks]), block))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the document that follows by ``doc_id``; the first follows the last.

    Ranges of ids are ordered apart.  The first document of each range is also
    given to the range before, so none needs a task of its own for all.  A null id
    comes last; rows of one id follow each other in any order.
    """
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // RANGE_BYTES))
    shares = [k / parts for k in range(1, parts)]
    ids = sorted(set(docs.select(F.percentile_approx("doc_id", shares, 100 * parts)).first()[0] or [])) if shares else []
    dealt = docs.withColumn("_range", _range_of(ids))
    firsts = {r[0]: r[1] for r in dealt.groupBy("_range").agg(F.min("doc_id")).collect() if r[1] is not None}
    filled = sorted(firsts)
    before = dict(zip(filled, [filled[-1:], *([k] for k in filled)]))
    of_range = lambda values: F.get(F.lit([values.get(k, -1) for k in range(max(filled, default=0) + 1)]).cast("array<long>"), F.col("_range"))
    first = F.coalesce((F.col("doc_id") == of_range(firsts)) & F.lit(bool(firsts)), F.lit(False))
    copies = F.array(F.struct(F.col("_range").cast("long").alias("to"), F.lit(0).alias("copy")),
                     F.struct(of_range({k: v[0] for k, v in before.items()}).alias("to"),
                              F.when(F.col("_range") == min(filled, default=0), 2).otherwise(1).alias("copy")))
    own = dealt.withColumn("_at", F.explode(F.when(first, copies).otherwise(F.slice(copies, 1, 1))))
    follows = Window.partitionBy("_at.to").orderBy(F.col("_at.copy") == 2, F.col("doc_id").asc_nulls_last(), "_at.copy")
    return (own.withColumns({f"next_{c}": F.lead(c).over(follows) for c in columns})
            .where("_at.copy = 0").select(*docs.columns, *(f"next_{c}" for c in columns)))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of a half-replaced version of it, and how alike they are.

    The edited text has the last half of the characters replaced by as many from the
    start of the next document, or all it has.  ``near_edited`` and ``near_next`` are
    estimated containments, ``jaccard_edited`` and ``jaccard_next`` resemblances.  A
    null text is empty; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    both = with_next(with_sketch(docs, "text", "sketch"), ["text", "sketch"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    both = both.select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "sketch", "next_sketch")
    both = with_sketch(both, "edited", "edited_sketch")
    return both.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        hex_digits("sketch").alias("fingerprint"), hex_digits("edited_sketch").alias("edited_fingerprint"),
        containment("sketch", "edited_sketch").alias("near_edited"), containment("sketch", "next_sketch").alias("near_next"),
        resemblance("sketch", "edited_sketch").alias("jaccard_edited"), resemblance("sketch", "next_sketch").alias("jaccard_next"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with edited texts and with their neighbours."""
    return edited_fingerprints(spark.read.parquet(f"{sf_dir}/documents.parquet"))
