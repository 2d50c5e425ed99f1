"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents its predecessor kept and returns those it keeps, with the
same columns; the last returns packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lawtrail.llm.batches import content_key
from lawtrail.llm.decontamination import find_passages
from lawtrail.llm.packing import pack
from lawtrail.llm.quality import fit_quality, score_quality
from lawtrail.llm.repeated_text import find_repeats, without_spans
from lawtrail.llm.similarity_join import near_duplicates
from lawtrail.session import new_scratch_dir

#: Bytes of a string that may not occur twice; a passage of fifty words is longer.
REPEATED_BYTES = 200


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Documents with their whole row in place of the id, so that it comes back beside a result."""
    return docs.select(F.struct(*docs.columns).alias("doc_id"), "text")


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out texts that read more like those labelled bad than like those labelled good.

    Null and empty texts are scored as any other; repeated rows share one fate.
    """
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(_whole_rows(docs), model).where("score >= 0.5").select("doc_id.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of least id in each group of near-duplicates, and all documents without words.

    Of rows that repeat each other in id and text one is kept.
    """
    found = near_duplicates(docs)
    group = F.coalesce(F.col("cluster").cast("string").cast("binary"), "key")
    kept = found.groupBy(group.alias("group")).agg(F.min(F.struct("doc_id", "key")).alias("first")).select("first.key")
    keyed = docs.select(content_key().alias("key"), F.struct(*docs.columns).alias("row"))
    return keyed.join(kept.hint("shuffle_hash"), "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that also occur elsewhere out of the texts; the documents stay, with the rest of their text.

    Null texts become empty. Repeated rows repeat each other, so both lose what they share.
    """
    others = [c for c in docs.columns if c != "text"]
    found = find_repeats(docs.select(F.struct(*others).alias("doc_id"), "text"), REPEATED_BYTES)

    @F.udf("string")
    def rest(data, spans):
        return without_spans(bytes(data), spans).decode(errors="ignore")

    text = F.when(F.size("spans") > 0, rest("data", "spans")).otherwise(F.col("data").cast("string"))
    out = found.select("doc_id.*", text.alias("text"))
    if "n_chars" in others:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold ten consecutive words of a benchmark item; null and empty texts hold none."""
    found = find_passages(spark, _whole_rows(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(F.size("spans") == 0).select("doc_id.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all remaining documents in sequences of 1,024; a null or empty text is a closing id alone."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written under the shared scratch folder and read again."""
    folder = new_scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
