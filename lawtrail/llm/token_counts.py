"""Token counts of whole texts, without producing token ids."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lawtrail.llm.batches import map_lists
from lawtrail.llm.byte_pairs import vocabulary


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every text, by a byte-level vocabulary file.

    Tokens are counted by merging byte pairs, lowest rank first; each distinct piece is
    merged once and then remembered. Special strings count as one token. Null and empty
    texts have no bytes and no tokens; repeated rows are each answered; other columns
    are ignored. The file must be readable under the same path on every worker.
    """

    def setup():
        count = vocabulary(vocabulary_path).count
        return lambda ids, texts: (ids, [len((t or "").encode()) for t in texts], [count(t or "") for t in texts])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_lists(docs.select("doc_id", "text"), setup, f"doc_id {id_type}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, sf_dir: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    counts = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
