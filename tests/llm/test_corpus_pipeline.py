"""Each stage of the corpus pipeline on made-up odd rows, and all of them in a row."""

from collections import Counter

import pytest

import corpus_pipeline as stages


@pytest.fixture(scope="module")
def odd_tables(data_dir):
    return f"{data_dir}/odd"


def ids(df):
    return Counter(r.doc_id for r in df.select("doc_id").collect())


def test_quality_keeps_whole_rows(spark, odd_tables):
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet")
    kept = stages.keep_good_texts(spark, docs, odd_tables)
    assert kept.schema == docs.schema and kept.exceptAll(docs).isEmpty()
    labels = spark.read.parquet(f"{odd_tables}/labels.parquet").where("quality is not null").groupBy("doc_id").agg({"quality": "min"}).toDF("doc_id", "quality")
    share = {q: kept.join(labels.where(f"quality = {q}"), "doc_id").count() / docs.join(labels.where(f"quality = {q}"), "doc_id").count() for q in (0, 1)}
    assert share[1] > 0.8 and share[0] < 0.3


def test_one_near_duplicate_stays(spark, odd_documents):
    kept = stages.keep_one_of_near_duplicates(spark, odd_documents, "")
    assert kept.columns == odd_documents.columns and {r.key for r in kept.collect()} == {"c"}
    # 1, 2 and 3 tell one story; 6 and the row without id have one text; texts without words all stay.
    assert ids(kept) == Counter([1, 4, 5, 7, 8, None])


def test_repeated_passages_go_and_the_rest_stays(spark, odd_documents):
    passage = " ".join(f"shared{i}" for i in range(60))
    texts = {11: f"first start {passage} first end", 12: f"another start {passage} another end", 13: "nothing shared"}
    docs = odd_documents.unionByName(spark.createDataFrame([(*r, "x", "c", 1) for r in texts.items()], odd_documents.schema))
    cut = stages.cut_repeated_passages(spark, docs, "")
    assert cut.columns == docs.columns and ids(cut) == ids(docs)
    text = {r.doc_id: r.text for r in cut.collect()}
    # White space around the passage is the same in both texts, so it goes too; " start" and its like are part of the repeat.
    assert text[11] == "firstfirst end" and text[12] == "anotheranother end" and text[13] == "nothing shared"
    assert text[4] == text[5] == text[3] == "" and text[6] == "short text"


def test_benchmark_texts_go(spark, odd_documents, tmp_path):
    story = next(r.text for r in odd_documents.collect() if r.doc_id == 1)
    items = [(1, " ".join(story.upper().split()[30:45])), (2, None), (3, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = stages.drop_benchmark_texts(spark, odd_documents, str(tmp_path))
    assert kept.columns == odd_documents.columns and ids(kept) == Counter([4, 5, None, 6, 7, 8])


def test_packing_keeps_every_document(spark, odd_documents):
    packed = stages.pack_sequences(spark, odd_documents, "").collect()
    assert {r.doc_id for r in packed} == set(ids(odd_documents))
    filled = Counter()
    for r in packed:
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 1024


def test_all_stages(spark, odd_tables):
    packed = stages.run(spark, odd_tables)
    documents = ids(spark.read.parquet(f"{odd_tables}/documents.parquet"))
    assert 0 < packed.select("doc_id").distinct().count() < len(documents) and ids(packed).keys() <= documents.keys()
