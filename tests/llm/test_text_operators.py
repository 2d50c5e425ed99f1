"""The text operators against brute force, exact round trips and held-out accuracy, on made-up rows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lawtrail.llm import byte_pairs, decontamination, language_id, language_model, main_text, packing, quality, repeated_text
from lawtrail.llm import similarity_join, token_counts
from lawtrail.llm.components import connected_components
from lawtrail.llm.ngram_trie import BigramTrie
from lawtrail.llm.suffix_array import suffix_ranks


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_suffix_ranks_equal_sorted_suffixes():
    rng = np.random.default_rng(3)
    for _ in range(300):
        text = rng.integers(1, 4, rng.integers(0, 60))
        expected = sorted(range(len(text)), key=lambda i: text[i:].tolist())
        assert np.argsort(suffix_ranks(text)).tolist() == expected


def test_phrases_are_found_wherever_they_occur():
    chance = random.Random(5)
    for length in (1, 2, 3, 5):
        table = decontamination.PhraseTable(length)
        phrases = {tuple(chance.choice([b"a", b"b", b"c"]) for _ in range(length)) for _ in range(3)}
        for p in phrases:
            table.add(p, "x")
        words = [chance.choice([b"a", b"b", b"c"]) for _ in range(400)]
        expected = [i for i in range(len(words) - length + 1) if tuple(words[i : i + length]) in phrases]
        assert [at for at, _ in table.search(words)] == expected


@pytest.mark.parametrize("block", [3, 1000])
def test_passages_in_odd_documents(spark, odd_documents, block):
    items = [(11, "Word5 AND5, then word6"), (12, None), (13, "été"), (14, "!"), (11, "short text"), (None, "text")]
    found = decontamination.find_passages(spark, odd_documents, spark.createDataFrame(items, "item_id long, text string"), 4, block)
    by_id = {r.doc_id: r for r in found.collect()}
    assert found.count() == odd_documents.count()
    assert by_id[1].item_ids == ["11"] and by_id[8].item_ids == ["13"] and by_id[6].item_ids == ["11", "null"]
    assert by_id[4].spans == [] and by_id[4].n_words == 0 and [tuple(s) for s in by_id[6].spans] == [(0, 2)]


def test_token_counts_and_packing_agree_with_the_library(odd_documents, vocabulary_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary_path)
    ids_of = lambda t: library.encode(t or "", add_special_tokens=False).ids
    texts = ["", " a  b", "it's 12 <|endoftext|> x\n\n y ", "aaaa" * 50, "\xa0é \t z"]
    vocabulary = byte_pairs.Vocabulary(vocabulary_path)
    for t in texts:
        assert vocabulary.count(t) == len(ids_of(t)) and np.frombuffer(vocabulary.encode(t), np.uint32).tolist() == ids_of(t)
    expected = sorted(((r.doc_id, len(ids_of(r.text))) for r in odd_documents.collect()), key=repr)
    assert rows_of(token_counts.count_tokens(odd_documents, vocabulary_path), "doc_id", "n_tokens") == expected

    unique = odd_documents.where("doc_id <> 3")
    pieces = sorted(packing.pack(unique, vocabulary_path).collect(), key=lambda r: (r.doc_id, r.start))
    for r in unique.collect():
        own = [p for p in pieces if p.doc_id == r.doc_id]
        assert np.frombuffer(b"".join(p.ids for p in own), np.uint32).tolist() == [*ids_of(r.text), packing.END_ID]
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert filled.get(p.sequence_id, 0) == p.offset
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 1024


def test_repeated_bytes_equal_brute_force(odd_documents):
    length = 60
    rows = odd_documents.where("doc_id is null or doc_id <> 8").collect()
    raw = [(r.text or "").encode() for r in rows]
    seen = Counter(b[i : i + length] for b in raw for i in range(len(b) - length + 1))
    expected = []
    for r, b in zip(rows, raw):
        covered = np.zeros(len(b), bool)
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                covered[i : i + length] = True
        expected.append((r.doc_id, hashlib.md5(np.frombuffer(b, np.uint8)[~covered].tobytes()).hexdigest()))
    found = repeated_text.find_repeats(odd_documents.where("doc_id is null or doc_id <> 8"), length).collect()
    kept = [(r.doc_id, hashlib.md5(repeated_text.without_spans(bytes(r.data), r.spans)).hexdigest()) for r in found]
    assert sorted(kept, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("phrase, group", [(40, 5000), (75, 300)])
def test_a_common_phrase_is_divided_and_no_repeat_lost(spark, monkeypatch, phrase, group):
    monkeypatch.setattr(repeated_text, "GROUP", group)
    monkeypatch.setattr(repeated_text, "SORTED", 1)  # one group at a time
    compare = repeated_text._repeated_windows

    def within_limit(contexts, length):
        assert sum(len(c) + 1 for c in contexts) <= group
        return compare(contexts, length)

    monkeypatch.setattr(repeated_text, "_repeated_windows", within_limit)
    chance, length = random.Random(6), 80
    letters = lambda n: "".join(chance.choice("abcdefgh") for _ in range(n))
    common, ends = letters(phrase), [letters(60) for _ in range(12)]
    texts = [letters(90) + chance.choice(ends) + common + chance.choice(ends) + letters(90) for _ in range(120)]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    found = repeated_text.find_repeats(spark.createDataFrame(enumerate(texts), "doc_id long, text string").repartition(3), length).collect()
    for r in found:
        t = texts[r.doc_id]
        expected = {j for i in range(len(t) - length + 1) if seen[t[i : i + length]] > 1 for j in range(i, i + length)}
        assert {j for x in r.spans for j in range(x["first"], x["last"])} == expected


def test_near_duplicates_of_odd_documents(odd_documents):
    found = {r.doc_id: r for r in similarity_join.near_duplicates(odd_documents, words=3, percent=80).collect()}
    assert found[1].cluster == found[2].cluster == found[3].cluster and found[6].cluster == found[None].cluster != found[1].cluster
    assert found[4].cluster is None and found[5].n_shingles == found[7].n_shingles == 0 and found[6].n_shingles == 1


def test_split_cells_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "PART", 4)
    chance = random.Random(2)
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join(w if chance.random() > 0.02 else f"n{chance.random()}" for w in base) for _ in range(30)]
    sets = [set(zip(t.split(), t.split()[1:], t.split()[2:])) for t in texts]
    groups = list(range(30))
    for a in range(30):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                groups = [groups[b] if g == groups[a] else g for g in groups]
    found = similarity_join.near_duplicates(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), 3, 85).collect()
    cluster = {r.doc_id: r.cluster for r in found}
    assert all((cluster[a] == cluster[b]) == (groups[a] == groups[b]) for a in range(30) for b in range(30))


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}


def test_trie_returns_what_it_was_given():
    rng = np.random.default_rng(1)
    pairs = np.unique(rng.integers(0, 50, (400, 2)), axis=0)
    values = -rng.random(len(pairs)) * 9
    trie = BigramTrie(pairs[:, 0], pairs[:, 1], values, 50)
    assert np.allclose(trie.log10(pairs[:, 0], pairs[:, 1]), values, atol=2e-4)
    every = np.stack(np.meshgrid(np.arange(55), np.arange(50)), -1).reshape(-1, 2)
    known = {tuple(p) for p in pairs.tolist()}
    assert [not np.isnan(v) for v in trie.log10(every[:, 0], every[:, 1])] == [tuple(p) in known for p in every.tolist()]


def test_language_model_scores(odd_documents):
    found = language_model.score_texts(odd_documents, F.col("doc_id") != 2, vocabulary=50).collect()
    words = Counter(w for r in odd_documents.collect() if r.doc_id not in (2, None) for w in [*language_model.tokens_of(r.text), b" "])
    total = sum(words.values())
    assert len(found) == odd_documents.count()
    for r in found:
        if r.doc_id == 2:
            text = [*language_model.tokens_of(next(d.text for d in odd_documents.collect() if d.doc_id == 2)), b" "]
            base = sum(np.log10((words[w] + 0.5) / (total + 0.5 * (len(words) + 1))) for w in text)
            assert r.base_score == pytest.approx(base) and r.n_known == sum(words[w] > 0 for w in text) and r.score > base


@pytest.mark.parametrize("vocabulary, shard_tokens", [(3, 500), (1000, 10**6)])
def test_every_pair_is_learnt_whatever_the_vocabulary(spark, vocabulary, shard_tokens):
    chance = random.Random(8)
    texts = [" ".join(f"w{int(chance.paretovariate(0.7))}" for _ in range(chance.randrange(60))) for _ in range(80)] + ["same " * 900]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string").repartition(3)
    found = language_model.score_texts(docs, F.col("doc_id") % 4 != 1, vocabulary, shard_tokens=shard_tokens).collect()
    words, pairs = Counter(), Counter()
    told = [[b" ", *language_model.tokens_of(t), b" "] for t in texts]
    for k, t in enumerate(told):
        if k % 4 != 1:
            words.update(t[1:])
            pairs.update(zip(t, t[1:]))
    share = {w: (words[w] + 0.5) / (words.total() + 0.5 * (len(words) + 1)) for t in told for w in t}
    for r in found:
        t = told[r.doc_id]
        drawn = {c: 5 * words[c] + 20 for c in t}
        score = sum(np.log10((pairs[c, w] + drawn[c] * share[w]) / (words[c] + drawn[c])) for c, w in zip(t, t[1:]))
        assert r.score == pytest.approx(score, abs=1e-3) and r.base_score == pytest.approx(sum(np.log10(share[w]) for w in t[1:]))
        assert r.n_known == sum(words[w] > 0 for w in t[1:]) and r.n_tokens == len(t) - 1


def test_a_pair_reaches_its_shard_once_a_slice():
    asked = language_model._Slice(np.array([1, 1, 1, 1, 0, 1, 1, 0]), np.array([0, 7]), 3)
    assert sorted(zip(asked.contexts.tolist(), asked.words.tolist())) == [(0, 7), (7, 0), (7, 7)]


def test_main_text_of_a_page():
    rest = '<nav><a href="/">home</a></nav><article><h1>A &amp; B</h1><p>One\n two<b>three</b><br>four<p>five</article><footer>end</footer>'
    page = main_text.read_page("<html><head><title>t</title></head><body>" + rest)
    kept = [main_text.TAG_GROUPS[5].isdisjoint([t]) for t in page.tags]
    odds = np.where(kept, 1.0, -5.0)
    assert main_text.text_of(page, main_text.kept_elements(page, odds)) == "A & B\nOne twothree\nfour\nfive"
    assert main_text.text_of(main_text.read_page(None), [True]) == ""
    assert len(main_text.read_page("<p>" * 5000).tags) == 5001


def test_classifiers_on_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    languages = language_id.document_languages(spark, f"{data_dir}/sf0.01").where("held_out").join(docs, "doc_id")
    assert languages.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97
    scores = quality.document_quality(spark, f"{data_dir}/sf0.01").where("held_out").join(labels, "doc_id")
    assert scores.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.9


def test_empty_tables(spark, vocabulary_path):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, quality int")
    model = quality.fit_quality(none, none)
    results = [
        decontamination.find_passages(spark, none, none.selectExpr("doc_id as item_id", "text")), token_counts.count_tokens(none, vocabulary_path),
        packing.pack(none, vocabulary_path), quality.score_quality(none, model), repeated_text.find_repeats(none),
        language_id.identify_languages(none, language_id.fit_language_model(none)), similarity_join.near_duplicates(none),
        language_model.score_texts(none, F.lit(True)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
