"""Redlines against the full table of common subsequences, on made-up words and on the article feed."""

from hypothesis import given
from hypothesis import strategies as st

from lawtrail.operators.redlines import redline
from lawtrail.plans import folder


def most_common_words(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before = row[:]
        for j, y in enumerate(b):
            row[j + 1] = before[j] + 1 if x == y else max(before[j + 1], row[j])
    return row[-1]


def check(old, new, parts):
    a, b = (old or "").split(), (new or "").split()
    words = {op: [w for p, text in parts if p == op for w in text.split()] for op in ("keep", "delete", "insert")}
    assert [w for op, text in parts if op != "insert" for w in text.split()] == a
    assert [w for op, text in parts if op != "delete" for w in text.split()] == b
    assert len(words["keep"]) == most_common_words(a, b)
    return tuple(len(words[op]) for op in ("keep", "delete", "insert"))


@given(st.lists(st.sampled_from("abcd"), max_size=40), st.lists(st.sampled_from("abcd"), max_size=40))
def test_keeps_as_many_words_as_possible(a, b):
    old, new = " ".join(a), " \n".join(b)
    check(old, new, [(p["op"], p["text"]) for p in redline(old, new)])


def test_long_articles_are_compared_in_full():
    old = [str(k * k % 7919) for k in range(30_000)]
    new = old[:9_000] + ["x"] + old[9_001:20_000] + old[20_500:] + ["y"]
    parts = redline(" ".join(old), " ".join(new))
    assert sum(p["words"] for p in parts if p["op"] == "keep") == 29_499


def test_every_reworded_article_has_a_redline(spark, data_dir):
    key = ["collected_at", "title_ar", "issue_date", "chapter_title_ar", "article_title_ar"]
    feed = folder.article_change_feed_by_day(spark, f"{data_dir}/odd").where("change_type = 'Updated'").collect()
    lines = {tuple(r[c] for c in key): r for r in folder.article_redlines(spark, f"{data_dir}/odd").collect()}
    assert len(lines) == len(feed) > 0
    for r in feed:
        line = lines[tuple(r[c] for c in key)]
        counts = check(r.old_content_ar, r.new_content_ar, [tuple(p) for p in line.redline])
        assert counts == (line.words_kept, line.words_removed, line.words_added)
