"""Spelling variants against a comparison of all pairs of words."""

import collections
import random

from tabclass.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_force(words, ratio=2):
    form, count = {}, {}
    for w, n in words.items():
        others = [v for v in words if near(w, v)]
        count[w] = len(others)
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best is not None and words[best] >= ratio * n else None
    root = {}
    for w in words:
        root[w] = w
        while form[root[w]]:
            root[w] = form[root[w]]
    return {(w, form[w], root[w], n, count[w], words.get(form[w])) for w, n in words.items()}


def test_variants_by_brute_force(spark):
    # Made-up words over few letters, so that most have near words, runs of equal letters and ties.
    draw = random.Random(5)
    words = {"".join(draw.choices("aabé", k=draw.randint(1, 7))): draw.choice([3, 3, 7, 20, 41, 90, 500]) for _ in range(400)}
    # A chain of forms as long as the counts allow.
    words.update({"x" * 10 + "y" * i: 3 * 2**i for i in range(12)})
    table = spark.createDataFrame([(w, n, "x") for w, n in words.items()], "word string, n bigint, form string")
    found = spelling.group_variants(table)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in found.collect()} == brute_force(words)
    assert spelling.group_variants(table.limit(0)).count() == 0


def test_words_of_texts(spark):
    # Made-up texts.
    texts = [None, "", "Straße STRASSE Ärger-ärger, straße.", "word2word Straße short", "É" * 9 + " " + "É" * 9, "É" * 9, "long " * 90_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, word string")
    runs = spelling.letter_runs(docs)
    assert collections.Counter(r.word for r in runs.collect()) == {
        "straße": 3, "strasse": 1, "Ärger": 1, "ärger": 1, "short": 1, "É" * 9: 3}
    assert {tuple(r) for r in spelling.count_words(runs).collect()} == {("straße", 3), ("É" * 9, 3)}
