"""Fill-in-the-middle examples and the set of boundaries they are cut at."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabclass.llm import infill
from tabclass.llm.boundaries import BoundarySet

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


@pytest.mark.parametrize("offsets", [
    [], [0], [65_535, 65_536, 200_000], range(150_000), range(0, 300_000, 2), range(5, 400_000, 97),
    [*range(10), *range(70_000, 140_000), *range(140_001, 190_000, 3)]])
def test_members_are_found_by_rank(offsets):
    found = BoundarySet(np.array(offsets, np.int64))
    assert len(found) == len(offsets)
    ranks = {*range(0, len(offsets), 101), len(offsets) - 1} if len(offsets) else ()
    assert all(found.select(rank) == offsets[rank] for rank in ranks)
    with pytest.raises(IndexError):
        found.select(len(offsets))


@given(st.text(st.sampled_from(" \t\x0b\x85 aé😀<"), max_size=30))
@settings(max_examples=200, deadline=None)
def test_boundaries_are_the_ends_of_tokens(text):
    ends = infill.token_boundaries(text)
    assert [ends.select(i) for i in range(len(ends))] == [0, *(m.end() for m in TOKEN.finditer(text))]


def expected(doc_id, text):
    """A plain restatement over lists of tokens."""
    text = text or ""
    units = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_examples_by_brute_force(spark):
    # Made-up texts, some of which hold marks or parts of them.
    texts = [None, "", " ", "one", " two  words\n", "a <P> b", "<P <S", "P> x <", "é 😀 ß" * 50, "long word " * 40_000]
    rows = [(i, texts[i % len(texts)], "x") for i in range(200)] + [(None, "no id here", "x"), (7, "again", "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, output string")
    made = infill.fill_in_middle(docs).withColumn("back", infill.restored(F.col("output"), F.col("form"))).collect()
    assert sorted(map(repr, (tuple(r)[:6] for r in made))) == sorted(repr((i, *expected(i, t))) for i, t, _ in rows)
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    assert sorted((r.doc_id or -1, r.back) for r in made) == sorted((i or -1, t or "") for i, t, _ in rows)
    assert infill.fill_in_middle(docs.limit(0)).count() == 0
