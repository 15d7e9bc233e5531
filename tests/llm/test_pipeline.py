"""The corpus pipeline over a whole small table."""

import collections
import re

import corpus_pipeline
from tabclass.llm.common import read_documents


def test_stages_keep_their_promises(spark, tables_dir):
    docs = before = read_documents(spark, tables_dir)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, tables_dir).toPandas(), before.schema)
        assert docs.columns == before.columns, name
        if name == "exact dedup":
            texts = [re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for r in docs.collect()]
            assert len(set(texts)) == len(texts)
    kept = collections.Counter(r.doc_id for r in docs.collect())
    assert kept and max(kept.values()) <= 2


def test_packed_sequences_hold_every_word(spark, tables_dir):
    rows = corpus_pipeline.run(spark, tables_dir).collect()
    words = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in read_documents(spark, tables_dir).collect()}
    packed = collections.defaultdict(int)
    for r in rows:
        packed[r.doc_id] += r.length
    assert packed and all(total in (words[i] + 1, 2 * (words[i] + 1)) for i, total in packed.items())
    places = [(r.bucket_length, r.batch, r.row) for r in rows]
    assert len(set(places)) == len(places)
