"""Stages of the corpus pipeline on documents with repeated rows and repeated ids."""

from collections import Counter

import corpus_pipeline
from parcelstat.llm import mixing

SCHEMA = "doc_id long, text string, source string"


def prose(k, n=40):
    return " ".join(f"w{k}x{i}" for i in range(n))


def test_one_row_of_each_group_of_near_copies_stays(spark):
    rows = [(1, prose(1), "a"), (1, prose(1), "a"), (1, prose(1), "b"), (2, prose(2), "a"), (3, prose(3), "a"), (3, prose(2), "a"), (None, prose(3), "a"), (None, prose(4), "a"), (None, prose(5), "a")]
    rows += [(7, None, "a"), (7, None, "a"), (8, "", "a")]
    out = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert Counter((r.doc_id, r.text) for r in out) == Counter([(1, prose(1)), (2, prose(2)), (3, prose(3)), (None, prose(4)), (None, prose(5)), (7, None), (8, "")])


def test_mix_takes_no_words_twice(spark):
    rows = [(i % 30, prose(i, 10 + i), "ab"[i % 2]) for i in range(60)] + [(5, prose(5, 15), "b")] * 3 + [(None, prose(99), "a")]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert out[0].__fields__ == ["doc_id", "text", "source", "size", "taken", "finish"]
    assert len({(r.doc_id, r.text) for r in out}) == len(out)
    assert sum(r.taken for r in out) == sum(r.taken for r in mixing.fair_mix(docs).collect())
