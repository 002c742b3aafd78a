"""The corpus pipeline on small made-up tables: what has to go goes, and everything else is sharded."""

from __future__ import annotations

import random

import pyarrow.parquet as pq

import corpus_pipeline

WORDS = [f"word{i}" for i in range(400)]


def _prose(seed: int, words: int = 120) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def test_stages_drop_what_they_should_and_keep_the_rest(spark, documents, tmp_path):
    # "zorgblat" stands for an insult, made up for this test.
    toxic = [(i, _prose(i, 60) + " you zorgblat zorgblat " + _prose(-i, 60), "a") for i in range(100, 140)]
    clean = [(i, _prose(i), "ab"[i % 2]) for i in range(200, 400)]
    copies = [(i, clean[0][1], "b") for i in range(500, 520)]
    passage = _prose(9_999, 60)
    spoilt = [(600, passage + " " + _prose(600, 40), "a")]
    odd = [(700, None, None), (701, "", None)]
    rows = {r[0]: r for r in [*toxic, *clean, *copies, *spoilt, *odd]}
    labels = [(i, 1, int(i < 130)) for i in [*range(100, 130), *range(200, 330)]]
    tables = {
        "documents": documents(list(rows.values())),
        "labels": spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"),
        "benchmark": spark.createDataFrame([("q", passage)], "item_id string, text string"),
    }
    for name, table in tables.items():
        pq.write_table(table.toArrow(), tmp_path / f"{name}.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r["doc_id"] for r in out.select("doc_id").distinct().collect()}
    assert kept.isdisjoint(range(100, 140)) and 600 not in kept
    assert len(kept & {200, *range(500, 520)}) == 1
    taken = out.where("doc_id BETWEEN 201 AND 399").select("doc_id").distinct().count()
    assert taken > 150  # the mix may leave out some of a source that weighs little
    assert {c for c in out.columns} == {*tables["documents"].columns, "slot"}
    assert out.groupBy("shard", "slot").count().where("count > 1").count() == 0
