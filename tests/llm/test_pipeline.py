from collections import Counter
from urllib.parse import urlparse

import pyarrow.parquet as pq

import corpus_pipeline
from tests.builders import frame
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_passthrough_columns_preserved,
    documents,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tillwatch.llm.queries import read_table
from tillwatch.sources.scratch import materialize


def write_tables(spark, folder, docs, benchmark_items) -> str:
    docs.write.parquet(str(folder / "documents.parquet"))
    frame(spark, benchmark_items, "item_id long, text string").write.parquet(
        str(folder / "benchmark.parquet")
    )
    frame(spark, [], "doc_id long, quality int").write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


def read_stored_ids(docs) -> list:
    files = sorted(urlparse(file).path for file in docs.inputFiles())
    return [
        doc_id
        for file in files
        for doc_id in pq.read_table(file, columns=["doc_id"])["doc_id"].to_pylist()
    ]


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    question = generate_prose(20, "question")
    shared_passage = generate_prose(60, "shared")
    clean_rows = [
        (i, f"{generate_prose(90, i)}\n{shared_passage}", f"s{min(i, 8)}")
        for i in range(40)
    ]
    bad_rows = [
        (101, "Too short.", "s0"),
        (102, " | ".join(words(80, "menu")), "s0"),
        (201, clean_rows[0][1], "s1"),
        (202, f"{clean_rows[1][1]} The end.", "s1"),
        (301, f"{generate_prose(200, 'leak')} {question}", "s2"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*clean_rows, *bad_rows, *EDGE_CASE_DOCUMENTS]),
        "kept",
        "class_id",
        "n_hit",
        "slot",
    )
    folder = write_tables(spark, tmp_path, docs, [(1, question), (None, None)])

    removed_by_stage, docs, input_dtypes = (
        {},
        read_table(spark, folder, "documents"),
        docs.dtypes,
    )
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        ids_before = read_stored_ids(docs)
        docs = materialize(stage(spark, docs, folder), name)
        removed_by_stage[name] = sorted(
            (Counter(ids_before) - Counter(read_stored_ids(docs))).elements()
        )

    removed_by_mixing = removed_by_stage.pop("mixing")
    assert len(removed_by_mixing) == 32 - 9 and set(removed_by_mixing) <= set(
        range(8, 40)
    )
    assert removed_by_stage == {
        "quality_rules": [101, 102, 9001, 9002, 9003, 9004],
        "jaccard_join": [201, 202, 9004],
        "decontamination": [301],
        "sharding": [],
    }
    assert_passthrough_columns_preserved(docs.drop("text").collect())
    assert (
        docs.filter("shard BETWEEN 0 AND 7").select("shard", "slot").distinct().count()
        == docs.count()
    )
    assignments = docs.select("shard", "slot", "doc_id").collect()
    assert sorted(assignments) == sorted(
        assignments, key=lambda row: (row.shard, ids_before.index(row.doc_id))
    )


def test_empty_corpus_produces_empty_shards(spark, tmp_path):
    sharded_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents(spark, []), [])
    )
    assert (sharded_df.columns, sharded_df.collect()) == (
        ["doc_id", "text", "source", "shard", "slot"],
        [],
    )
