import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    write_corpus_tables,
    with_conflicting_columns,
)
from touchcredit.llm.queries import read
from touchcredit.sources.inputs import create_small_dataframe


def test_each_stage_transforms_previous_stage_output(spark, small, tmp_path):
    base_docs = read(spark, small, "documents")
    labelled = (
        base_docs.join(read(spark, small, "labels"), "doc_id")
        .where("quality = 1 AND lang = 'en'")
        .orderBy("doc_id")
    )
    toxic, clean = (
        {row.doc_id: row.text for row in labelled.where(f"toxic = {n}").collect()}
        for n in (1, 0)
    )
    new_text = " ".join(
        reversed(next(text for text in clean.values() if len(text) > 2000).split())
    )
    injected_rows = [
        (20_001, new_text),
        (20_002, new_text),
        (20_003, apply_random_edits(new_text, 0, 2)),
        *EDGE_CASE_TEXTS,
    ]
    injected_docs = create_small_dataframe(
        spark, [(*row, None, None, None) for row in injected_rows], DOCUMENT_SCHEMA
    )
    docs = with_conflicting_columns(base_docs.union(injected_docs))

    columns, stage_id_counts = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, small).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_id_counts.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )

    non_toxic, exact_deduped, near_deduped, mixed, tokenised = stage_id_counts
    assert not toxic.keys() & non_toxic and len(clean.keys() - non_toxic) <= 0.02 * len(
        clean
    )
    assert [
        sorted(ids.keys() & {20_001, 20_002, 20_003}) for ids in stage_id_counts[:3]
    ] == [
        [20_001, 20_002, 20_003],
        [20_002, 20_003],
        [20_002],
    ]
    assert (
        non_toxic > exact_deduped > near_deduped
        and mixed.keys() < near_deduped.keys()
        and tokenised == mixed
    )


@pytest.mark.parametrize("rows", [[], [(1, "Hello world", None, None, None)]])
def test_pipeline_runs_without_labels(spark, tmp_path, rows):
    labels = create_small_dataframe(spark, [], "doc_id long, quality int, toxic int")
    data_dir = write_corpus_tables(
        tmp_path,
        documents=create_small_dataframe(spark, rows, DOCUMENT_SCHEMA),
        labels=labels,
    )
    result = corpus_pipeline.run(spark, data_dir)
    assert result.collect() == [
        (1, 2, [15496, 995], hashlib.sha256(b"Hello world").hexdigest())
    ] * len(rows)
