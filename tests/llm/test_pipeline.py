"""Test end to end that each pipeline stage transforms the previous stage's output. All texts are synthetic."""

import random
from functools import partial
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm import plain
from tests.support.builders import frame
from tests.support.compare import assert_rows_equal, records, rows
from tilevitals.llm.token_records import read_records
from tilevitals.sources.scratch import stage


@pytest.fixture
def results(monkeypatch) -> list:
    """Capture a copy of each stage's output, and assert that intermediates older than a stage's input are deleted."""
    stage_outputs, input_dirs = [], []

    def capture_output(transform):
        def run_stage(spark, docs, sf_dir):
            input_dirs.append(Path(docs.inputFiles()[0].removeprefix("file:")).parent)
            assert not any(path.exists() for path in input_dirs[1:-1])
            stage_outputs.append(stage(transform(spark, docs, sf_dir)))
            return stage_outputs[-1]

        return run_stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            (name, capture_output(transform))
            for name, transform in corpus_pipeline.STAGES
        ],
    )
    return stage_outputs


def test_each_stage_produces_expected_output(spark, corpus_dir, results):
    manifest = corpus_pipeline.run(spark, corpus_dir).collect()
    assert all(
        docs.columns == list(records(corpus_dir, "documents")[0])
        for docs in results[:-1]
    )
    non_toxic, deduped, decontaminated, resampled = (
        rows(docs.select("doc_id", "text")) for docs in results[:-1]
    )

    non_toxic_by_id = dict(non_toxic)
    labels = records(corpus_dir, "labels")
    passed = [
        [
            label["doc_id"] in non_toxic_by_id
            for label in labels
            if label["toxic"] == toxic
        ]
        for toxic in (0, 1)
    ]
    assert sum(passed[0]) > 0.98 * len(passed[0]) and sum(passed[1]) < 0.15 * len(
        passed[1]
    )
    assert sorted(dict(deduped)) == sorted(
        {component for _, _, component in plain.near_duplicates(non_toxic)}
    )

    items = [tuple(item.values()) for item in records(corpus_dir, "benchmark")]
    uncontaminated = {
        doc
        for doc, (_, leaked, _) in zip(
            deduped, plain.reference_leaks([t for _, t in deduped], items)
        )
        if not leaked
    }
    assert uncontaminated < {*decontaminated} and not any(
        leaked
        for _, leaked, _ in plain.reference_leaks([t for _, t in decontaminated], items)
    )

    assert {*resampled} < {*decontaminated} and len({*resampled}) < len(resampled)
    assert [
        row.doc_id for row in sorted(manifest, key=lambda row: row.start)
    ] == sorted(doc_id for doc_id, _ in resampled)


@pytest.mark.parametrize("n_rows", [0, None], ids=["empty", "odd"])
def test_handles_empty_and_edge_case_tables(spark, tmp_path, results, n_rows):
    rng = random.Random(0)
    docs = plain.documents(
        spark,
        [
            (*row, rng.choice(["a", None]))
            for row in plain.make_edge_case_rows()[:n_rows]
        ],
    )
    tables = {
        "documents": docs,
        "labels": frame(
            spark, "doc_id bigint, toxic int", [(1, 0), (2, None)][:n_rows]
        ),
        "benchmark": frame(
            spark, "item_id bigint, text string", [(1, None), (2, "x")][:n_rows]
        ),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    manifest_df = corpus_pipeline.run(spark, str(tmp_path))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert [result.count() for result in results[:3]] == (
        [0] * 3 if n_rows == 0 else [16, 14, 13]
    )
    assert_rows_equal(manifest_df.select("doc_id"), rows(results[-2].select("doc_id")))


def test_export_resumes_after_failure_and_reruns_on_changed_input(
    spark, tmp_path, out, monkeypatch
):
    stage_calls = []

    def drop_document(doc_id, spark, docs, sf_dir):
        stage_calls.append(doc_id)
        if stage_calls == [1, 2]:
            raise RuntimeError("made-up stop")
        return docs.where(docs.doc_id != doc_id)

    filters = [
        (f"without_{doc_id}", partial(drop_document, doc_id)) for doc_id in (1, 2)
    ]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*filters, corpus_pipeline.STAGES[-1]]
    )
    docs = frame(
        spark,
        "doc_id bigint, text string, _metadata string",
        [(n, "some words", "extra") for n in range(4)],
    )
    for name in corpus_pipeline.INPUT_TABLES:
        docs.limit(4 * (name == "documents")).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    with pytest.raises(RuntimeError, match="made-up stop"):
        corpus_pipeline.export(spark, str(tmp_path), out)
    path = corpus_pipeline.export(spark, str(tmp_path), out).first().path
    assert stage_calls == [1, 2, 2] and path.startswith(out)

    docs.where("doc_id = 3").write.parquet(
        str(tmp_path / "documents.parquet"), "append"
    )
    assert_rows_equal(
        corpus_pipeline.export(spark, str(tmp_path), out).select("doc_id"),
        [(0,), (3,), (3,)],
    )
    assert_rows_equal(read_records(spark, path).select("doc_id"), [(0,), (3,)])
