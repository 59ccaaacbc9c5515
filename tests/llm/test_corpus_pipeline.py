"""Test the corpus pipeline. All documents, labels and benchmark items are synthetic."""

from hashlib import sha256

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quotemill.llm.byte_bpe import MULTILINGUAL_RANKS
from quotemill.schemas import INT, LONG, schema
from quotemill.sources.tables import ForeignFolder
from tests.compare import assert_same_rows
from tests.feeds import make_arrow_table
from tests.llm.texts import (
    BENCHMARK,
    DOCUMENTS,
    make_documents_df,
    make_prose,
    with_conflicting_columns,
)

ITEM = make_prose("item", 14)
SHARED = make_prose("shared", 60)
CLEAN_DOCS = [(n, make_prose(n, 150)) for n in range(30)] + [
    (30, f"{make_prose(30, 80)}\n{SHARED}"),
    (31, make_prose(31, 40_000)),
]
EDGE_CASE_DOCS = [(32, None), (33, ""), (None, make_prose("no id", 70))]
LOW_QUALITY_DOCS = [
    (n, make_prose(n, 80).upper().replace(" ", "!! ")) for n in range(100, 110)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1]),
    (201, f"{CLEAN_DOCS[1][1]} and more"),
    CLEAN_DOCS[2],
]
REPEATED_SPAN_DOCS = [(300, f"{SHARED}\n{make_prose(300, 90)}"), (301, SHARED)]
CONTAMINATED_DOCS = [(400, f"{make_prose(400, 60)} {ITEM} {make_prose(401, 60)}")]


@pytest.fixture
def folder(tmp_path) -> str:
    labels = [(n, 1) for n, _ in CLEAN_DOCS[:25]] + [
        (n, 0) for n, _ in LOW_QUALITY_DOCS[:7]
    ]
    pq.write_table(
        make_arrow_table(schema(doc_id=LONG, quality=INT), labels),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        make_arrow_table(BENCHMARK, [(1, ITEM)]), tmp_path / "benchmark.parquet"
    )
    pq.write_table(make_arrow_table(DOCUMENTS, []), tmp_path / "documents.parquet")
    return str(tmp_path)


def test_each_stage_removes_expected_documents(spark, folder):
    trimmed_docs = [(300, make_prose(300, 90))]
    expected = [
        CLEAN_DOCS
        + EDGE_CASE_DOCS
        + DUPLICATE_DOCS
        + REPEATED_SPAN_DOCS
        + CONTAMINATED_DOCS,
        CLEAN_DOCS + EDGE_CASE_DOCS + REPEATED_SPAN_DOCS + CONTAMINATED_DOCS,
        CLEAN_DOCS + EDGE_CASE_DOCS + trimmed_docs + CONTAMINATED_DOCS,
        CLEAN_DOCS + EDGE_CASE_DOCS + trimmed_docs,
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, expected[0] + LOW_QUALITY_DOCS)
    )
    input_dtypes = documents_df.dtypes
    for (name, stage), rows in zip(corpus_pipeline.STAGES, expected, strict=False):
        stage(spark, documents_df, folder).write.parquet(f"{folder}/{name}")
        documents_df = spark.read.parquet(f"{folder}/{name}")
        assert documents_df.dtypes == input_dtypes
        assert_same_rows(documents_df.select("doc_id", "text"), rows)
    assert documents_df.filter("NOT n_chars <=> length(text)").isEmpty()

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, documents_df, folder).select(
        "doc_id", "decoded_sha256"
    )
    assert_same_rows(
        encoded_df,
        [(n, sha256((text or "").encode()).hexdigest()) for n, text in expected[-1]],
    )


def test_empty_corpus_completes_and_restart_skips_all_stages(spark, folder):
    encoded_df = corpus_pipeline.run(spark, folder, f"{folder}/output")
    assert encoded_df.isEmpty() and encoded_df.columns == [
        "doc_id",
        "token_ids",
        "n_tokens",
        "decoded_sha256",
    ]
    assert (
        corpus_pipeline.run(spark, folder, f"{folder}/output").inputFiles()
        == encoded_df.inputFiles()
    )


def stub_stages(monkeypatch, *names: str, failing: str | None = None) -> list[str]:
    """Replace the pipeline stages with pass-through stubs and return the list that records their calls."""
    calls = []

    def make_stage(name: str):
        def stage(spark, documents_df, folder):
            calls.append(name)
            if name == failing:
                raise InterruptedError(name)
            return documents_df

        return stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, make_stage(name)) for name in names]
    )
    return calls


def test_restart_resumes_from_first_incomplete_stage(spark, folder, monkeypatch):
    stub_stages(monkeypatch, "a", "b", "c", failing="b")
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, folder, f"{folder}/output")
    for names, expected in [("abc", ["b", "c"]), ("abc", []), ("abxc", ["x", "c"])]:
        calls = stub_stages(monkeypatch, *names)
        corpus_pipeline.run(spark, folder, f"{folder}/output")
        assert calls == expected


@pytest.mark.parametrize(
    "table, columns", [("documents", DOCUMENTS), ("benchmark", BENCHMARK)]
)
def test_outputs_from_older_corpus_are_not_reused_or_overwritten(
    spark, folder, monkeypatch, table, columns
):
    calls = stub_stages(monkeypatch, "only")
    pq.write_table(
        make_arrow_table(DOCUMENTS, [(1, "old")]), f"{folder}/documents.parquet"
    )
    result_df = corpus_pipeline.run(spark, folder, f"{folder}/output")
    pq.write_table(
        make_arrow_table(columns, [(1, "old"), (2, "new")]), f"{folder}/{table}.parquet"
    )
    with pytest.raises(ForeignFolder, match="corpus version"):
        corpus_pipeline.run(spark, folder, f"{folder}/output")
    assert calls == ["only"]
    assert_same_rows(result_df.select("doc_id", "text"), [(1, "old")])


def test_outputs_are_not_reused_when_bpe_ranks_change(
    spark, folder, monkeypatch, tmp_path_factory
):
    stub_stages(monkeypatch, "only")
    corpus_pipeline.run(spark, folder, f"{folder}/output")
    monkeypatch.setenv(
        "TOKENIZER_DIR", str(tokenizer_dir := tmp_path_factory.mktemp("ranks"))
    )
    (tokenizer_dir / MULTILINGUAL_RANKS).write_text("YQ== 0")
    with pytest.raises(ForeignFolder, match="corpus version"):
        corpus_pipeline.run(spark, folder, f"{folder}/output")
