"""Test the corpus jobs through the CLI. All texts, misspellings and chat turns are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quotemill.llm.__main__ import main
from quotemill.llm.tokenizing import resolve_vocabulary_path
from tests.compare import collect_rows
from tests.llm.texts import make_prose

DOCUMENTS = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "rank": pa.string()})
TURNS = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a helper that writes the input tables, runs a job and parses the metrics it prints."""

    def run_job(job: str, *options: str, **tables: list[tuple]) -> dict[str, int]:
        for name, rows in tables.items():
            schema = TURNS if name == "conversations" else DOCUMENTS
            records = [dict(zip(schema.names, row)) for row in rows]
            pq.write_table(
                pa.Table.from_pylist(records, schema), tmp_path / f"{name}.parquet"
            )
        main([job, str(tmp_path), f"{tmp_path}/out", *options], spark)
        names, values = (
            line.split("|")[1:-1]
            for line in capsys.readouterr().out.splitlines()
            if "|" in line
        )
        return {
            name.strip(): int(value) for name, value in zip(names, values, strict=True)
        }

    return run_job


def test_draw_job_writes_sampled_documents_unchanged(run, tmp_path):
    target_text = "tide harbour sail anchor " * 10
    documents = [(n, make_prose(n, 500), "own") for n in range(8)]
    documents += [(8, target_text, "own"), (9, target_text, None), (10, None, None)]
    target_rows = [(0, target_text * 50)]
    metrics = run(
        "draw",
        "--percent=20",
        f"--target={tmp_path}/target.parquet",
        documents=documents,
        target=target_rows,
    )
    assert metrics == {"documents": 11, "drawn": 2, "drawn_bytes": 2 * len(target_text)}
    assert (
        sorted(collect_rows(pq.read_table(tmp_path / "out/drawn_documents")))
        == documents[8:10]
    )


def test_variants_job_writes_and_counts_spelling_variants(run, tmp_path):
    documents = [(1, "Harbor " * 6 + "harbr " * 2 + "anchor anchor once"), (2, None)]
    metrics = run("variants", "--min-length=5", "--ratio=3", documents=documents)
    assert metrics == {
        "words": 3,
        "occurrences": 10,
        "variants": 1,
        "variant_occurrences": 2,
    }
    roots = collect_rows(
        pq.read_table(tmp_path / "out/spelling_variants", columns=["word", "root"])
    )
    assert dict(roots) == {"anchor": "anchor", "harbor": "harbor", "harbr": "harbor"}


def test_chats_job_counts_oversized_turns_and_overwrites_on_rerun(run, tmp_path):
    turns = [
        (1, 0, "user", "hi"),
        (1, 1, "assistant", "hello"),
        (2, 0, "assistant", "word " * 100),
    ]
    metrics = run("chats", "--tokens=40", "--history=10", conversations=turns)
    total_tokens = sum(
        pq.read_table(tmp_path / "out/chat_windows")["n_tokens"].to_pylist()
    )
    assert metrics == {
        "windows": 2,
        "tokens": total_tokens,
        "targets": 2,
        "repeated_turns": 0,
        "over_budget": 1,
    }
    assert set(run("chats", conversations=[]).values()) == {0}
    assert pq.read_table(tmp_path / "out/chat_windows").num_rows == 0


def test_chats_job_counts_tokens_with_given_tokenizer(run):
    # The role and text are one token each in this vocabulary, and the chat template adds four.
    option = f"--tokenizer={resolve_vocabulary_path('byte_bpe_50k.json')}"
    assert (
        run("chats", option, conversations=[(1, 0, "user", "international")])["tokens"]
        == 6
    )
