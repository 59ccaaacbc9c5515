"""Jobs that write an operator's full output to Parquet and return a single-row summary.

Summary metrics are observed during the write. Rerunning a job overwrites its own tables under `output`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.chat import TokenBudget, format_chats
from quotemill.llm.chat_tokens import format_for_tokenizer
from quotemill.llm.corpus import Corpus
from quotemill.llm.importance import filter_sampled, resample
from quotemill.llm.spelling import group_variants, word_occurrences
from quotemill.runtime import run_with_observation, create_local_dataframe
from quotemill.schemas import LONG, schema
from quotemill.sources.tables import write_dataset


def draw_documents(
    corpus: Corpus, output: str, target: str = "", percent: int = 25, seed: int = 7
) -> DataFrame:
    """Sample documents that resemble `target`, a Parquet table with a text column (the benchmark by default).

    Writes every document's weight, score and rank to `draw`, and the full sampled rows to `drawn_documents`.
    """
    documents = corpus.documents()
    target_df = corpus.spark.read.parquet(target) if target else corpus.benchmark()
    scored_df = resample(documents, target_df, percent, seed=seed)
    scored_df, count_metrics = _write(
        scored_df, output, "draw", documents=F.count("*"), drawn=F.count("rank")
    )
    _, size_metrics = _write(
        filter_sampled(documents, scored_df),
        output,
        "drawn_documents",
        drawn_bytes=F.sum(F.octet_length("text")),
    )
    return _build_summary(corpus, count_metrics | size_metrics)


def list_variants(
    corpus: Corpus,
    output: str,
    min_length: int = 7,
    min_count: int = 2,
    ratio: int = 10,
) -> DataFrame:
    """List the words in the corpus, mapping each rare spelling variant to its frequent canonical form.

    Writes the result to `spelling_variants`.
    """
    words = group_variants(
        word_occurrences(corpus.documents(), min_length), min_length, min_count, ratio
    )
    metric_exprs = {
        "words": F.count("*"),
        "occurrences": F.sum("n"),
        "variants": F.count("form"),
        "variant_occurrences": F.sum(F.when(F.col("form").isNotNull(), F.col("n"))),
    }
    return _build_summary(
        corpus, _write(words, output, "spelling_variants", **metric_exprs)[1]
    )


def window_chats(
    corpus: Corpus,
    output: str,
    tokens: int = TokenBudget.tokens,
    history: int = TokenBudget.history,
    tokenizer: str = "",
) -> DataFrame:
    """Format the conversations as training windows with loss masks.

    Writes the result to `chat_windows`. `over_budget` counts windows with a turn too long to fit the token budget.
    Token counts are estimated unless `tokenizer` is the path to a byte-level or word-level BPE tokenizer's JSON file.
    """
    turns = corpus.conversations()
    budget = TokenBudget(tokens, history)
    windows = (
        format_for_tokenizer(turns, tokenizer, budget)
        if tokenizer
        else format_chats(turns, budget)
    )
    metric_exprs = {
        "windows": F.count("*"),
        "tokens": F.sum("n_tokens"),
        "targets": F.sum(F.size("loss_spans")),
        "repeated_turns": F.sum("n_repeated"),
        "over_budget": F.count_if(F.col("n_tokens") > tokens),
    }
    return _build_summary(
        corpus, _write(windows, output, "chat_windows", **metric_exprs)[1]
    )


def _write(
    rows: DataFrame, output: str, name: str, /, **metric_exprs: Column
) -> tuple[DataFrame, dict]:
    return run_with_observation(
        rows,
        lambda observed_df: write_dataset(observed_df, output, name),
        **metric_exprs,
    )


def _build_summary(corpus: Corpus, metrics: dict) -> DataFrame:
    summary_schema = schema(**dict.fromkeys(metrics, LONG))
    return create_local_dataframe(
        corpus.spark, summary_schema, [tuple(value or 0 for value in metrics.values())]
    )
