"""Build chat windows using exact counts from a model's tokenizer, since estimates cannot guarantee the budget."""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm import chat_template as template
from quotemill.llm.batches import map_slices
from quotemill.llm.chat import TokenBudget, format_chats
from quotemill.llm.tokenizing import encoder_for
from quotemill.runtime import checkpoint

_COUNTED_TURNS_SCHEMA = "conv_id long, turn long, role string, text string, role_tokens long, text_tokens long"


def format_for_tokenizer(
    turns: DataFrame,
    tokenizer_file: str | Path,
    budget: TokenBudget = TokenBudget(),
    cut_at_spaces: bool = True,
) -> DataFrame:
    """Count each turn's tokens in a single Python pass, then apply `format_chats`, with the same edge-case handling.

    Roles and texts are encoded separately, as the template renders them, so no token crosses a loss mask boundary.
    Each template delimiter and newline counts as one token. See `Encoder` for `cut_at_spaces`.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def count_tokens(batch: pa.RecordBatch) -> dict:
        encoder = encoder_for(definition, cut_at_spaces)
        counts = {
            f"{name}_tokens": np.diff(encoder.encode(batch[name])[1])
            for name in ("role", "text")
        }
        return dict(zip(batch.column_names, batch.columns, strict=True)) | counts

    id_cols = (F.col(name).cast("long") for name in ("conv_id", "turn"))
    escaped = turns.select(
        *id_cols,
        F.url_encode("role").alias("role"),
        template.escape(F.col("text")).alias("text"),
    )
    unescaped_cols = {
        "role": F.url_decode("role"),
        "text": template.unescape(F.col("text")),
    }
    with_counts = checkpoint(
        map_slices(escaped, "text", count_tokens, _COUNTED_TURNS_SCHEMA).withColumns(
            unescaped_cols
        )
    )
    return format_chats(with_counts, budget, F.col("text_tokens"), F.col("role_tokens"))
