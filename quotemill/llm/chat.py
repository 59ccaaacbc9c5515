"""Format conversations as training windows that fit a token budget. No Python code runs on executors.

Each turn gets an `offset`, the cumulative token count of the preceding turns in its conversation. Window boundaries
are derived from these offsets: a window holds the system turn, the repeated history, and as many whole turns as fit.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.arrays import let
from quotemill.llm import chat_template as template
from quotemill.operators.skew import estimate_broadcast_bytes, broadcast_within_limit
from quotemill.runtime import checkpoint, run_with_observation

SYSTEM, ASSISTANT = "system", "assistant"


@dataclass(frozen=True)
class TokenBudget:
    """Token limits for a window: at most `tokens` in total, of which at most `history` repeat earlier turns.

    Conversations are also split into sections of `windows_per_section * tokens` tokens. Each section starts a new
    window, so a task never needs more than one section of a conversation at a time.
    """

    tokens: int = 2048
    history: int = 512
    windows_per_section: int = 32

    def __post_init__(self) -> None:
        if not (0 <= self.history < self.tokens and self.windows_per_section > 0):
            raise ValueError(f"{self} leaves no room for new turns")

    @property
    def section_tokens(self) -> int:
        return self.tokens * self.windows_per_section

    def section_of(self, offset: Column) -> Column:
        return F.call_function("div", offset, F.lit(self.section_tokens))

    def is_retained(self, turn: Column) -> Column:
        """Return whether `turn` is a leading system turn that uses at most half of a window's budget."""
        return (
            (turn.offset == 0)
            & (turn.role == SYSTEM)
            & (2 * turn.tokens <= self.tokens)
        )


def format_chats(
    turns: DataFrame,
    budget: TokenBudget = TokenBudget(),
    text_tokens: Column | None = None,
    role_tokens: Column | None = None,
) -> DataFrame:
    """Return one row per window of each conversation. `turns` must have `conv_id`, `turn`, `role` and `text`.

    Each window has its formatted `text`, `n_tokens`, and `start`, the offset of its first new turn. Its first
    `n_repeated` turns appeared in earlier windows. `loss_spans` holds the `start` and `end` (zero-based code points)
    of each new assistant text, so each is trained on exactly once. `is_sectioned` flags windows of conversations that
    were split across tasks. Pass `text_tokens` and `role_tokens` to use exact token counts instead of estimates.

    Turns are never split or truncated. An oversized turn gets its own window, after the system turn; only then does
    `n_tokens` exceed the budget. Null roles and texts are treated as empty. Null turn numbers sort last, ties are
    broken by role and text, and duplicate rows are kept. Rows with a null `conv_id` form one conversation. Empty input
    produces empty output, and other columns are ignored.
    """
    role = F.coalesce("role", F.lit(""))
    text = F.coalesce("text", F.lit(""))
    tokens = (
        _token_count(text, text_tokens)
        + _token_count(role, role_tokens)
        + template.TOKENS_PER_TURN
    )
    turns = turns.select(
        "conv_id",
        "turn",
        role.alias("role"),
        text.alias("text"),
        tokens.alias("tokens"),
    )

    totals = turns.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.sum("tokens").alias("tokens")
    )
    long_ids = totals.filter(F.col("tokens") > budget.section_tokens).select("long_id")
    long_ids, metrics = run_with_observation(
        long_ids, checkpoint, size=estimate_broadcast_bytes(long_ids.columns)
    )
    if not metrics["size"]:
        return _build_windows(turns, budget, is_sectioned=False)
    long_ids = broadcast_within_limit(long_ids, metrics["size"])
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    unsectioned = _build_windows(
        turns.join(long_ids, join_condition, "left_anti"), budget, is_sectioned=False
    )
    return unsectioned.union(
        _build_windows(
            turns.join(long_ids, join_condition, "left_semi"), budget, is_sectioned=True
        )
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's text and add its unescaped `new_turns` and `targets` (the text within the loss spans)."""
    new_turns = F.filter(
        template.parse_turns(F.col("text")),
        lambda _, index: index >= F.col("n_repeated"),
    )
    targets = F.transform(
        "loss_spans",
        lambda span: F.substr("text", span.start + 1, span.end - span.start),
    )
    return windows.withColumns(
        {"new_turns": new_turns, "targets": F.transform(targets, template.unescape)}
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Reconstruct each conversation from its windows and return sizes and SHA-256 digests of its turns and targets.

    Unlike formatting, this audit collects a whole conversation into one value, as SHA-256 has no partial aggregation.
    """
    lines = F.transform(
        "new_turns",
        lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n")),
    )
    part = F.struct(
        "start",
        F.array_join(lines, "").alias("turns"),
        F.array_join("targets", "").alias("targets"),
    )

    def aggregate_windows(df: DataFrame) -> DataFrame:
        parts = F.sort_array(F.collect_list(part)).alias("parts")
        sizes = F.sum(F.size("new_turns")).alias("n_turns"), F.sum(
            F.length("text")
        ).alias("formatted_chars")
        return parse_windows(df).groupBy("conv_id").agg(parts, *sizes)

    # Aggregate short conversations separately: their windows are already co-located and need no further shuffle.
    conversations = aggregate_windows(windows.filter("NOT is_sectioned")).union(
        aggregate_windows(windows.filter("is_sectioned"))
    )
    targets = F.array_join("parts.targets", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.length(targets).cast("long").alias("loss_chars"),
        F.sha2(targets, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _token_count(text: Column, exact_count: Column | None) -> Column:
    return (
        template.estimated_tokens(text)
        if exact_count is None
        else F.greatest(exact_count, F.lit(0))
    ).cast("long")


def _turn_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.col("role"), F.col("text")]


def _tokens_before(*partition_cols: str) -> Column:
    window_spec = (
        Window.partitionBy(*partition_cols)
        .orderBy(_turn_order())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("tokens").over(window_spec) - F.col("tokens")


def _turn_struct(offset: Column) -> Column:
    return F.struct(offset.cast("long").alias("offset"), "tokens", "role", "text")


def _collect_single_section(turns: DataFrame) -> DataFrame:
    with_offsets = turns.withColumn("offset", _tokens_before("conv_id"))
    grouped = with_offsets.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(_turn_struct(F.col("offset")))).alias("turns")
    )
    return grouped.withColumn("section", F.lit(0))


def _split_into_sections(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Collect each section's `turns`, preceded by the system turn and the history its first window may repeat.

    Offsets are a distributed prefix sum: each range partition is summed separately and offset by the preceding totals.
    """
    # The row id lets duplicate turns spread across partitions. Checkpoint so that retried tasks see the same ids.
    numbered = checkpoint(turns.withColumn("row", F.monotonically_increasing_id()))
    partitioned = numbered.repartitionByRange(
        "conv_id", *_turn_order(), "row"
    ).withColumn("range", F.spark_partition_id())
    partitioned = checkpoint(
        partitioned.withColumn("place", F.struct("conv_id", "range"))
    )

    first_turn = F.min_by(
        _turn_struct(F.lit(0)), F.struct(F.isnull("turn"), "turn", "role", "text")
    )
    window_spec = Window.partitionBy("place.conv_id").orderBy("place.range")
    range_offsets = (
        partitioned.groupBy("place")
        .agg(
            F.sum("tokens").alias("tokens"),
            F.when(budget.is_retained(first_turn), first_turn).alias("system"),
        )
        .select(
            "place",
            F.sum("tokens").over(window_spec) - F.col("tokens"),
            F.first("system").over(window_spec),
        )
        .toDF("place", "range_offset", "system")
    )
    prev_tokens = F.lag("tokens").over(
        Window.partitionBy("place").orderBy(_turn_order())
    )
    with_offsets = partitioned.withColumns(
        {"offset": _tokens_before("place"), "previous": prev_tokens}
    ).join(range_offsets, "place")

    def make_entry(section: Column, turn: Column) -> Column:
        return F.struct(section.alias("section"), turn.alias("turn"))

    offset = F.col("range_offset") + F.col("offset")
    section = budget.section_of(offset)
    is_section_start = ~budget.section_of(offset - F.col("previous")).eqNullSafe(
        section
    )
    entries = F.array(
        make_entry(section, _turn_struct(offset)),
        make_entry(section, F.when(is_section_start, F.col("system"))),
        make_entry(
            section + 1,
            F.when(
                budget.section_of(offset + budget.history) > section,
                _turn_struct(offset),
            ),
        ),
    )
    sections = (
        with_offsets.select("conv_id", F.inline(entries))
        .dropna(subset=["turn"])
        .groupBy("conv_id", "section")
    )
    return sections.agg(F.sort_array(F.collect_set("turn")).alias("turns"))


def _build_windows(
    turns_df: DataFrame, budget: TokenBudget, is_sectioned: bool
) -> DataFrame:
    sections = (
        _split_into_sections(turns_df, budget)
        if is_sectioned
        else _collect_single_section(turns_df)
    )
    turns = F.col("turns")
    system_tokens = F.col("system_tokens")
    available_tokens = budget.tokens - system_tokens

    def update_boundaries(boundaries: Column, turn: Column) -> Column:
        """Start a new window at `turn` unless it fits in the current one, whose history begins at offset `since`."""
        current = F.try_element_at(boundaries, F.lit(-1))
        end = turn.offset + turn.tokens
        fits = (end - current.since <= available_tokens) | (
            turn.offset == current.since
        )
        min_offset = F.greatest(
            turn.offset - budget.history, end - available_tokens, system_tokens
        )
        first_candidate = F.array_min(
            F.filter(turns.offset, lambda offset: offset >= min_offset)
        )
        history_start = F.greatest(F.least(first_candidate, turn.offset), system_tokens)
        appended = F.array_append(
            boundaries,
            F.struct(turn.offset.alias("start"), history_start.alias("since")),
        )
        return F.when(fits, boundaries).otherwise(appended)

    def assign_turns(boundaries: Column) -> Column:
        def build_window(boundary: Column, index: Column) -> Column:
            stop = F.coalesce(F.get(boundaries, index + 1).start, F.lit(2**63 - 1))
            window_turns = F.filter(
                turns,
                lambda turn: (turn.offset < system_tokens)
                | turn.offset.between(boundary.since, stop - 1),
            )
            return F.struct(
                boundary.start.alias("start"),
                F.transform(window_turns, _format_turn).alias("members"),
            )

        return F.transform(boundaries, build_window)

    new_turns = F.filter(
        turns, lambda turn: budget.section_of(turn.offset) == F.col("section")
    )
    boundaries = F.aggregate(
        new_turns,
        F.array().cast("array<struct<start:long,since:long>>"),
        update_boundaries,
    )
    windows = sections.withColumn(
        "system_tokens",
        F.when(budget.is_retained(turns[0]), turns[0].tokens).otherwise(0),
    )
    texts = F.transform(
        "members",
        lambda turn: F.concat(turn.heading, turn.body, F.lit(template.CLOSING)),
    )
    # Unlike `inline`, `explode` lets Spark prune the union branch that a filter on `is_sectioned` excludes.
    windows = windows.select(
        "conv_id", F.explode(let(boundaries, assign_turns)).alias("window")
    )
    return windows.select("conv_id", "window.*").select(
        "conv_id",
        "start",
        F.array_join(texts, "").alias("text"),
        F.aggregate(
            "members.tokens", F.lit(0).cast("long"), lambda acc, x: acc + x
        ).alias("n_tokens"),
        F.size(F.filter("members", lambda turn: turn.offset < F.col("start"))).alias(
            "n_repeated"
        ),
        _loss_spans(F.col("members"), F.col("start")).alias("loss_spans"),
        F.lit(is_sectioned).alias("is_sectioned"),
    )


def _format_turn(turn: Column) -> Column:
    return F.struct(
        turn.offset.alias("offset"),
        turn.tokens.alias("tokens"),
        (turn.role == ASSISTANT).alias("is_target"),
        template.heading(turn.role).alias("heading"),
        template.escape(turn.text).alias("body"),
    )


def _loss_spans(window_turns: Column, first_new_offset: Column) -> Column:
    def accumulate_turn(acc: Column, turn: Column) -> Column:
        start = acc.chars + F.length(turn.heading)

        def build_next_state(end: Column) -> Column:
            appended = F.array_append(
                acc.spans, F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(
                turn.is_target & (turn.offset >= first_new_offset), appended
            ).otherwise(acc.spans)
            return F.struct(
                (end + len(template.CLOSING)).alias("chars"), spans.alias("spans")
            )

        return let(start + F.length(turn.body), build_next_state)

    initial_state = F.struct(
        F.lit(0).alias("chars"),
        F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
    )
    return F.aggregate(window_turns, initial_state, accumulate_turn).spans
