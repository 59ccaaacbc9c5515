"""Column expressions for the chat template: `<|im_start|>role`, a newline, the text, `<|im_end|>` and a newline.

Text is escaped by inserting a backslash between the characters of every `<|`, even if backslashes are already there.
This neutralizes all control tokens, is reversible, and leaves other text unchanged. Roles are percent-encoded.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

OPENING, CLOSING = "<|im_start|>", "<|im_end|>\n"
# Template overhead: two delimiters and two newlines.
TOKENS_PER_TURN = 4

# A short run of ASCII letters or digits with an optional leading space, or a short run of whitespace.
_LIKELY_TOKEN = r" ?[A-Za-z]{1,6}+| ?[0-9]{1,3}+|\s{1,8}+"


def estimated_tokens(text: Column) -> Column:
    """Estimate the number of subword tokens in `text`.

    Each byte outside a likely token counts as one token, matching the cost of scripts with poor vocabulary coverage.
    """
    return F.octet_length(F.regexp_replace(text, _LIKELY_TOKEN, "."))


def escape(text: Column) -> Column:
    return F.when(
        text.contains("|"), F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")
    ).otherwise(text)


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def heading(role: Column) -> Column:
    """Return the header that precedes a turn's text."""
    return F.concat(F.lit(OPENING), F.url_encode(role), F.lit("\n"))


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of each turn's original `role` and `text`."""

    def parse_turn(turn: Column) -> Column:
        first_line = F.substring_index(turn, "\n", 1)
        role = F.url_decode(F.substr(first_line, F.lit(len(OPENING) + 1)))
        return F.struct(
            role.alias("role"),
            unescape(F.substr(turn, F.length(first_line) + 2)).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(CLOSING)), ""), parse_turn
    )
