"""Spark SQL text utilities: quote literals, read packaged scripts and split scripts into statements."""

import re
from importlib import resources

# Matches quoted text and comments (which may contain semicolons), semicolons, and any other word or symbol.
# An unterminated quote extends to the end of the script.
_TOKEN_PATTERN = re.compile(
    r"""[rR]'[^']*'? | [rR]"[^"]*"? | '(?:[^'\\]|\\.)*'? | "(?:[^"\\]|\\.)*"? | `[^`]*`?
    | --[^\r\n]* | /\* | \w+ | \S""",
    re.VERBOSE | re.DOTALL,
)
_COMMENT_DELIMITER_PATTERN = re.compile(r"/\*|\*/")


def quote_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def read_packaged_script(name: str) -> str:
    """Read the `views` or `catalogue` script from the package's `scripts` directory."""
    return (
        resources.files("quotemill")
        .joinpath("scripts", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def split_statements(script: str) -> list[str]:
    """Split a script on semicolons outside quotes and comments, skipping blank and comment-only statements."""
    script = script.removeprefix("\ufeff")
    statements = []
    start = 0
    position = 0
    has_code = False
    while token := _TOKEN_PATTERN.search(script, position):
        position = token.end()
        if token[0] == ";":
            if has_code:
                statements.append(script[start : token.start()].strip())
            start, has_code = position, False
        elif token[0] == "/*":
            end = _find_comment_end(script, position)
            # Keep an unterminated comment so that Spark reports the syntax error.
            position = end or len(script)
            has_code = has_code or not end
        elif not token[0].startswith("--"):
            has_code = True
    return [*statements, script[start:].strip()] if has_code else statements


def _find_comment_end(script: str, position: int) -> int | None:
    """Return the end offset of the block comment open at `position`, or None. Spark allows nested comments."""
    depth = 1
    for delimiter in _COMMENT_DELIMITER_PATTERN.finditer(script, position):
        depth += 1 if delimiter[0] == "/*" else -1
        if not depth:
            return delimiter.end()
    return None
