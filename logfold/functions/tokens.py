"""Splitting text into lines and lines into tokens, with built-in functions.

Lines of a file end at ``\\n``, ``\\r\\n`` or ``\\r``; a final line without a
line end counts and an empty file has no lines.

Tokens of a line are split on the space character U+0020 only.  Leading and
doubled spaces give empty tokens, trailing spaces give none, an empty line
gives one empty token and an all-space line none.  Tabs, no-break spaces and
other characters stay inside tokens, and tokens are compared byte for byte.
``rtrim`` in Spark strips only U+0020, which is exactly the trailing-space
rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_BREAK = r"\r\n|\r|\n"


def file_lines(content: Column) -> Column:
    """The lines of a file's text as an array (no line ends kept)."""
    parts = F.split(content, LINE_BREAK, -1)
    ends_with_break = content.rlike(r"[\r\n]\z") | (content == "")
    return F.when(ends_with_break, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def newline_lines(text: Column) -> Column:
    """``text`` split at ``\\n`` only, every piece kept."""
    return F.split(text, "\n", -1)


def line_tokens(line: Column) -> Column:
    """The tokens of one line as an array (possibly empty)."""
    trimmed = F.rtrim(line)
    return F.when((trimmed == "") & (line != ""), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1)
    )
