"""Space tokenisation with the semantics of Java's ``String.split(" ")``.

A line splits at every single U+0020 space; trailing empty tokens are dropped,
leading and inner ones kept.  An empty line gives one empty token and a line of
only spaces gives none.  Tabs, no-break spaces and other white space do not split,
and tokens are never case-folded, trimmed or normalised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(line: Column | str) -> Column:
    """ARRAY<STRING> of the line's tokens."""
    v = F.col(line) if isinstance(line, str) else line
    # Spark's split keeps trailing empty tokens, so trailing spaces are trimmed
    # first.  rtrim removes U+0020 only, never tabs or no-break spaces.
    stripped = F.rtrim(v)
    return (F.when(v == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ")))
