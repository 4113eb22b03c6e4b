"""Token splitting with the line-splitting rules of the text feeds.

Feeds are split at every single occurrence of a separator (a space for the socket feed, a tab
for the receiver feed).  Trailing empty tokens are dropped, leading and inner ones are kept:

    'a b'  -> ['a', 'b']        'a  b' -> ['a', '', 'b']      ' a' -> ['', 'a']
    'a  '  -> ['a']             ''     -> ['']                '  ' -> []

Spark's ``split`` keeps trailing empties, so separators are trimmed from the end first, and a
non-empty line made only of separators yields no tokens.  Everything stays a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " "
TAB = "\t"


# Characters with a meaning in Java regular expressions.
_REGEX_META = ".$|()[{^?*+\\"


def literal_pattern(sep: str) -> str:
    """A one-character regex matching ``sep`` literally, in a form that Java's
    ``String.split`` handles on its fast path (no regex compiled per row)."""
    return "\\" + sep if sep in _REGEX_META else sep


def split_tokens(line: Column, sep: str = SPACE) -> Column:
    """Array of tokens of ``line`` split at every ``sep``; null for a null line."""
    if len(sep) != 1:
        raise ValueError("the separator must be a single character")
    trimmed = F.rtrim(line, F.lit(sep))
    return (F.when(line.isNull(), F.lit(None).cast("array<string>"))
            .when(line == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, literal_pattern(sep), -1)))


def token_count(line: Column, sep: str = SPACE) -> Column:
    """Number of tokens ``split_tokens`` gives; 0 for a null line."""
    return F.coalesce(F.size(split_tokens(line, sep)), F.lit(0))


def is_blank(line: Column, sep: str = SPACE) -> Column:
    """True for a non-empty line made only of the separator."""
    return (line != F.lit("")) & (F.rtrim(line, F.lit(sep)) == F.lit(""))
