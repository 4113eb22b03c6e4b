"""Lines to tokens, one row per token."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.text import SPACE, split_tokens


def explode_tokens(lines: DataFrame, value_col: str = "value", sep: str = SPACE,
                   token_col: str = "token", pos_col: str | None = None) -> DataFrame:
    """One row per token of ``value_col``; null lines give no rows.

    With ``pos_col`` the 0-based position of the token in its line is kept.  The explode is a
    narrow step (``Generate``) that stays inside the scan's codegen stage.
    """
    tokens = split_tokens(F.col(value_col), sep)
    others = [c for c in lines.columns if c != value_col]
    if pos_col:
        return lines.select(*others, F.posexplode(tokens).alias(pos_col, token_col))
    return lines.select(*others, F.explode(tokens).alias(token_col))
