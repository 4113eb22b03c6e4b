"""Training examples from conversations: one for every assistant reply.

An example holds all turns up to its reply, and only the reply's own text is trained on.  Turns
after the last reply make one more example, on which nothing is trained, so that no turn is
lost.  Everything is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Text in which no control string is left: ``<|`` gets a backslash in between, and one
    more if there are some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Examples of conversations ``conv_id``, ``turn``, ``role``, ``text``.

    Returns ``conv_id``, ``example`` (number of its last turn, from 1), ``formatted`` and the
    part that is trained on: ``loss_start`` (characters before it) and ``loss_chars``.  Null
    roles and texts are empty.  Rows that share a turn number are ordered by role and text; a
    repeated row is a turn of its own.  Other columns are left out.
    """
    text = escape(F.coalesce("text", F.lit("")))
    role = F.url_encode(F.coalesce("role", F.lit("")))
    # A reply's opening mark stands apart from its text, so that the text's place is known.
    rows = turns.select("conv_id", F.struct(
        "turn", "role", F.coalesce("text", F.lit("")).alias("plain"),
        F.concat(F.lit(OPEN), role, F.lit("\n")).alias("opening"), text.alias("text")).alias("t"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.transform("t", lambda t: F.struct(t.role, t.opening, t.text)).alias("t"))
    targets = F.filter(F.sequence(F.lit(1), F.size("t")), lambda i: (
        F.coalesce(F.element_at("t", i).role, F.lit("")) == "assistant") | (i == F.size("t")))
    ends = whole.select("conv_id", F.explode(targets).alias("example"), "t")
    last = F.element_at("t", F.col("example"))
    context = F.array_join(F.transform(
        F.slice("t", F.lit(1), F.col("example") - 1),
        lambda t: F.concat(t.opening, t.text, F.lit(CLOSE))), "")
    parts = ends.select("conv_id", "example", F.concat(context, last.opening).alias("before"),
                        last.text.alias("reply"),
                        F.coalesce(last.role == "assistant", F.lit(False)).alias("trained"))
    return parts.select(
        "conv_id", "example", F.concat("before", "reply", F.lit(CLOSE)).alias("formatted"),
        F.length("before").alias("loss_start"),
        F.when(F.col("trained"), F.length("reply")).otherwise(0).alias("loss_chars"))


def read_turns(formatted: Column) -> Column:
    """Roles and texts of a formatted example, as an array."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda piece: piece != "")

    def turn(piece: Column) -> Column:
        line = F.instr(piece, F.lit("\n"))
        return F.struct(
            F.url_decode(F.substr(piece, F.lit(len(OPEN) + 1), line - len(OPEN) - 1)).alias("role"),
            unescape(F.substr(piece, line + 1)).alias("text"))

    return F.transform(pieces, turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the examples of each conversation say, read back from their formatted text."""
    examples = format_conversations(turns)
    reply = unescape(F.substr("formatted", F.col("loss_start") + 1, F.col("loss_chars")))
    read = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("longest"),
        F.sort_array(F.collect_list(F.struct("example", reply.alias("reply")))).alias("replies"),
        F.sum(F.length("formatted")).alias("formatted_chars"))
    trained = F.array_join(F.transform("replies", lambda r: r.reply), "")
    said = read.select("conv_id", read_turns(F.col("longest")).alias("turns"),
                       trained.alias("trained"), "formatted_chars")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(
        t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return said.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
