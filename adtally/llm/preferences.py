"""Format preference pairs for training: one prompt and two masked completions.

The turns that the chosen and the rejected conversation begin with alike are rendered once, as
the prompt.  What follows them becomes the completions, in pieces of which only the assistant's
own words and their end marks are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

START, END = "<|im_start|>", "<|im_end|>"

#: A turn of a conversation, and a piece of a completion.
TURNS = "array<struct<role:string,text:string>>"
PIECES = "array<struct<text:string,train:boolean>>"


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """Gather rows ``conv_id, turn, role, text`` into ``conv_id, turns``, in order of ``turn``.

    Repeated rows count once, different rows of one turn follow each other in order of role
    and text, and rows without a turn number come last.
    """
    row = F.struct(F.col("turn").isNull().alias("last"), "turn", "role", "text")
    return conversations.where(F.col("conv_id").isNotNull()).groupBy("conv_id") \
        .agg(F.array_sort(F.collect_set(row)).alias("rows")) \
        .select("conv_id", F.transform("rows", lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text"))).alias("turns"))


def format_preferences(pairs: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Add ``shared_turns, prompt, chosen, rejected`` to each row's other columns.

    ``chosen`` and ``rejected`` come in as arrays of turns ``(role, text)`` and go out as
    arrays of pieces ``(text, train)``; joined, prompt and pieces are the whole rendered
    conversation.  A missing conversation counts as an empty one, a missing text as empty and
    a missing role as ``user``.  Equal conversations are all prompt and leave both completions
    empty.  Marks inside a text get a backslash (see ``unescape``), so no text can end its turn.
    """
    chosen, rejected = (F.coalesce(F.col(c), F.array().cast(TURNS)) for c in ("chosen", "rejected"))
    differs = F.array_position(F.zip_with(chosen, rejected, lambda a, b: a.eqNullSafe(b)), F.lit(False))
    # Without a difference one conversation may still go on; zip_with has compared it to nulls.
    shared = F.when(differs > 0, differs - 1).otherwise(F.size(chosen)).cast("int")
    kept = [c for c in pairs.columns if c not in ("chosen", "rejected", "prompt", "shared_turns")]
    return pairs.withColumns({"chosen": chosen, "rejected": rejected, "shared_turns": shared}).select(
        *kept, "shared_turns",
        F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("shared_turns")), lambda t: F.concat(_head(t), _body(t))), "").alias("prompt"),
        _pieces("chosen", trained_role).alias("chosen"), _pieces("rejected", trained_role).alias("rejected"))


def unescape(text: Column) -> Column:
    """The original of a rendered text."""
    return F.regexp_replace(text, r"<\\(\\*\|im_)", r"<$1")


def _pieces(turns: str, trained_role: str) -> Column:
    rest = F.slice(turns, F.col("shared_turns") + 1, F.greatest(F.size(turns) - F.col("shared_turns"), F.lit(0)))
    return F.flatten(F.transform(rest, lambda t: F.array(
        F.struct(_head(t).alias("text"), F.lit(False).alias("train")),
        F.struct(_body(t).alias("text"), t["role"].eqNullSafe(F.lit(trained_role)).alias("train"))))).cast(PIECES)


def _head(turn: Column) -> Column:
    return F.concat(F.lit(START), F.coalesce(turn["role"], F.lit("user")), F.lit("\n"))


def _body(turn: Column) -> Column:
    text = F.regexp_replace(F.coalesce(turn["text"], F.lit("")), r"<(\\*\|im_)", r"<\\$1")
    return F.concat(text, F.lit(END + "\n"))
