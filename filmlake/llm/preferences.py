"""Training records from preference pairs: one shared prompt, two masked completions.

A pair holds a chosen and a rejected conversation. Their longest common run of
leading turns is rendered once as the prompt; what follows in each is its
completion. A mask says which characters of a completion are to be learned:
the assistant's turns, each with its end mark. Everything is a column
expression, so pairs are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

SPANS = "array<struct<start:int,end:int>>"


def _turns(name: str) -> Column:
    """A conversation's turns; a null conversation has none and a null turn is dropped."""
    return F.filter(F.coalesce(F.col(name), F.array().cast("array<struct<role:string,text:string>>")), lambda t: t.isNotNull())


def _head(turn: Column) -> Column:
    return F.concat(F.lit(START), F.coalesce(turn["role"], F.lit("user")), F.lit("\n"))


def _body(turn: Column) -> Column:
    """A turn's text and end mark. Marks inside the text are broken up, so a text cannot end its own turn."""
    return F.concat(F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|"), F.lit("< |")), F.lit(END + "\n"))


def common_turns(a: Column, b: Column) -> Column:
    """How many leading turns two conversations share, by role and text."""
    shorter = F.least(F.size(a), F.size(b))
    same = F.zip_with(F.slice(a, 1, shorter), F.slice(b, 1, shorter), lambda x, y: x["role"].eqNullSafe(y["role"]) & x["text"].eqNullSafe(y["text"]))
    first_difference = F.array_position(same, F.lit(False))
    return F.when(first_difference > 0, first_difference.cast("int") - 1).otherwise(shorter)


def render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t))), "")


def learned_spans(turns: Column) -> Column:
    """Start and end, in characters of the rendered turns, of everything the assistant wrote."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(_head(turn))
        end = begin + F.length(_body(turn))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        own = F.when(turn["role"] == "assistant", span).otherwise(F.array().cast(SPANS))
        return F.struct(end.alias("at"), F.concat(state["spans"], own).alias("spans"))

    return F.aggregate(turns, start, add, lambda state: state["spans"])


def format_preferences(pairs: DataFrame) -> DataFrame:
    """The pairs' other columns with the rendered prompt and both completions.

    ``pairs`` has the columns chosen and rejected, arrays of (role, text). The
    result replaces them by prompt, chosen, chosen_learned, rejected,
    rejected_learned and n_prompt_turns; input columns of these names are
    replaced too. Equal conversations give empty completions, and so does one
    that the other continues; a null role counts as the user.
    """
    shared = common_turns(F.col("_chosen"), F.col("_rejected"))
    split = pairs.withColumns({"_chosen": _turns("chosen"), "_rejected": _turns("rejected")}).withColumn("n_prompt_turns", shared)
    rest = {n: F.slice(f"_{n}", F.col("n_prompt_turns") + 1, F.greatest(F.size(f"_{n}"), F.lit(1))) for n in ("chosen", "rejected")}
    out = split.withColumn("prompt", render(F.slice("_chosen", F.lit(1), F.col("n_prompt_turns"))))
    for name, turns in rest.items():
        out = out.withColumns({name: render(turns), f"{name}_learned": learned_spans(turns)})
    return out.drop("_chosen", "_rejected")
