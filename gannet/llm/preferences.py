"""Format preference pairs: one prompt with a chosen and a rejected completion.

The turns that both conversations begin with are the prompt and are rendered
once.  What follows is rendered for each side, with the character ranges that
training should learn from: the content of the assistant's turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gannet.llm.common import stored

TURN_END = "\n"


def _header(role: Column) -> Column:
    return F.concat(F.lit("<|"), role, F.lit("|>\n"))


def render(turns: Column) -> Column:
    """Turns as text: a header line with the role, then the content."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t["role"]), t["text"], F.lit(TURN_END))), "")


def learned_ranges(turns: Column, role: str = "assistant") -> Column:
    """(start, length) in characters, within the rendered text, of the content that ``role`` wrote."""
    def step(acc: Column, t: Column) -> Column:
        start = acc["at"] + F.length(_header(t["role"]))
        return F.struct(
            (start + F.length(t["text"]) + F.lit(len(TURN_END))).alias("at"),
            F.when(t["role"] == role, F.array_append(acc["ranges"], F.struct(
                start.alias("start"), F.length(t["text"]).alias("length")))).otherwise(acc["ranges"]).alias("ranges"))
    empty = F.array().cast("array<struct<start:int,length:int>>")
    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), empty.alias("ranges")), step, lambda acc: acc["ranges"])


def format_preferences(turns: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per pair (chosen_id, rejected_id) whose two conversations exist.

    ``turns`` needs conv_id, turn, role and text.  Turns are ordered by number,
    then role and text; a row that repeats exactly counts once.  A missing role
    or text is rendered as empty, and turns without a conversation are ignored.
    Returns chosen_id, rejected_id, n_prompt_turns, prompt, chosen and rejected
    (the completions), and chosen_mask and rejected_mask (the ranges to learn
    from).  Conversations that begin differently have an empty prompt, and one
    that the other continues has an empty completion.
    """
    whole = stored(turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_set(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
        .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
                .alias("turns")), "conversations")

    def side(name: str) -> DataFrame:
        return whole.select(F.col("conv_id").alias(f"{name}_id"), F.col("turns").alias(f"_{name}"))

    both = pairs.select("chosen_id", "rejected_id").join(side("chosen"), "chosen_id").join(side("rejected"), "rejected_id")
    # Turns beyond the end of the shorter conversation pair with null and so differ.
    differs = F.array_position(F.zip_with("_chosen", "_rejected", lambda a, b: ~a.eqNullSafe(b)), True)
    common = F.when(differs > 0, differs - 1).otherwise(F.size("_chosen")).cast("int")

    def rest(name: str) -> Column:
        return F.slice(F.col(name), F.col("n_prompt_turns") + 1, F.size(name))

    return (both.withColumn("n_prompt_turns", common)
            .select("chosen_id", "rejected_id", "n_prompt_turns",
                    render(F.slice("_chosen", F.lit(1), F.col("n_prompt_turns"))).alias("prompt"),
                    render(rest("_chosen")).alias("chosen"), render(rest("_rejected")).alias("rejected"),
                    learned_ranges(rest("_chosen")).alias("chosen_mask"),
                    learned_ranges(rest("_rejected")).alias("rejected_mask")))
