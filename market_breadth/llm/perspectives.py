"""Dialogues of several people rendered once from each participant's point of view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def rotated_dialogues(
    turns: DataFrame, id: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text", context: str = "system"
) -> DataFrame:
    """One row per dialogue, perspective and turn: the turn as training text, and which part of it is trained.

    In each perspective one participant is the assistant and the others are users with their names. segment
    is the rendered turn; its segments in order of turn make up the dialogue. train_from and train_to are the
    characters to train on: the assistant's words and their end mark, else none (both 0).

    Turns of the speaker ``context`` are instructions in every perspective and never one themselves. So are turns of an
    unknown (null) speaker, as a user without a name. Dialogues of such turns alone give no rows, nor do rows without a
    dialogue id. A null text is empty, repeated rows are repeated turns, and other columns are ignored.

    Turns stay rows, so a dialogue of any length is spread over tasks.
    """
    said = turns.where(F.col(id).isNotNull()).select(
        F.col(id).alias("dialogue"), F.col(turn).alias("at"), F.col(speaker).alias("speaker"), F.coalesce(text, F.lit("")).alias("said")
    )
    people = said.where(F.col("speaker") != context).select("dialogue", F.col("speaker").alias("perspective")).distinct()
    mine = F.coalesce(F.col("speaker") == F.col("perspective"), F.lit(False))
    role = F.when(mine, "assistant").when(F.col("speaker") == context, "system").otherwise("user")
    name = F.when(~mine & (F.col("speaker") != context), F.col("speaker"))
    head = F.concat(F.lit(OPEN), "as_role", F.coalesce(F.concat(F.lit(" name="), "name"), F.lit("")), F.lit("\n"))
    return (
        said.join(people, "dialogue").withColumns({"as_role": role, "name": name}).withColumn("head", head)
        .select(
            F.col("dialogue").alias(id), "perspective", F.col("at").alias(turn), "as_role", "name",
            F.concat("head", "said", F.lit(CLOSE + "\n")).alias("segment"),
            F.when(mine, F.length("head")).otherwise(0).alias("train_from"),
            F.when(mine, F.length("head") + F.length("said") + len(CLOSE)).otherwise(0).alias("train_to"),
        )
    )
