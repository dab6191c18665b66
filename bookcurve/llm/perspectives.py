"""Rendering a dialogue once for each participant, with that participant as the assistant.

The result has one row per turn and perspective, so a conversation of any length is spread over rows and
tasks. Joined in the order of ``turn``, the segments of a perspective are its training text; a segment's
target range says which characters the model learns to write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookcurve.llm.tables import read_table

#: Roles that set the scene; they are shown in every perspective and never become the assistant.
SCENE_ROLES = ("system",)
UNKNOWN = "unknown"


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                        text: str = "text", scene_roles: tuple[str, ...] = SCENE_ROLES) -> DataFrame:
    """Every turn as each participant of its conversation sees it.

    ``rendered_role`` is ``assistant`` for the participant's own turns and ``user`` for others, who keep
    their name in the header. ``target_start`` and ``target_length`` give the learnt characters of
    ``segment``: the own text and its end mark, else none. Marks inside texts and names are broken up by a blank, so
    that no text can pose as another turn. A null role is a speaker called ``unknown``; a
    null text is empty; turns without a conversation id form one conversation. Repeated rows stay and tied
    turns keep the same ``turn``. Other columns are ignored, and an empty table gives an empty result. A conversation of scene turns alone has no perspective and no rows.
    """
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                        F.coalesce(F.col(role), F.lit(UNKNOWN)).alias("speaker"),
                        F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("<|"), F.lit("< |")).alias("content"))
    scene = F.col("speaker").isin(*scene_roles)
    seats = (rows.filter(~scene).select(F.col("conversation").alias("seat"), F.col("speaker").alias("perspective"))
             .distinct())
    own = F.col("speaker") == F.col("perspective")
    rendered = F.when(scene, F.col("speaker")).when(own, "assistant").otherwise("user")
    name = F.regexp_replace(F.regexp_replace("speaker", r"\s+", " "), r"<\||\|>", "| ")
    header = F.concat(F.lit("<|"), rendered, F.when(scene | own, "").otherwise(F.concat(F.lit(" name="), name)),
                      F.lit("|>\n"))
    return (rows.join(seats, F.col("conversation").eqNullSafe(F.col("seat")))
            .select("conversation", "perspective", "turn", "speaker", rendered.alias("rendered_role"),
                    F.concat(header, "content", F.lit("<|end|>\n")).alias("segment"),
                    F.length(header).alias("target_start"),
                    F.when(own, F.length("content") + len("<|end|>\n")).otherwise(0).alias("target_length")))


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations, rendered from the side of each participant."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations")).withColumnRenamed("conversation", "conv_id")
