"""Training views of multi-party conversations: every participant once as the assistant.

In the view of one participant, its turns are the assistant's and are learned;
all others are users with their name in front, and are masked.  System turns
stay system turns.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYSTEM = "system"
UNNAMED = "unknown"


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text") -> DataFrame:
    """One row per turn and view: ``conversation, view, turn, role, name, rendered, learned``.

    ``view`` is the participant shown as the assistant; sorting a view's rows by
    turn and joining ``rendered`` gives its dialogue, and ``learned`` marks the
    parts that the loss covers.  Rows stay turns, so a conversation of any
    length is spread over tasks.  A null speaker is the participant
    ``unknown``, a null text is empty, and rows with a null conversation form
    one conversation.  Repeated turns are rendered each.  A conversation with
    only system turns has no participant and gives one view with a null
    ``view``, in which nothing is learned.
    """
    rows = turns.select(
        F.col(conversation).alias("c"), F.col(turn).alias("t"), F.coalesce(F.col(speaker).cast("string"), F.lit(UNNAMED)).alias("s"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("x")
    )
    views = rows.where(F.col("s") != SYSTEM).groupBy("c", "s").agg(F.count("*").alias("turns")).select(F.col("c").alias("of"), F.col("s").alias("view"))
    joined = rows.join(views, F.col("c").eqNullSafe(F.col("of")), "left")
    own = F.coalesce(F.col("s") == F.col("view"), F.lit(False))
    role = F.when(F.col("s") == SYSTEM, SYSTEM).when(own, "assistant").otherwise("user")
    name = F.when(role == "user", F.col("s"))
    rendered = F.concat(F.lit("<|"), role, F.lit("|>"), F.coalesce(F.concat(name, F.lit(": ")), F.lit("")), F.col("x"), F.lit("<|end|>\n"))
    return joined.select(
        F.col("c").alias(conversation), "view", F.col("t").alias(turn), role.alias("role"), name.alias("name"), rendered.alias("rendered"), own.alias("learned")
    )
