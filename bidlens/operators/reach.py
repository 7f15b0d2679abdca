"""Which publishers to buy from so that few of them reach many users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.session import materialize

_PLAN = "step int, publisher string, users bigint, new_users bigint, reached bigint, share double"


def reach_plan(df: DataFrame, steps: int = 20, publisher: str = "publisher", user: str = "user") -> DataFrame:
    """``step, publisher, users, new_users, reached, share``: each step's publisher adds the most users not yet reached.

    Ties go to the lowest publisher; the plan ends early when no publisher adds
    a user.  Rows without a user or publisher are left out.  Users seen by the
    same publishers are one row with their number, so a step is one pass over
    few rows that shuffles a count per publisher.  A user's list is at most as
    long as there are publishers, however active the user is.
    """
    named = df.where(F.col(publisher).isNotNull() & F.col(user).isNotNull())
    lists = named.groupBy(F.col(user).alias("user")).agg(F.sort_array(F.collect_set(publisher)).alias("publishers"))
    groups = materialize(lists.groupBy("publishers").agg(F.count("*").alias("users")), "user-groups")
    total = groups.agg(F.sum("users").alias("n")).first()["n"]

    chosen: list[str] = []
    plan, reached = [], 0
    while len(chosen) < steps:
        new = F.when(F.arrays_overlap("publishers", F.lit(chosen).cast("array<string>")), 0).otherwise(F.col("users"))
        offers = groups.select(F.explode("publishers").alias("publisher"), "users", new.alias("new"))
        offers = offers.groupBy("publisher").agg(F.sum("users").alias("users"), F.sum("new").alias("new"))
        best = offers.where("new > 0").orderBy(F.desc("new"), "publisher").first()
        if best is None:
            break
        chosen.append(best["publisher"])
        reached += best["new"]
        plan.append((len(chosen), best["publisher"], best["users"], best["new"], reached, reached / total))
    return df.sparkSession.createDataFrame(plan, _PLAN)
