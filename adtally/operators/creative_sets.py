"""Sets of creatives that many users have seen together."""

from __future__ import annotations

import math
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.ads import accepted
from adtally.session import written


def _candidates(frequent: DataFrame) -> DataFrame:
    """Sets one larger than the ``frequent`` ones of which every part is frequent.

    ``base`` is the set without its last creative, ``added``.
    """
    sets = frequent.select(F.col("creatives").alias("base"), F.element_at("creatives", -1).alias("last"),
                           F.expr("slice(creatives, 1, size(creatives) - 1)").alias("shared"))
    larger = sets.join(sets.select("shared", F.col("last").alias("added")), "shared").where("last < added") \
        .select("base", "added", F.array_append("base", F.col("added")).alias("larger"))
    parts = larger.select("*", F.explode(F.transform("larger", lambda c: F.array_remove("larger", c))).alias("creatives"))
    return parts.join(frequent.select("creatives"), "creatives").groupBy("base", "added", "larger") \
        .agg(F.count(F.lit(1)).alias("parts")).where(F.col("parts") == F.size("larger")).select("base", "added", "larger")


def frequent_creative_sets(decoded: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Every set of creatives that at least ``min_share`` of all users with an impression have seen.

    Sets grow by one creative a round.  Only sets whose parts are all frequent are counted, and only for
    users who have seen the part that they grow from.
    """
    seen = written(accepted(decoded).where((F.col("type") == "IMPRESSION") & F.col("ccrid").isNotNull() & F.col("uuid").isNotNull())
                   .select("uuid", "ccrid").distinct(), "creatives-seen")
    everyone = seen.agg(F.count_distinct("uuid")).first()[0]
    needed = math.ceil(Decimal(str(min_share)) * everyone)

    def often_seen(members: DataFrame) -> DataFrame:
        counts = members.groupBy("creatives").agg(F.count(F.lit(1)).alias("users")).where(F.col("users") >= needed)
        return written(counts, "creative-sets")

    members = seen.select("uuid", F.array("ccrid").alias("creatives"))
    levels = [often_seen(members)]
    single = written(seen.join(levels[0].select(F.col("creatives")[0].alias("ccrid")), "ccrid"), "creatives-seen-often")
    while not levels[-1].isEmpty():
        members = written(members.withColumnRenamed("creatives", "base").join(_candidates(levels[-1]), "base")
                          .join(single.withColumnRenamed("ccrid", "added"), ["uuid", "added"])
                          .select("uuid", F.col("larger").alias("creatives")), "creative-set-users")
        levels.append(often_seen(members))
    return reduce(DataFrame.unionByName, levels).select(
        "creatives", F.size("creatives").alias("size"), "users", (F.col("users") / F.lit(everyone)).alias("share"))
