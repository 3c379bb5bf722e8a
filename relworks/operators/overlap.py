"""Which items share most groups, without pairing up everyone in a large group.

Members of small groups are paired directly. In a group of a million that would make a million
million pairs, nearly all of which lose: whoever shares only that group with an item ranks by id, so
only the smallest ids can be among its best. The same holds for those who share any set of large
groups. So sets of large groups are grown one group at a time: of a set with many members only the
first ids are candidates, and a set with few members is paired in full and grown no further.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relworks.operators.ids import dense_ids
from relworks.operators.relational import top_n_per_group
from relworks.session import checkpoint_root

#: Groups, and sets of groups, with more members than this are large.
LARGE = 1000


def _paired(sets: DataFrame, key: str) -> DataFrame:
    """(item, other) for every two members of a set, once for each set."""
    return (sets.join(sets.select(key, F.col("item").alias("other")), key)
                .where("item != other").select("item", "other"))


def _split(sets: DataFrame, key: str, large: int) -> tuple[DataFrame | None, DataFrame]:
    """``sets`` (key, item) by the number of their members: the large ones, if any, and the rest."""
    crowded = sets.groupBy(key).count().where(F.col("count") > large).select(key).checkpoint(eager=True)
    if crowded.isEmpty():
        return None, sets
    return sets.join(crowded, key, "left_semi").checkpoint(eager=True), sets.join(crowded, key, "left_anti")


def _first_members(sets: DataFrame, taken: DataFrame | None, n: int) -> DataFrame:
    """(item, other): with each member of a set the ``n`` smallest others that it may be given, and
    as many more as it has taken, since those could all be among the smallest."""
    placed = dense_ids(sets, [F.col("key"), F.col("item")], "place")
    spans = placed.groupBy("key").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    looking = placed.select("key", "item").join(spans, "key")
    more = F.lit(0)
    if taken is not None:
        looking = looking.join(taken.groupBy("item").agg(F.count(F.lit(1)).alias("more")), "item", "left")
        more = F.coalesce("more", F.lit(0))
    places = F.sequence("first", F.least(F.col("last"), F.col("first") + n + more))
    return (looking.select("item", F.explode(places).alias("place"))
                   .join(placed.select("place", F.col("item").alias("other")), "place")
                   .where("item != other").select("item", "other"))


def most_in_common(members: DataFrame, n: int, taken: DataFrame | None = None, large: int = LARGE) -> DataFrame:
    """(item, rank, other, common): for each item the ``n`` others that share most groups with it,
    ties to the smaller one.

    ``members`` has one row (item, grp) for each item of a group; repeated rows count once and rows
    with a null not at all. Pairs in ``taken`` (item, other) are left out. Items that share no group
    are absent. The result doesn't depend on ``large``. The work is at most ``large`` pairs a row,
    plus what the sets of large groups take: little if large groups are few or overlap little, but
    it doubles with every further group whose many members are nearly the same.
    """
    checkpoint_root(members.sparkSession)
    members = members.select("item", "grp").dropna().distinct()
    taken = None if taken is None else taken.select("item", "other").dropna().distinct()
    crowds, small = _split(members, "grp", large)
    shared = _paired(small, "grp").groupBy("item", "other").agg(F.count(F.lit(1)).alias("common"))
    if crowds is not None:
        found = []
        sets: DataFrame | None = crowds.select(F.array("grp").alias("key"), "item")
        while sets is not None:
            found.append(_first_members(sets, taken, n))
            grown = (sets.join(crowds, "item").where(F.col("grp") > F.element_at("key", -1))
                         .select(F.array_append("key", F.col("grp")).alias("key"), "item").checkpoint(eager=True))
            sets, few = _split(grown, "key", large)
            found.append(_paired(few, "key"))
        others = reduce(DataFrame.unionByName, found).distinct().withColumn("common", F.lit(0).cast("bigint"))
        pairs = shared.unionByName(others).groupBy("item", "other").agg(F.sum("common").alias("common")).checkpoint(eager=True)
        in_crowds = (pairs.select("item", "other").join(crowds, "item")
                          .join(crowds.withColumnRenamed("item", "other"), ["other", "grp"])
                          .select("item", "other", F.lit(1).cast("bigint").alias("common")))
        shared = pairs.unionByName(in_crowds).groupBy("item", "other").agg(F.sum("common").alias("common"))
    if taken is not None:
        shared = shared.join(taken, ["item", "other"], "left_anti")
    best = top_n_per_group(shared, ["item"], [F.col("common").desc(), F.col("other").asc()], n)
    return best.select("item", "rank", "other", "common")
