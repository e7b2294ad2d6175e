"""Employer names in claims that the register spells differently.

Two names within k edits of each other become equal when at most k characters are
deleted from each.  So names meet where such remainders are equal, and only those
pairs are compared in full.  No pair within k edits is missed.  A remainder is nearly
a whole name, so a part that many names share, such as a trade or a legal form, does
not bring them together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnflow.functions.columns import norm
from returnflow.session import stored


def _remainders(text: Column, deletions: int) -> Column:
    """The distinct texts left when at most ``deletions`` characters are deleted."""
    shorter = lambda t: F.transform(F.sequence(F.lit(1), F.length(t)), lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))
    found = last = F.array(text)
    for _ in range(deletions):
        last = F.array_distinct(F.flatten(F.transform(F.filter(last, lambda t: t != ""), shorter)))
        found = F.concat(found, last)
    return found


def near_names(names: DataFrame, register: DataFrame, max_distance: int) -> DataFrame:
    """``name``, ``known``, ``distance``: all pairs within ``max_distance`` edits.

    Both tables have one column, ``name``, with distinct values.  An edit inserts,
    deletes or replaces one character.
    """
    # A few thousand names fit one partition, but their keys are hundreds of times as many.
    tasks = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names, register = names.repartition(tasks), register.repartition(tasks)
    keys = F.explode(F.transform(_remainders(F.col("name"), max_distance), lambda t: F.xxhash64(t))).alias("key")
    # Spark guesses the keys' size from the names', many times too small, and would broadcast them.
    met = names.select("name", keys).hint("merge").join(register.select(F.col("name").alias("known"), keys), "key")
    near = met.select("name", "known", F.levenshtein("name", "known", max_distance).alias("distance"))
    return near.where("distance >= 0").distinct()


def nearest_names(names: DataFrame, register: DataFrame, max_distance: int) -> DataFrame:
    """The pairs of ``near_names`` at each name's smallest distance.

    Most names are close to an entry, so each distance is tried only for the names
    that have none at a smaller one.
    """
    found = []
    for most in range(max_distance + 1):
        found.append(stored(near_names(names, register, most), "near-names"))
        names = names.join(found[-1].select("name").distinct(), "name", "left_anti")
    return reduce(DataFrame.unionByName, found)


def employer_name_resolution(claims: DataFrame, employers: DataFrame, max_distance: int = 2) -> DataFrame:
    """Register entries closest to each claim's employer name that the register lacks.

    One row per name and entry at the name's smallest distance, ties included;
    names without an entry within ``max_distance`` edits have one row of NULLs.
    Case and padding do not count as edits.
    """
    named = claims.select("claim_id", F.explode(F.array("employer_before", "employer_after")).alias("claim_name")).where("claim_name is not null")
    register = employers.where("employer_name is not null").select("employer_id", "employer_name", norm(F.col("employer_name")).alias("known"))
    unknown = named.groupBy("claim_name").agg(F.count_distinct("claim_id").alias("claims")).join(
        register.select(F.col("employer_name").alias("claim_name")).distinct(), "claim_name", "left_anti"
    ).withColumn("name", norm(F.col("claim_name")))
    unknown = stored(unknown, "unknown-names")
    near = nearest_names(unknown.select("name").distinct(), register.select(F.col("known").alias("name")).distinct(), max_distance)
    entries = near.join(register, "known")
    counted = entries.groupBy("name").agg(F.count("*").alias("candidates"))
    return unknown.join(entries.join(counted, "name"), "name", "left").select(
        "claim_name", "claims", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"), "employer_id", "employer_name", "distance"
    )
