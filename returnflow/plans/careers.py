"""Sequences of sectors that many citizens pass through between claims."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnflow.functions.columns import norm

ANY_LENGTH = 2**31 - 1


def career_paths(claims: DataFrame, min_citizens: int = 10, min_share_pct: float = 0.1) -> DataFrame:
    """Paths of two or more sectors followed by enough citizens, with their number and share.

    A citizen follows a path if its sectors occur in that order among the
    citizen's claims, whatever lies between.  Spark's PrefixSpan grows paths from
    frequent shorter ones, so no citizen's claims are expanded into all paths.
    ``claims`` holds one row per claim; shares are of citizens with two claims or more.
    """
    known = claims.where("bsn is not null and claim_start_date is not null and industry_sector is not null")
    step = F.struct("claim_start_date", "claim_id", F.array(norm(F.col("industry_sector"))).alias("sector"))
    careers = known.groupBy("bsn").agg(F.array_sort(F.collect_list(step)).alias("steps")).where(F.size("steps") > 1).select(
        F.col("steps.sector").alias("sequence")
    ).checkpoint()
    citizens = careers.count()
    # Half a citizen less, so that rounding cannot raise the limit.
    least = max(min_citizens, min_share_pct * citizens / 100)
    spans = PrefixSpan(minSupport=min(max(least - 0.5, 0) / max(citizens, 1), 1.0), maxPatternLength=ANY_LENGTH)
    found = spans.findFrequentSequentialPatterns(careers)
    return found.where((F.size("sequence") > 1) & (F.col("freq") >= least)).select(
        F.flatten("sequence").alias("path"), F.col("freq").alias("citizens"), (100 * F.col("freq") / F.lit(float(max(citizens, 1)))).alias("share_pct")
    )
