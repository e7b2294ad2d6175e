"""Continuous spells on benefit per client."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnflow.functions.columns import norm

ONGOING = 2**31 - 1


def client_benefit_spells(benefits: DataFrame) -> DataFrame:
    """Merge each client's overlapping or adjoining benefit periods into spells.

    Both dates of a period belong to it, so periods without a free day between
    them form one spell; ``gap_days`` counts the free days since the client's
    previous spell.  Repeated rows count once; periods without a start or that
    end before it are left out; one without an end is ongoing.

    Periods are first summed per client, day of start and benefit type, so the
    window over a client follows the calendar, not the number of periods.
    """
    start, end = F.unix_date("start_date"), F.coalesce(F.unix_date("end_date"), F.lit(ONGOING))
    days = benefits.distinct().where(F.col("start_date").isNotNull() & (end >= start)).groupBy(
        "client_id", start.alias("start"), norm(F.col("benefit_type")).alias("type")
    ).agg(F.max(end).alias("end"), F.count(F.lit(1)).alias("periods"))

    by_start = Window.partitionBy("client_id").orderBy("start")
    covered = F.max("end").over(by_start.rangeBetween(Window.unboundedPreceding, -1))
    # A start opens a spell when a free day lies before it.
    opens = F.when(covered.isNull() | (covered < F.col("start") - 1), F.col("start"))
    spells = days.withColumn("opens", opens).withColumn("spell", F.max("opens").over(by_start)).groupBy("client_id", "spell").agg(
        F.max("end").alias("end"), F.sum("periods").alias("periods"), F.count_distinct("type").alias("benefit_types")
    )
    in_turn = Window.partitionBy("client_id").orderBy("spell")
    return spells.select(
        "client_id",
        F.row_number().over(in_turn).cast(T.IntegerType()).alias("spell_number"),
        F.date_from_unix_date("spell").alias("spell_start"),
        F.when(F.col("end") < ONGOING, F.date_from_unix_date("end")).alias("spell_end"),
        F.col("periods").cast(T.LongType()),
        F.col("benefit_types").cast(T.LongType()),
        (F.col("spell") - F.lag("end").over(in_turn) - 1).cast(T.IntegerType()).alias("gap_days"),
    )


CLIENT_BENEFIT_SPELLS = """
WITH p AS (
  SELECT client_id, start_date AS s, coalesce(end_date, DATE '9999-12-31') AS e,
    upper(trim(benefit_type, ' ' || chr(160))) AS t
  FROM (SELECT DISTINCT * FROM benefit_data)
  WHERE start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)
),
n AS (
  SELECT *, row_number() OVER w AS i,
    max(e) OVER (PARTITION BY client_id ORDER BY s, e, t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM p WINDOW w AS (PARTITION BY client_id ORDER BY s, e, t)
),
g AS (
  SELECT *, sum(CASE WHEN before IS NULL OR date_diff('day', before, s) > 1 THEN 1 ELSE 0 END)
    OVER (PARTITION BY client_id ORDER BY i) AS spell
  FROM n
),
r AS (
  SELECT client_id, spell, min(s) AS s, max(e) AS e, count(*) AS periods, count(DISTINCT t) AS types
  FROM g GROUP BY client_id, spell
)
SELECT client_id, spell::INT AS spell_number, s AS spell_start,
  CASE WHEN e < DATE '9999-12-31' THEN e END AS spell_end, periods::BIGINT AS periods, types::BIGINT AS benefit_types,
  (date_diff('day', lag(e) OVER (PARTITION BY client_id ORDER BY spell), s) - 1)::INT AS gap_days
FROM r
"""
