"""Joins that attach dimension rows to facts.

Employers are matched to claims by exact name.  Names are not unique in the
register, so a claim row is repeated once per matching employer row, and a
claim without a match keeps one row with NULL employer columns (left join).

No broadcast is forced: the employer register and the client table can both
be large.  Spark broadcasts a side only when its estimated or (with adaptive
execution) measured size is under ``spark.sql.autoBroadcastJoinThreshold``;
otherwise it runs a sort-merge join whose skewed partitions (one employer
can be named by a large share of all claims) adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select and rename: ``{source column: output name}``."""
    return df.select([F.col(src).alias(dst) for src, dst in mapping.items()])


def join_previous_employer(claims: DataFrame, employers: DataFrame, flag_col: str = "reintegration_partnerships") -> DataFrame:
    """Left join on ``employer_before = employer_name``.

    Adds ``employer_kvk``, ``employer_industry``, ``employer_province``,
    ``employer_municipality``, ``employer_size``, ``annual_layoffs_2024`` and
    ``employer_has_reintegration`` (the employer's ``flag_col``, which callers
    pass already parsed), plus ``_prev_loaded_at`` when the employer table
    carries a load time.
    """
    mapping = {
        "employer_name": "_prev_name",
        "kvk_number": "employer_kvk",
        "industry_sector": "employer_industry",
        "province": "employer_province",
        "municipality": "employer_municipality",
        "employee_count": "employer_size",
        "annual_layoffs_2024": "annual_layoffs_2024",
        flag_col: "employer_has_reintegration",
    }
    if "_loaded_at" in employers.columns:
        mapping["_loaded_at"] = "_prev_loaded_at"
    prev = project_columns(employers, mapping)
    return claims.join(prev, claims["employer_before"] == prev["_prev_name"], "left").drop("_prev_name")


def join_new_employer(claims: DataFrame, employers: DataFrame) -> DataFrame:
    """Left join on ``employer_after = employer_name``.

    Adds ``new_employer_industry``, ``new_employer_province`` and
    ``new_employer_size``.
    """
    new = project_columns(
        employers,
        {
            "employer_name": "_new_name",
            "industry_sector": "new_employer_industry",
            "province": "new_employer_province",
            "employee_count": "new_employer_size",
        },
    )
    return claims.join(new, claims["employer_after"] == new["_new_name"], "left").drop("_new_name")


def join_client_benefits(clients: DataFrame, benefits: DataFrame) -> DataFrame:
    """Inner equi-join of clients (``client_id``) to their benefit periods.

    One client has many periods; orphans on either side are dropped and
    repeated rows on either side multiply.  Client columns keep their names;
    the benefit table's ``region`` and ``_loaded_at`` become
    ``benefit_region`` and ``_benefit_loaded_at``.
    """
    b = benefits.withColumnRenamed("region", "benefit_region")
    if "_loaded_at" in b.columns:
        b = b.withColumnRenamed("_loaded_at", "_benefit_loaded_at")
    if "_source_system" in b.columns:
        b = b.drop("_source_system")
    c = clients.drop("_source_system") if "_source_system" in clients.columns else clients
    return c.join(b, "client_id", "inner")
