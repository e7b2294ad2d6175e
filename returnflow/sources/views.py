"""Expose the source tables and stored layer tables to Spark SQL.

Teams that query the layers with SQL (dashboards, ad-hoc reports) can keep
doing so: after ``register_views`` every source table is a temporary view
named after its delivery (``ww_claims``, ``employer_data``, ...), and every
stored layer table under ``out_root`` (``bronze_ww_claims`` ...
``gold_analytics``) a view of the same name.  Views are lazy; Catalyst plans
each SQL query over the Parquet files as it does for DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from returnflow.sources.tables import SOURCE_COLUMNS, read_source, read_table


def register_views(spark: SparkSession, root: str | None = None, out_root: str | None = None,
                   layer_tables: list[str] | None = None) -> list[str]:
    """Register source tables under ``root`` and stored layer tables under ``out_root``
    as temporary views; returns the view names."""
    names: list[str] = []
    if root is not None:
        for name in SOURCE_COLUMNS:
            read_source(spark, root, name).createOrReplaceTempView(name)
            names.append(name)
    if out_root is not None:
        if layer_tables is None:
            from returnflow.plans.pipelines import ALL_TABLES

            layer_tables = ALL_TABLES
        for name in layer_tables:
            read_table(spark, out_root, name).createOrReplaceTempView(name)
            names.append(name)
    return names
