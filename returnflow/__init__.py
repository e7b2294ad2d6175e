"""returnflow: unemployment-insurance and benefit analytics on Spark.

The library answers one question for two subject areas: who gets back to
work, how fast, and at what cost.  Raw source tables (claims, employers,
benefit clients and their benefit periods, a claim change feed, dated client
profile updates and raw claim file lines) are landed in a bronze layer,
cleaned and joined in a silver layer, and aggregated into stacked gold
metrics tables and reports.

Everything is expressed with the DataFrame API so Catalyst and adaptive
query execution choose the physical plan; the same code runs on a laptop
(``local[*]``) and on a cluster.
"""

__version__ = "0.1.0"
