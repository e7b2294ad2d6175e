"""Several group-bys over one input, stacked into one long table.

A stacked metrics table holds many analyses, each keyed by
``analysis_type`` and up to three ``dimension_N`` columns.  Writing it as a
union of separate aggregations scans the input once per analysis; here it
is one ``groupingSets`` aggregation: one scan, one ``Expand``, partial
aggregation before a single shuffle of the (small) per-group results.

The analysis of a result row comes from ``grouping_id()``, never from which
key columns are NULL, because real keys can be NULL.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Analysis:
    """One grouping of a stacked table.

    ``metrics`` maps an output metric column to the name of an aggregate
    computed for every grouping; metrics not listed are NULL for this
    analysis.  ``keep`` filters the analysis's own result rows (a test on
    its group columns), applied after aggregation.
    """

    name: str
    keys: tuple[str, ...]
    metrics: dict[str, str] = field(default_factory=dict)
    keep: Column | None = None


def grouping_id_of(all_keys: list[str], keys: tuple[str, ...]) -> int:
    """The ``grouping_id()`` value Spark gives the set ``keys``: one bit per
    grouping column, most significant first, set when the column is not in
    the set."""
    n = len(all_keys)
    return sum(1 << (n - 1 - i) for i, k in enumerate(all_keys) if k not in keys)


def stack_analyses(
    df: DataFrame,
    analyses: list[Analysis],
    aggregates: dict[str, Column],
    metric_types: dict[str, T.DataType],
    max_dimensions: int = 3,
) -> DataFrame:
    """Aggregate ``df`` once per analysis in a single pass and stack the results.

    Returns ``analysis_type``, ``dimension_1..max_dimensions`` (strings, NULL
    when unused) and one column per entry of ``metric_types``.
    """
    all_keys: list[str] = []
    for a in analyses:
        for k in a.keys:
            if k not in all_keys:
                all_keys.append(k)
    sets = [[F.col(k) for k in a.keys] for a in analyses]
    aggs = [col.alias(name) for name, col in aggregates.items()]
    grouped = df.groupingSets(sets, *[F.col(k) for k in all_keys]).agg(
        *aggs, F.grouping_id().alias("_gid")
    )

    gid = F.col("_gid")
    label = None
    keep = None
    dims: list[Column | None] = [None] * max_dimensions
    metrics: dict[str, Column | None] = {m: None for m in metric_types}
    for a in analyses:
        is_a = gid == grouping_id_of(all_keys, a.keys)
        label = F.when(is_a, F.lit(a.name)) if label is None else label.when(is_a, F.lit(a.name))
        test = is_a if a.keep is None else (is_a & a.keep)
        keep = test if keep is None else (keep | test)
        for i, k in enumerate(a.keys):
            value = F.col(k).cast(T.StringType())
            dims[i] = F.when(is_a, value) if dims[i] is None else dims[i].when(is_a, value)
        for metric, source in a.metrics.items():
            value = F.col(source)
            metrics[metric] = F.when(is_a, value) if metrics[metric] is None else metrics[metric].when(is_a, value)

    cols = [label.alias("analysis_type")]
    for i, d in enumerate(dims):
        c = d if d is not None else F.lit(None)
        cols.append(c.cast(T.StringType()).alias(f"dimension_{i + 1}"))
    for metric, typ in metric_types.items():
        c = metrics[metric] if metrics[metric] is not None else F.lit(None)
        cols.append(c.cast(typ).alias(metric))
    return grouped.where(keep).select(cols)


def union_analyses(frames: dict[str, DataFrame]) -> DataFrame:
    """``UNION ALL`` of labelled summaries; columns missing from one are NULL."""
    out = None
    for label, frame in frames.items():
        labelled = frame.withColumn("analysis_type", F.lit(label))
        out = labelled if out is None else out.unionByName(labelled, allowMissingColumns=True)
    return out
