"""Helpers for reading metrics from a DataFrame's executed physical plan."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame


def _steps(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _steps(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _steps(node.plan())
    for i in range(node.children().size()):
        yield from _steps(node.children().apply(i))


def collect_plan_metric(df: DataFrame, node_name: str, metric: str) -> list[int]:
    """Execute ``df`` and return ``metric`` for each plan node named ``node_name``, root first."""
    df.collect()
    nodes = _steps(df._jdf.queryExecution().executedPlan())
    return [
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName() == node_name
    ]
