"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trailhead.operators.graph import connected_parts
from trailhead.session import save

__all__ = ["components", "save"]


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node; ``component`` is the smallest node it is reachable from."""
    return connected_parts(links).withColumnRenamed("part", "component")
