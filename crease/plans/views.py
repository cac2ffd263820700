"""Ad hoc SQL over the archive's stored layers.

``register_views`` exposes the final match table and the silver deliveries
as temporary views, so analysts can write their own SQL (CTEs included) and
pass parameters with ``spark.sql(text, args=...)``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from crease.plans.warehouse import session_warehouse

MATCHES_VIEW = "matches"
DELIVERIES_VIEW = "deliveries"


def register_views(spark: SparkSession, folder: str, matches: str = MATCHES_VIEW, deliveries: str = DELIVERIES_VIEW) -> None:
    """Name the archive's stored tables, those below ``spark.crease.root`` if it is set."""
    wh = session_warehouse(spark, folder)
    wh.final_matches().createOrReplaceTempView(matches)
    wh.silver_deliveries().createOrReplaceTempView(deliveries)
