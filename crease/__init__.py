"""crease: Spark jobs for a T20 league archive.

Landed match documents become parsed, bronze, silver and final tables
(``crease.plans.warehouse``), over which the reports in ``crease.operators``
run; ``crease.plans.jobs`` has one ``(spark, folder)`` entry point per job.
"""
