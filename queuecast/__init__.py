"""queuecast: service-queue analytics on Spark.

Ticket histories, raw export feeds and staff rosters go in; weekly KPIs,
hourly demand and backlog, wait statistics, staff and service performance,
availability grids and an all-cells staffing plan come out.  Every analysis is
a plain ``DataFrame -> DataFrame`` function built from Spark's own operators,
so it composes with ``DataFrame.transform`` and runs unchanged from a laptop
to a cluster.
"""

__version__ = "0.1.0"
