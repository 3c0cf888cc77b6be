"""gridcase: Spark jobs that prepare power-system model cases.

The package turns scenario statistics, hourly end-use demand, lookup sheets
and XML model exports into model inputs: technology capacity mapped by rule
and allocated to regions, regional hourly demand with its shiftable and
sheddable parts and their limits, object catalogs, and data-quality reports.

Every job is a lazy ``DataFrame -> DataFrame`` plan.  Portfolios (model
cases) are rows, so all cases of a run are computed in one plan instead of a
loop per case.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
