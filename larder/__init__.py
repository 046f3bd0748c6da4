"""larder: a PySpark sales warehouse.

Raw extracts of an order system are loaded as typed tables, versioned into
type-2 histories, cleaned into staging views and turned into a sales fact, a
customer dimension and monthly acquisition cohorts, with data-quality checks
at both ends.  Every step is a DataFrame-in, DataFrame-out function; only the
jobs in ``larder.plans.warehouse`` and ``larder.sources`` write anything.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
