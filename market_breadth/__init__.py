"""Market breadth analytics on Spark.

Load daily stock price files, measure how often each symbol closes above its
open and how much of the market rises on each date, sort symbols and dates
into classes, and report class totals and each month's class mix.

Every step is a lazy DataFrame-to-DataFrame function built from Spark's own
column expressions, so Catalyst plans the whole chain: filters and column
pruning reach the scan, aggregations run partial-then-final around one
exchange, and no row enters a Python worker.
"""

__version__ = "0.1.0"
