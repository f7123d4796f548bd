"""revcast: subscription and donation revenue forecasting as Spark jobs.

Subpackages:

- ``functions``: column expressions (calendar, labels, numbers).
- ``sources``: declared schemas, readers, ingestion jobs and report sinks.
- ``operators``: DataFrame-to-DataFrame building blocks (survival curves,
  cohort panel and projection, series forecasts, ledger, revenue, KPIs,
  data-quality findings).
- ``plans``: the budget and flash jobs, each a function of a Spark session
  and the folder of input tables.
- ``streaming``: incremental jobs over arriving ledger entries and snapshots.
"""

from revcast.config import DEFAULT, Scenario

__all__ = ["DEFAULT", "Scenario"]
