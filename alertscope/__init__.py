"""alertscope: transaction-monitoring analytics as Spark DataFrame jobs.

The library turns screened transactions, customer segments, test accounts,
versioned rules and JSON rule-evaluation logs into weekly alert, information
request (RFI), rejection and fraud reports, and into dashboard snapshots that
can be compared between runs.

Subpackages:

* ``sources``   -- declared input schemas, table readers, snapshot storage.
* ``functions`` -- column expressions (dates, tiers, bands, exact rates, JSON).
* ``operators`` -- reusable DataFrame operators (exclusion, latest version,
  top-k, label fan-out, connected components).
* ``plans``     -- the domain relations, reports, views, diagnostics, estimates,
  forecasts, profiles, the fraud score and the
  refresh that assembles a snapshot.
* ``streaming`` -- Structured Streaming jobs that keep reports current.
"""

from alertscope.config import ReportConfig

__all__ = ["ReportConfig"]
