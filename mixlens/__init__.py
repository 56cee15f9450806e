"""mixlens: feature-combination analytics for a payments ledger, built on Spark.

Users are grouped by the exact set of product features they used in a period
(a month or a day).  Each group, a *combination*, is measured, broken down per
feature, ranked, shared out and labelled.  Around that report sit cohort
checks, audits of the raw feeds, monthly refresh and backfill jobs, streaming
variants and a few analyses of how combinations evolve.

Everything is expressed as DataFrame transformations so that Catalyst plans
the work and the executors do it; the Python code only builds plans.
"""

__version__ = "0.1.0"
