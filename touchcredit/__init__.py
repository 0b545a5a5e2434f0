"""Multi-touch marketing attribution on Apache Spark.

Start with :class:`touchcredit.plans.pipeline.AttributionRun` over touches
prepared by :mod:`touchcredit.operators.prepare`, or with the ready-made jobs
in :mod:`touchcredit.plans.jobs` and :mod:`touchcredit.plans.reports`.
"""

__version__ = "0.1.0"
