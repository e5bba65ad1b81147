"""carelake: a PySpark claims lakehouse.

Raw claim-line deliveries are ingested as text (Bronze), cleaned and validated
into typed lines (Silver), gated and rolled up to one row per claim (Gold), then
adjudicated, loaded into a star schema and reported on. Every step is a
DataFrame transformation that Catalyst plans and the cluster executes; the
driver only sees gate verdicts and small counts.
"""

__all__ = ["session"]
