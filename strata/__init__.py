"""strata: a Spark-native medallion pipeline for messy B2B sales exports.

Landing exports (ERP order CSVs, logistics and ticket JSON dumps, a product API
dump, CRM and channel spreadsheets, seller CSVs and a legacy pipe file) are
loaded into a *raw* layer, cleaned into a *refined* layer, modelled as a star
schema in a *gold* layer, audited, and exposed as one wide BI view.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own column expressions, so Catalyst plans, prunes and pushes down the
whole chain.  ``strata.jobs`` holds the runnable entry points.
"""

__version__ = "0.1.0"
