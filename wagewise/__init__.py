"""wagewise: salary-based credit-scoring analytics on Spark.

The package turns a bank's raw account, transaction, balance and loan
extracts into validated raw tables, detected salary income, account scores,
portfolio KPI reports, run-over-run histories and routed CSV extracts.
Every job is a DataFrame-to-DataFrame function; I/O sits at the edges in
``wagewise.sources``.
"""

__version__ = "0.1.0"
