"""sparkrecon: end-of-day financial reconciliation as Spark DataFrame jobs.

Three controls run over daily feeds:

* pricing QA compares the internal pricing system's closes with the vendor feed,
* ledger reconciliation compares daily transaction flows with general-ledger postings,
* budget variance compares actual spend with budget,

and an end-of-day report combines them into five datasets with an exception dashboard.

Every operator takes DataFrames and returns a DataFrame built from Spark's own
expressions, with exact decimal arithmetic; nothing is collected to the driver.
"""

__version__ = "0.1.0"
