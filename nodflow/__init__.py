"""Analytics for Notice of Default (foreclosure start) filings on Apache Spark.

Daily vendor CSV files of filings from six county recorders are loaded into a
raw Parquet table, cleaned into typed staged filings, and aggregated into
weekly, city and lender marts plus reports.  Everything is expressed with the
DataFrame API so Catalyst and the cluster do the work.
"""

__all__ = ["schema"]
