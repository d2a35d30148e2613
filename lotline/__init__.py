"""lotline: Spark jobs that clean, enrich, load and profile used-vehicle listing feeds.

Dealers upload comma-separated listing files; the jobs here deduplicate the raw lines,
parse them into typed listings, route valid and invalid rows, enrich valid rows from a
bonus lookup and load documents and a warehouse table, in batch or as files arrive.
They also profile the raw feed (summaries, histograms, missing values, duplicates).

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans it and it runs on any cluster size.
"""

__all__ = ["listing", "session"]
