"""Named jobs over a folder of source tables.

Every public job takes ``(spark, source_dir)``: ``source_dir`` holds the
source tables as Parquet (``ad_logs``, ``export_manifest``, ``ad_exports``,
``campaigns``, ``interest_taxonomy``).  Jobs that publish tables write them to
the versioned store under the session's shared storage folder and return the
table as written.
"""
