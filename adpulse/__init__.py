"""adpulse: a Spark-native ad-performance analytics engine.

The package cleans delivered ad logs, enforces declarative data-quality
gates, derives per-ad rates and publishes campaign and audience-segment
rollups.  Every step is a DataFrame transformation built from Spark's own
expressions, so the same code runs on a laptop and on a cluster.

Layout:

* ``functions`` - Column -> Column helpers (white-space stripping, rate guards).
* ``sources``   - table readers, CSV export parsing and a versioned table store.
* ``operators`` - DataFrame -> DataFrame building blocks (cleaning, versioning,
  quality checks, rollups, statistics).
* ``plans``     - named jobs over a folder of source tables.
* ``streaming`` - Structured Streaming jobs over arriving ad logs.
"""

__version__ = "0.1.0"
