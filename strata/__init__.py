"""strata: layered (bronze, silver, gold) processing of retail order lines on Spark.

The package turns delivered order files into clean, typed and aggregated
tables. Every transformation is a ``DataFrame -> DataFrame`` function built
from Spark's own expressions, so Catalyst plans it and the work runs on the
executors. Only the readers and writers in ``sources`` and ``operators.sinks``
/ ``operators.upsert`` touch storage.

Subpackages:

* ``functions``  column expressions (trimming, date parsing, casts, names).
* ``sources``    readers for delivered data (webshop rows, store CSV text).
* ``operators``  reusable table operators (de-duplication, quality reports,
  customer counts, upsert into partitioned Parquet, sinks, profiles).
* ``plans``      the layer jobs composed from operators (bronze, silver, gold).
* ``streaming``  Structured Streaming versions of the bronze load.
* ``queries``    ready-made jobs over a folder of input tables.
"""

__version__ = "0.1.0"
