"""parcelflow: batch and change-stream reporting for a parcel carrier, on Spark.

The package turns dirty delimited text into typed tables, joins and counts
them into popularity and frequency reports, and turns change-data-capture
messages about waybills into exact per-customer daily volume and revenue,
kept current in keyed tables through replay-safe additive upserts.

Every transform is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so one definition serves bounded tables and Structured
Streaming alike.  Input and output locations are always parameters.
"""

__version__ = "0.1.0"
