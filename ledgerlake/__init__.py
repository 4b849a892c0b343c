"""ledgerlake: token-transfer valuation and monitoring on Spark.

The package turns raw chain transfer logs, price quotes and token metadata
into a deduplicated, USD-valued transfers table, keeps that table current
incrementally, checks its quality and reports hourly and daily activity.
Everything is expressed as DataFrame transformations so Catalyst plans the
scans, joins and aggregations and the work scales out with the cluster.

Layout:
  functions/  column expressions (hex decoding, time buckets, JSON fields)
  sources/    table readers, file listings, sinks and partition overwrites
  operators/  DataFrame -> DataFrame building blocks (enrichment, ingestion,
              incremental merges, metrics, quality checks, reports, sketches)
  plans/      runnable jobs of (spark, tables_dir) that read the base tables,
              run a job end to end and return its result
  streaming/  Structured Streaming versions of the ingestion and refresh jobs
"""

__version__ = "0.1.0"
