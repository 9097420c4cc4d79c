"""martwise: a retail sales warehouse on Spark.

Builds customer, product, store and supplier dimensions from master deliveries,
turns a dirty transaction feed into a deduplicated, enriched fact table (in batch
or with Structured Streaming), and answers the warehouse's sales reports.

Layout:
    sources/    typed readers for the master files and the transaction feed
    functions/  column expressions: key rules, cell parsers, calendar, exact ratios
    operators/  reusable DataFrame operators: first-per-key, skew-safe joins,
                top-n with ties, previous-period lookups, spikes, pair counts, SCD2
    plans/      the warehouse's jobs and reports, DataFrame in, DataFrame out
    streaming/  Structured Streaming ingest and continuously maintained aggregates
    warehouse   table layout, replay-safe appends and the load log
    jobs        one callable per job taking (spark, source_dir)
"""

__version__ = "0.1.0"
