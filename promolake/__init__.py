"""promolake: promotion sales analytics over a chain-store star schema, built on Spark.

The library loads source tables into an append-only raw zone (full snapshots or
incremental deltas behind high-water marks), derives a cleansed zone of promoted
sales, aggregates weekday and weekend sales per promotion, region and month into
a curated zone, and publishes warehouse tables and reports from it. Every step is
a DataFrame transformation; I/O happens only at the edges.
"""

__version__ = "0.1.0"
