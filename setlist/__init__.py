"""setlist: music-catalog search data to analytics tables, on Spark.

The package turns landed JSON search responses into flat entity tables, cleans and
joins them into a catalog, and loads artist and album star schemas by full refresh or
repeatable incremental load. Every function takes and returns DataFrames (or paths),
does no work on import, and leaves physical planning to Catalyst and AQE.

Layout:

- ``setlist.schemas``      declared schemas of responses, entities and star tables
- ``setlist.functions``    column expressions (years, list text, URL encoding, match keys)
- ``setlist.sources``      response parsing, CSV/Parquet/JDBC readers and writers, fetching
- ``setlist.operators``    flattening, cleaning, joins, keys, checks, request bookkeeping
- ``setlist.plans``        whole jobs: extraction, cleaning, catalog, star loads
- ``setlist.streaming``    continuous versions of the extraction and the artist star load
"""

__all__ = ["schemas", "functions", "sources", "operators", "plans", "streaming"]
