"""shelfmap: Spark jobs for bringing delivered retail-measurement data into a warehouse.

The package is organised by the kind of work:

* ``sources``   - readers and writers (CSV, Parquet, JSON, Avro, JDBC, text, LibSVM).
* ``functions`` - Column expressions reused by many jobs (tokenisers, string metrics, hashes).
* ``operators`` - DataFrame-in, DataFrame-out building blocks (alignment, spelling,
  relational helpers, text features, models, warehouse steps).
* ``plans``     - end-to-end jobs that read the warehouse tables from a folder and
  return the result DataFrame.
* ``streaming`` - Structured Streaming jobs over the message feed.
"""

__all__ = ["session"]
