"""dockyard: batch and streaming ingestion and integration jobs on Apache Spark.

The package moves tables between operational databases, a bulk warehouse,
file systems and a table catalog, cleans and deduplicates them, joins them
across systems and publishes the results. Every operator is a function over
the DataFrame API so Catalyst plans the work and it scales with the cluster.

Sub-packages:

* ``sources``   -- readers: parquet tables, CSV, landed text lines, JDBC,
                   warehouse, catalog tables, the transaction topic.
* ``sinks``     -- writers: CSV folders and snapshots, partitioned and
                   versioned catalog tables, JDBC and warehouse tables.
* ``functions`` -- column expressions: load-date parsing, run stamps, text
                   normalisation, CSV field splitting.
* ``operators`` -- relational building blocks: cleaning, deduplication,
                   joins, previews, change-log application, as-of lookups,
                   connected components, sessions, sketches.
* ``plans``     -- end-to-end jobs built from the above.
* ``streaming`` -- Structured Streaming jobs over the transaction topic and
                   append-only warehouse tables.
"""

__version__ = "0.1.0"
