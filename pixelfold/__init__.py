"""pixelfold: PySpark operators that turn labelled image collections into compact feature tables.

The library is a set of plain functions over DataFrames:

* ``sources``   list image trees, compact them into Parquet, keep the copy fresh, write results;
* ``functions`` column expressions (path parsing, score-row norms, formatting) and the small
  per-row helpers that run inside Arrow-batched UDFs (image codecs, resampling);
* ``operators`` sampling, validity and quality reports, image preparation, batched inference,
  scaling and PCA, centroids, clustering and neighbour search;
* ``plans``     whole jobs that read a folder of tables and chain the operators;
* ``streaming`` Structured Streaming versions of the ingest and reporting jobs.

Functions never create, reconfigure or stop a session; only counts and fitted statistics of
bounded size reach the Spark driver.
"""

__version__ = "0.1.0"
