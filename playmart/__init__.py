"""playmart: listening-history analytics on Apache Spark.

Poll documents of a music service's "recently played" feed are flattened,
filtered to the poll's local day and landed in batch folders; landed batches
are merged, deduplicated and cleaned into typed ``tracks`` and ``artists``
tables; a star schema (dates, tracks, albums, artists and a play fact) is
built from them; and reports (top tracks, top artists, listening patterns,
trends and headline figures) run over the deduplicated plays.

Everything is expressed with the DataFrame API so Catalyst plans it and the
work runs on the executors.  Sub-packages:

``functions``  Column expressions: time parsing, local time, calendar parts,
               URL and map helpers.
``sources``    Readers and writers: poll documents, CSV landing folders,
               warehouse tables, JDBC, CSV exports.
``operators``  DataFrame -> DataFrame transforms: ingest, clean, star schema,
               analytics, profiling, cover enrichment.
``plans``      Runnable jobs taking ``(spark, data_dir)`` that read the input
               tables and return a result DataFrame.
``streaming``  Structured Streaming ingest, overlap removal and running counts.
"""

from playmart.session import DEFAULT_TZ, URL_KEY, configure

__all__ = ["DEFAULT_TZ", "URL_KEY", "configure"]
