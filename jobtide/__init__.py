"""jobtide: Spark jobs that turn nested job-posting data into flat analysis tables.

Two feeds are handled:

* the daily feed: saved pages of a paged postings API, landed as one JSON
  record per posting and flattened into a target table that grows
  incrementally, keyed on the publication timestamp;
* the historic feed: yearly bulk exports in extended JSON, loaded into a
  landing table partitioned by export year and expanded into a flat,
  densely numbered target table.

Everything is expressed with DataFrame operations so that Catalyst plans the
work and executors do it; the package modules are

* ``sources``   - readers for the stored tables, API pages and export lines;
* ``functions`` - column expressions (text rewriting, JSON, type conversion, dates);
* ``operators`` - reusable DataFrame -> DataFrame operators (unnest, incremental
  anti joins, dense numbering, similarity search, ...);
* ``sinks``     - writers with replace / append / switch semantics;
* ``plans``     - the end-to-end jobs and reports, each a function of
  ``(spark, tables_dir)`` returning a DataFrame;
* ``streaming`` - the daily load as a Structured Streaming query.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
