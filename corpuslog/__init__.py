"""corpuslog: text-corpus and web-access-log analytics as Spark DataFrame jobs.

The package is organised by role:

* ``functions`` - column expressions (tokenizers, log field extractors,
  routing rules) that stay inside Spark's generated code;
* ``operators`` - ``DataFrame -> DataFrame`` transforms (counts, means,
  top-k reports, quality checks, sketches);
* ``sources`` / ``sinks`` - readers and writers for plain, gzip and tar.gz
  text, SQL tables over raw lines and sorted ``key<TAB>value`` output;
* ``plans`` - complete jobs that read a folder of Parquet tables and return
  the result DataFrame;
* ``streaming`` - Structured Streaming versions of the counting jobs.

No transform triggers an action or collects data to the driver unless its
docstring says so.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
