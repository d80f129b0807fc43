"""Complete jobs: each takes ``(spark, data_dir)`` and returns its result.

``text`` (corpus), ``weblog`` (access log), ``outputs`` (stored run output),
``archives`` (tar.gz corpora), ``sketches`` (approximate reports) and
``totals`` (the stored client-totals table)."""
