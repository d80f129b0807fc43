"""Readers: Parquet tables, plain/gzip text, tar.gz archives, gzip logs with
byte offsets, stored job output, and SQL tables over raw files."""
