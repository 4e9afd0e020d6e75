"""Table readers and writers: Parquet directories, strict CSV, and incrementally updated tables."""
