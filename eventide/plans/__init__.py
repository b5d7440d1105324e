"""End-to-end jobs: one function per query, taking (spark, data_dir)."""
