"""Per-file codecs that run inside tasks. Spark assigns the files to tasks."""
