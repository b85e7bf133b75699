"""Job entry points. Each takes ``(spark, data_dir)``, handles its own reads and writes, and returns its result."""
