"""Named jobs: each takes ``(spark, data_dir)``, reads the input tables under ``data_dir``
and returns one result DataFrame."""
