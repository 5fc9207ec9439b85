"""Named jobs. Each takes ``(spark, data_dir)`` - a folder holding one Parquet dataset per
input table - and returns its result as a DataFrame without running it. Jobs with outputs
to save also have a ``save_*`` function that writes them."""
