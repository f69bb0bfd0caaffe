"""Jobs of ``(spark, data_dir)``: read the input tables, run transforms, write outputs."""
