"""Named jobs. Each public function takes ``(spark, data_dir)`` plus optional parameters."""
