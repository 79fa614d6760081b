"""Ready-made jobs. Each takes ``(spark, data_dir)``, where ``data_dir`` holds
the message logs (``booking_log``, ``match_log``, ``show_log``) and the
``offset_commits`` table as Parquet, and returns a DataFrame."""
