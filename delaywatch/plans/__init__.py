"""End-to-end jobs. Each takes a SparkSession and the folder holding the
report tables (``report_lines``, ``report_messages``, ``emit_clock`` as
Parquet) and returns the result DataFrame; jobs with an ``output_dir`` also
write their report there."""
