"""DataFrame-to-DataFrame operators: decoding, filters, windowed aggregates,
rankings, rendering, data quality, deduplication and metrics."""
