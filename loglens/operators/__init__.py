"""Record-level transforms and aggregations over log records."""
