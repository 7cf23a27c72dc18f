"""Table sources and sinks: Parquet feeds, headed CSV folders and small persistent stores."""
