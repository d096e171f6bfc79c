"""Data sinks: CSV exports, manifests, merged outputs and tables that support upserts."""
