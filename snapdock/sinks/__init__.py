"""Snapshot sinks: warehouse tables, one target per source table, and snapshot folders."""
