"""Readers and writers: CSV, per-key files, JDBC, snapshots, JSON and versioned tables."""
