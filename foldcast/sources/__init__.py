"""Readers and writers for tables, incoming CSV files, reports and stores."""
