"""Scans and sinks: landed API responses, JSON history, CSV files and warehouse tables."""
