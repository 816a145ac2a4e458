"""Readers and writers for CSV extracts, silver files, warehouse tables and scratch space."""
