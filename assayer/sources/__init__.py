"""Readers and writers for tables, landed files, CSV, JSON Lines and keyed tables."""
