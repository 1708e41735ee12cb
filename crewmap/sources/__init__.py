"""Readers that parse tables, landed files and raw payloads into typed DataFrames."""
