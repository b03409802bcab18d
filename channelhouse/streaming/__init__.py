"""Structured Streaming jobs over landing tables that grow as responses arrive."""
