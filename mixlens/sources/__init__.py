"""Readers, loaders and the report table sink."""
