"""Readers and writers for files, tables, topics and serving stores."""
