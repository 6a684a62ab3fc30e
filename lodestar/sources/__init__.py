"""Readers and writers: text, CSV, JSON documents, JDBC databases, catalog tables, replayed streams."""
