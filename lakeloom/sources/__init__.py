"""Readers and writers: JSON trees, CSV folders, catalog tables, external
tables, JDBC.  Schemas are always declared, never inferred."""
