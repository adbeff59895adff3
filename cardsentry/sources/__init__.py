"""Readers and writers with fixed schemas, validation and quarantine."""
