"""Publish tables, workbooks and other files without exposing partial writes to readers."""
