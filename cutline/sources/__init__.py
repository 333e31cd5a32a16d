"""Readers for tables, stored web pages and workbooks."""
