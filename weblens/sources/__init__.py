"""Readers for the log tables and text logs, and the report file sink."""
