"""DataFrame-to-DataFrame operators over access-log records."""
