"""DataFrame-to-DataFrame operators: validation, routing, table maintenance, analytics."""
