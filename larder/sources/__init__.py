"""Reading and writing: stored tables, the inbox of feed files, and reports."""
