"""End-to-end jobs and their runnable entry points."""
