"""Reusable jobs: quality checks, incremental loads, slowly changing dimensions,
versioned tables and file layout."""
