"""Table maintenance jobs: merges, backfills and repairs."""
