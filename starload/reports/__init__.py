"""Reports built on the star schema. They count every fact row, including duplicates."""
