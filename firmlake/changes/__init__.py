"""Change tracking: release diffs, change feed merges and history tables."""
