"""Individual steps of the refresh pipeline, for tracing the lineage of a gold value."""
