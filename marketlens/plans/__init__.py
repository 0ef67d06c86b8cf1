"""Composite plans: the sales table from raw sources, the batch job and the
incremental merge."""
