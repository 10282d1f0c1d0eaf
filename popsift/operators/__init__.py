"""DataFrame -> DataFrame steps of the consolidation jobs."""
