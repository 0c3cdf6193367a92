"""Models trained on stored postings to fill in values that are missing after enrichment."""
