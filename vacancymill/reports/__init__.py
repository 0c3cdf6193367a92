"""Read-only analyses of the stored postings and the published snapshots."""
