"""Multi-step jobs: sheet ingestion, revisions and report runs."""
