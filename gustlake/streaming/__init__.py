"""Checkpointed streaming jobs that process all new source data, commit it exactly once and stop."""
