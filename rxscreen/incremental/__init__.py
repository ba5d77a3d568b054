"""Jobs that merge batches of changes into stored tables. Replaying a batch is a no-op."""
