"""DataFrame-level operators shared by the batch and streaming jobs."""
