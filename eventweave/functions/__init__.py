"""Column-level functions shared by batch and streaming jobs."""
