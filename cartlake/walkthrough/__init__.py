"""Individual pipeline steps that run in isolation on full tables, for inspection and debugging."""
