"""Batch jobs that build the medallion layers: Bronze (raw), Silver (cleaned and typed) and Gold (enriched)."""
