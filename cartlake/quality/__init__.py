"""Data quality checks for issues permissive loads would hide: audits, strict loads with quarantine, reconciliation."""
