"""Spark pipeline for e-commerce clickstream data: file ingestion, versioned medallion layers and a purchase model."""

from cartlake.session import build_session
from cartlake.tables import Lake, Table

__all__ = ["Lake", "Table", "build_session"]
