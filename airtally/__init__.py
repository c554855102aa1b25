"""Audience analytics for live-stream channels on Apache Spark."""

from airtally.config import Config
from airtally.sources.inputs import Inputs
from airtally.sources.jdbc import Database, DatabaseTable
from airtally.sources.tables import StoredTable

__all__ = ["Config", "Database", "DatabaseTable", "Inputs", "StoredTable"]
