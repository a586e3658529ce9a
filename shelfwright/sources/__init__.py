"""Sources that read input tables from files, a relational database or a search index."""

from shelfwright.sources.base import Source
from shelfwright.sources.files import FileSource
from shelfwright.sources.jdbc import JdbcSource
from shelfwright.sources.tables import Tables

__all__ = ["FileSource", "JdbcSource", "Source", "Tables"]
