"""Sources and sinks: landing tables, raw file scans and stored tables."""

from clinlake.sources import files, landing

__all__ = ["files", "landing"]
