"""Sources: the exported tables, the replay transport and the live transport."""

from tickline.sources.tables import read_table

__all__ = ["read_table"]
