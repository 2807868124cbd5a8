"""Reading inputs and publishing outputs."""

from mrrlake.sources.tables import read_source, read_table
from mrrlake.sources.storage import (
    HistoryStore,
    new_work_dir,
    path_exists,
    publish_table,
    publish_view,
    read_published,
    work_root,
)

__all__ = [
    "HistoryStore",
    "new_work_dir",
    "path_exists",
    "publish_table",
    "publish_view",
    "read_published",
    "read_source",
    "read_table",
    "work_root",
]
