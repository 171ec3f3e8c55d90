"""Writers for stored tables: day-partitioned appends, partition replacement and line files."""

from tapewire.sinks.storage import (
    append_partitioned,
    overwrite_partitions,
    read_stored,
    storage_root,
    write_line_files,
)

__all__ = ["append_partitioned", "overwrite_partitions", "read_stored", "storage_root", "write_line_files"]
