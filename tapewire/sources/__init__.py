"""Readers for landed tables, the keyword file and legacy pipe-CSV files."""

from tapewire.sources.files import keyword_lines_from_file, legacy_files_from_folder
from tapewire.sources.pipe_csv import file_records, named_fields, split_records
from tapewire.sources.tables import SCHEMAS, distinct_payloads, read_table

__all__ = [
    "SCHEMAS",
    "distinct_payloads",
    "file_records",
    "keyword_lines_from_file",
    "legacy_files_from_folder",
    "named_fields",
    "read_table",
    "split_records",
]
