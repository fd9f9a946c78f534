"""Sources: coordinate text files, line tables and landing folders."""

from sparsely.sources.entries import (
    InvalidEntryLine,
    check_files,
    check_lines,
    entries_of_lines,
    parse_entry_lines,
    read_entries,
    read_sourced_entries,
)
from sparsely.sources.lines import raw_lines, read_lines

__all__ = [
    "InvalidEntryLine",
    "check_files",
    "check_lines",
    "entries_of_lines",
    "parse_entry_lines",
    "raw_lines",
    "read_entries",
    "read_lines",
    "read_sourced_entries",
]
