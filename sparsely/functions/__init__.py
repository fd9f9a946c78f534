"""Column expressions: the entry grammar and entry-schema projections."""

from sparsely.functions.entries import as_entries, stored_entries, transpose
from sparsely.functions.grammar import ENTRY_PATTERN, entry_pattern, is_valid_entry_line, parse_entry, strip_cr

__all__ = [
    "ENTRY_PATTERN",
    "as_entries",
    "entry_pattern",
    "is_valid_entry_line",
    "parse_entry",
    "stored_entries",
    "strip_cr",
    "transpose",
]
