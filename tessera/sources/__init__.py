"""Sources and sinks: raw line tables, line parsers, quarantine and writers."""
from tessera.sources.lines import LineFormat, data_lines, parse_lines, quarantine, valid_rows
from tessera.sources.sinks import write_delimited, write_parquet

__all__ = [
    "LineFormat",
    "data_lines",
    "parse_lines",
    "quarantine",
    "valid_rows",
    "write_delimited",
    "write_parquet",
]
