"""Sources: raw daily drops (landed tables or raw files) and lake datasets."""

from rigsight.sources.drops import DropSource, LandedFolders, LandedTables, RawFiles, scan_dated_drop
from rigsight.sources.files import scan_csv_header, scan_json_array, scan_text_lines
from rigsight.sources.lake import has_data_files, scan_parquet, scan_recent_days

__all__ = [
    "DropSource",
    "LandedFolders",
    "LandedTables",
    "RawFiles",
    "has_data_files",
    "scan_csv_header",
    "scan_dated_drop",
    "scan_json_array",
    "scan_parquet",
    "scan_recent_days",
    "scan_text_lines",
]
