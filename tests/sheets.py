"""Helpers for reading exported CSV sheets as a downstream consumer would."""

import csv
from pathlib import Path


def list_sheet_names(run_dir) -> list[str]:
    """Return the names of a run's sheets, whether single files or directories of part files."""
    files = (path for path in Path(run_dir).rglob("*.csv") if path.is_file())
    sheets = {path.parent if path.name.startswith("part-0") else path for path in files}
    return sorted(str(sheet.relative_to(run_dir)) for sheet in sheets)


def read_csv_bytes(run_dir) -> dict[str, bytes]:
    """Return the bytes of every CSV under `run_dir`, including hidden ones, by relative path."""
    files = (path for path in Path(run_dir).rglob("*.csv") if path.is_file())
    return {str(path.relative_to(run_dir)): path.read_bytes() for path in files}


def read_sheet(path) -> list[dict]:
    """Return a sheet's data rows in order, as dicts keyed by column header."""
    rows = []
    for part in sorted(Path(path).glob("*.csv")) if Path(path).is_dir() else [path]:
        with open(part, newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows
