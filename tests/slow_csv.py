"""Reference implementation of history file ingestion, one file at a time with the standard library's CSV and date parsers."""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict
from collections.abc import Iterable
from datetime import date, datetime

NULL_MARKERS = {"", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None"}
NAME_HEADERS = ("Producto_Descripcion", "Cliente_Descripcion")


def read_rows(content: bytes) -> tuple[str, list[list[str]]]:
    try:
        encoding, text = "utf-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        encoding, text = "latin-1", content.decode("latin-1")
    return encoding, [row for row in csv.reader(io.StringIO(text, newline="")) if row]


def _parse_month(label: str) -> date | None:
    try:
        return datetime.strptime(label, "%y-%b").date() if len(label) == 6 else None
    except ValueError:
        return None


def _parse_number(cell: str) -> float | None:
    try:
        return float(cell) if re.fullmatch("[ 0-9.eE+-]+", cell) else None
    except ValueError:
        return None


class ReferenceHistoryFile:
    def __init__(self, content: bytes) -> None:
        self.encoding, rows = read_rows(content)
        self.header, *records = rows or [[]]
        self.records = [
            record + [""] * (len(self.header) - len(record)) for record in records
        ]
        labels = list(enumerate(self.header))[3:84]
        self.months = {
            idx: _parse_month(label) if self.header.index(label) == idx else None
            for idx, label in labels
        }

    def audit(self) -> tuple:
        month_indices = [idx for idx, month in self.months.items() if month]
        invalid_values = [
            row[idx]
            for row in self.records
            for idx in month_indices
            if row[idx] not in NULL_MARKERS and _parse_number(row[idx]) is None
        ]
        error_checks = {
            "empty": not self.header,
            "missing_key": not set(NAME_HEADERS) <= set(self.header),
            "long_record": any(
                len(record) > len(self.header) for record in self.records
            ),
            "bad_number": invalid_values,
        }
        status = next((name for name, failed in error_checks.items() if failed), "ok")
        n_ignored_columns = len(self.header[3:]) - len(month_indices)
        return (
            self.encoding,
            len(self.records),
            len(month_indices),
            n_ignored_columns,
            status,
            invalid_values[0] if status == "bad_number" else None,
        )

    def cells(self) -> list[tuple]:
        """Return ``(record_no, column_no, product, customer, label, month, qty)`` rows, or none if the file is rejected."""
        if self.audit()[4] != "ok":
            return []
        cells = []
        for record_no, record in enumerate(self.records):
            names = [record[self.header.index(header)] for header in NAME_HEADERS]
            names = [None if name in NULL_MARKERS else name for name in names]
            cells += [
                (
                    record_no,
                    idx,
                    *names,
                    self.header[idx],
                    self.months[idx],
                    _parse_number(record[idx]),
                )
                for idx in self.months
            ]
        return cells

    def account(self) -> tuple:
        """Return the reconciliation row ``(status, panel_rows, loaded_qty, nameless_qty, overflow_qty, unlabelled_qty)``."""
        if (status := self.audit()[4]) != "ok":
            return status, *[None] * 5
        name_indices = [self.header.index(header) for header in NAME_HEADERS]
        panel_keys = set()
        totals = dict.fromkeys(["loaded", "nameless", "overflow", "unlabelled"], 0.0)
        for idx, label in enumerate(self.header):
            month = _parse_month(label) if self.header.index(label) == idx else None
            for record in self.records if idx >= 3 and idx not in name_indices else []:
                names = [record[name_idx] for name_idx in name_indices]
                category = "nameless" if NULL_MARKERS & set(names) else "loaded"
                category = (
                    "unlabelled" if not month else "overflow" if idx > 83 else category
                )
                totals[category] += _parse_number(record[idx]) or 0.0
                panel_keys |= {(*names, month)} if category == "loaded" else set()
        return status, len(panel_keys), *totals.values()


def panel(contents: Iterable[bytes]) -> dict[tuple[str, str, date], float]:
    totals = defaultdict(float)
    for content in contents:
        for _, _, product, customer, _, month, qty in ReferenceHistoryFile(
            content
        ).cells():
            if None not in (product, customer, month):
                totals[product, customer, month] += qty or 0.0
    return dict(totals)
