"""Decoding ``.xlsx`` workbooks on executors.

Spark has no spreadsheet source, so workbooks are read as binary files and
each is decoded inside a Python worker with ``zipfile`` and ``xml.etree``:
shared and inline strings, numbers and booleans, sparse cells, and sheet
lookup by name.  A workbook is one indivisible file, so parallelism comes
from the number of files.
"""

from __future__ import annotations

import io
import re
import zipfile
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelscore.storage import ship_package

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}Relationship"
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def unescape(text: str) -> str:
    """Undo the ``_xHHHH_`` escapes used for characters XML cannot hold."""
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    """Concatenated text of an ``<si>`` or ``<is>`` element (rich runs too)."""
    return "".join(t.text or "" for t in el.iter(f"{{{NS['m']}}}t"))


def _sheet_path(zf: zipfile.ZipFile, sheet: str | None) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheets = wb.findall("m:sheets/m:sheet", NS)
    chosen = sheets[0] if sheet is None else next((s for s in sheets if s.get("name") == sheet), None)
    if chosen is None:
        raise ValueError(f"no sheet named {sheet!r}")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(PKG_REL) if r.get("Id") == chosen.get(REL_NS))
    target = target.lstrip("/")
    return target if target.startswith("xl/") else f"xl/{target}"


def read_rows(content: bytes, sheet: str | None = None):
    """Yield ``(row_number, {column_index: text})`` for every row of the
    chosen sheet; ``row_number`` is the sheet's own 1-based row number."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in zf.namelist():
        shared = [_text(si) for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).findall("m:si", NS)]
    root = ET.fromstring(zf.read(_sheet_path(zf, sheet)))
    for row in root.iter(f"{{{NS['m']}}}row"):
        cells = {}
        for c in row.findall("m:c", NS):
            m = _CELL_REF.match(c.get("r", ""))
            col = _column_index(m.group(1)) if m else len(cells)
            kind = c.get("t", "n")
            if kind == "inlineStr":
                isel = c.find("m:is", NS)
                value = _text(isel) if isel is not None else None
            else:
                v = c.find("m:v", NS)
                raw = v.text if v is not None else None
                if raw is None:
                    value = None
                elif kind == "s":
                    value = shared[int(raw)]
                elif kind == "b":
                    value = "TRUE" if raw == "1" else "FALSE"
                else:
                    value = raw
            if value is not None:
                cells[col] = unescape(value)
        yield int(row.get("r")), cells


def _header_and_data(content: bytes, sheet: str | None):
    rows = list(read_rows(content, sheet))
    if not rows:
        return {}, []
    head_no, head = rows[0]
    header = {i: name for i, name in head.items()}
    return header, [(r - head_no, cells) for r, cells in rows[1:]]


def header_columns(files: DataFrame, sheet: str | None) -> list[str]:
    """Distinct header names across workbooks, in first-seen order."""
    ship_package(files.sparkSession)

    def heads(batches):
        for pdf in batches:
            names = []
            for content in pdf["content"]:
                header, _ = _header_and_data(bytes(content), sheet)
                names.extend(header[i] for i in sorted(header))
            yield pd.DataFrame({"name": names, "pos": range(len(names))})

    rows = files.select("content").mapInPandas(heads, "name string, pos long").groupBy("name").agg(F.min("pos").alias("pos")).orderBy("pos").collect()
    return [r["name"] for r in rows]


def decode(files: DataFrame, sheet: str | None, columns: list[str], required: list[str] = []) -> DataFrame:
    """One row per data row of every workbook: ``path, row_number, file_time`` and
    the requested ``columns`` as text (null where a workbook lacks them).  Raises
    for a workbook without one of the ``required`` columns."""
    ship_package(files.sparkSession)
    wanted = list(columns)

    def rows(batches):
        for pdf in batches:
            out = []
            for path, content, file_time in zip(pdf["path"], pdf["content"], pdf["modificationTime"]):
                header, data = _header_and_data(bytes(content), sheet)
                index = {name: i for i, name in header.items()}
                for name in required:
                    if name not in index:
                        raise ValueError(f"Missing required column: {name} in {path}")
                for row_number, cells in data:
                    rec = {"path": path, "row_number": row_number, "file_time": file_time}
                    for name in wanted:
                        i = index.get(name)
                        rec[name] = cells.get(i) if i is not None else None
                    out.append(rec)
            yield pd.DataFrame(out, columns=["path", "row_number", "file_time", *wanted])

    schema = "path string, row_number long, file_time timestamp, " + ", ".join(f"`{c}` string" for c in wanted)
    return files.mapInPandas(rows, schema)
