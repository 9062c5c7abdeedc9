"""Decode one uploaded file's bytes into a header and rows of cell texts.

These helpers run inside Spark tasks (one file per call); each returns
``(layout, names, rows)`` or raises :class:`Unreadable`. Cell values are the
file's text (None for a missing cell); typing happens later, in Spark.
"""

from __future__ import annotations

import csv
import io
import json
import re
import zipfile
from xml.etree import ElementTree

from ..config import MISSING_TOKENS

_MISSING = frozenset(MISSING_TOKENS)


class Unreadable(ValueError):
    """The file is empty, malformed, or has a row longer than its header."""


def extension(file_name: str | None) -> str | None:
    """Lower-cased text after the last dot, or None without a dot."""
    if not file_name or "." not in file_name:
        return None
    return file_name.rsplit(".", 1)[1].lower()


def _text(content: bytes) -> str:
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError as exc:
        raise Unreadable("not UTF-8 text") from exc
    return text[1:] if text.startswith("﻿") else text


def header_names(raw: list[str]) -> list[str]:
    """Blank names become 'Unnamed: i'; a repeated name gets '.1', '.2', ... in order,
    skipping suffixes that are already taken."""
    names = [n if n.strip() != "" else f"Unnamed: {i}" for i, n in enumerate(raw)]
    seen: dict[str, int] = {}
    out = []
    for name in names:
        k = seen.get(name, 0)
        new = name
        while k > 0:
            seen[new] = k + 1
            new = f"{new}.{k}"
            k = seen.get(new, 0)
        seen[new] = k + 1
        out.append(new)
    return out


def read_csv(content: bytes):
    """Headed CSV: comma separator, double quotes, blank lines skipped, missing tokens as None."""
    text = _text(content)
    csv.field_size_limit(max(len(text), csv.field_size_limit()))
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=",", quotechar='"', doublequote=True, strict=False)
    records = []
    try:
        for rec in reader:
            if len(rec) == 0:
                continue
            records.append(rec)
    except csv.Error as exc:
        raise Unreadable(str(exc)) from exc
    if not records:
        raise Unreadable("empty file")
    names = header_names(records[0])
    width = len(names)
    rows = []
    for rec in records[1:]:
        if len(rec) > width:
            raise Unreadable("a row has more fields than the header")
        cells = [None if v in _MISSING else v for v in rec]
        rows.append(cells + [None] * (width - len(cells)))
    return "csv", names, rows


def _scalar(v) -> str | None:
    if v is None:
        return None
    if v is True:
        return "true"
    if v is False:
        return "false"
    if isinstance(v, str):
        return v
    if isinstance(v, _Number):
        return v.text
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False, default=lambda o: o.text)


class _Number:
    """A JSON number kept as written."""
    __slots__ = ("text",)

    def __init__(self, text: str):
        self.text = text


def _loads(text: str):
    return json.loads(text, parse_int=_Number, parse_float=_Number, parse_constant=_Number,
                      object_pairs_hook=lambda pairs: dict(pairs))


def _records(objs: list) -> tuple[list[str], list[list]]:
    names: list[str] = []
    index: dict[str, int] = {}
    for o in objs:
        for k in o:
            if k not in index:
                index[k] = len(names)
                names.append(k)
    rows = [[_scalar(o.get(n)) for n in names] for o in objs]
    return names, rows


def read_json(content: bytes):
    """JSON as an array of records, JSON Lines, a split document or a column-keyed object."""
    text = _text(content)
    if not text.strip():
        raise Unreadable("empty file")
    try:
        doc = _loads(text)
    except json.JSONDecodeError:
        lines = [ln for ln in text.split("\n") if ln.strip()]
        try:
            objs = [_loads(ln) for ln in lines]
        except json.JSONDecodeError as exc:
            raise Unreadable("not JSON") from exc
        if not objs or not all(isinstance(o, dict) for o in objs):
            raise Unreadable("JSON lines that are not objects")
        names, rows = _records(objs)
        return "lines", names, rows
    if isinstance(doc, list):
        if not all(isinstance(o, dict) for o in doc):
            raise Unreadable("array items are not objects")
        names, rows = _records(doc)
        return "records", names, rows
    if not isinstance(doc, dict):
        raise Unreadable("unsupported JSON layout")
    if "columns" in doc and "data" in doc and isinstance(doc["columns"], list) and isinstance(doc["data"], list):
        names = header_names([_scalar(c) or "" for c in doc["columns"]])
        rows = []
        for rec in doc["data"]:
            if not isinstance(rec, list) or len(rec) > len(names):
                raise Unreadable("split rows do not match the columns")
            vals = [_scalar(v) for v in rec]
            rows.append(vals + [None] * (len(names) - len(vals)))
        return "split", names, rows
    names = list(doc.keys())
    if not names:
        return "columns", [], []
    values = list(doc.values())
    if not any(isinstance(v, (list, dict)) for v in values):
        return ("lines", *_records([doc]))
    if all(isinstance(v, list) for v in values):
        length = len(values[0])
        if any(len(v) != length for v in values):
            raise Unreadable("columns of different lengths")
        rows = [[_scalar(v[i]) for v in values] for i in range(length)]
        return "columns", names, rows
    if all(isinstance(v, dict) for v in values):
        keys = list(values[0].keys())
        rows = [[_scalar(v.get(k)) for v in values] for k in keys]
        return "columns", names, rows
    raise Unreadable("unsupported JSON layout")


_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(ref: str | None, following: int) -> int:
    """Position named by a cell's reference; a cell without one follows the cell before it."""
    m = _CELL_REF.match(ref or "")
    if m is None:
        return following
    n = 0
    for ch in m.group(1):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _string_item(si) -> str:
    """Text of a string item; its phonetic guide (rPh) is no part of it."""
    return "".join(t.text or "" for t in [*si.findall("m:t", _NS), *si.findall("m:r/m:t", _NS)])


def read_xlsx(content: bytes):
    """First sheet of an .xlsx workbook; its first row names the columns, missing tokens below it are None."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        wb = ElementTree.fromstring(zf.read("xl/workbook.xml"))
        sheet = wb.find("m:sheets/m:sheet", _NS)
        if sheet is None:
            raise Unreadable("workbook without sheets")
        rid = sheet.get(_REL)
        rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        target = None
        for rel in rels:
            if rel.get("Id") == rid:
                target = rel.get("Target")
        if target is None:
            raise Unreadable("sheet part not found")
        path = target.lstrip("/") if target.startswith("/") else "xl/" + target
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_string_item(si) for si in sst.findall("m:si", _NS)]
        ws = ElementTree.fromstring(zf.read(path))
    except (zipfile.BadZipFile, KeyError, ElementTree.ParseError) as exc:
        raise Unreadable("not an xlsx workbook") from exc
    grid: list[dict[int, str | None]] = []
    for row in ws.iterfind("m:sheetData/m:row", _NS):
        cells: dict[int, str | None] = {}
        at = -1
        for c in row.findall("m:c", _NS):
            kind = c.get("t", "n")
            v = c.find("m:v", _NS)
            if kind == "s":
                value = shared[int(v.text)] if v is not None and v.text is not None else None
            elif kind == "inlineStr":
                is_ = c.find("m:is", _NS)
                value = _string_item(is_) if is_ is not None else None
            elif kind == "b":
                value = None if v is None else ("true" if v.text == "1" else "false")
            else:
                value = None if v is None else v.text
            if value == "":
                value = None
            cells[at := _column_index(c.get("r"), at + 1)] = value
        grid.append(cells)
    while grid and all(v is None for v in grid[-1].values()):
        grid.pop()
    if not grid:
        raise Unreadable("empty sheet")
    width = max((max(r) + 1 for r in grid if r), default=0)
    head = grid[0]
    names = header_names([head.get(i) or "" for i in range(width)])
    rows = [[None if (v := r.get(i)) in _MISSING else v for i in range(width)] for r in grid[1:]]
    return "xlsx", names, rows


def read_upload(file_name: str, content: bytes):
    """Dispatch on the extension: (extension, status, layout, names, rows, error)."""
    ext = extension(file_name)
    readers = {"csv": read_csv, "json": read_json, "xlsx": read_xlsx}
    if ext not in readers:
        return ext, "rejected", None, None, None, "unsupported extension"
    if not content:
        return ext, "failed", None, None, None, "empty file"
    try:
        layout, names, rows = readers[ext](content)
    except Unreadable as exc:
        return ext, "failed", None, None, None, str(exc)
    except Exception as exc:  # a damaged file fails alone, whatever part of its decoding breaks
        return ext, "failed", None, None, None, f"damaged file: {type(exc).__name__}"
    return ext, "converted", layout, names, rows, None
