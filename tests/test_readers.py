"""Decoding single uploaded files: CSV header rules and tokens, JSON layouts, xlsx sheets."""

import io
import zipfile

import pytest

from tableaudit.sources.readers import Unreadable, extension, header_names, read_csv, read_json, read_upload, read_xlsx


def test_extension_is_case_insensitive_text_after_last_dot():
    assert extension("a.b.CSV") == "csv"
    assert extension("noext") is None
    assert extension("x.Json") == "json"


def test_header_names_blank_and_repeated():
    assert header_names(["a", "a", "", "A"]) == ["a", "a.1", "Unnamed: 2", "A"]
    assert header_names(["a", "a.1", "a"]) == ["a", "a.1", "a.1.1"]


def test_csv_quoting_tokens_blank_lines_and_padding():
    text = '﻿id,note,v\r\n1,"a, ""b""\nc",NA\r\n\r\n2,,n/a\n3,"NA"\n'.encode()
    layout, names, rows = read_csv(text)
    assert names == ["id", "note", "v"]
    assert rows == [["1", 'a, "b"\nc', None], ["2", None, None], ["3", None, None]]


def test_csv_header_only_and_empty():
    assert read_csv(b"a,b\n")[2] == []
    with pytest.raises(Unreadable):
        read_csv(b"")
    with pytest.raises(Unreadable):
        read_csv(b"a,b\n1,2,3\n")


def test_csv_keeps_spaces():
    assert read_csv(b"a\n  x \n")[2] == [["  x "]]


@pytest.mark.parametrize("doc", [
    b'[{"b": 1, "a": "x"}, {"b": 2, "a": null}]',
    b'{"columns": ["b", "a"], "index": [0, 1], "data": [[1, "x"], [2, null]]}',
    b'{"b": {"0": 1, "1": 2}, "a": {"0": "x", "1": null}}',
    b'{"b": [1, 2], "a": ["x", null]}',
    b'{"b": 1, "a": "x"}\n{"b": 2, "a": null}\n',
])
def test_json_layouts_give_the_same_rows(doc):
    _, names, rows = read_json(doc)
    assert names == ["b", "a"]
    assert rows == [["1", "x"], ["2", None]]


def test_json_square_split_document_is_split():
    layout, names, rows = read_json(b'{"columns": ["a", "b"], "index": [0, 1], "data": [[1, 2], [3, 4]]}')
    assert layout == "split" and rows == [["1", "2"], ["3", "4"]]


def test_json_numbers_as_written_and_booleans():
    _, names, rows = read_json(b'[{"x": 1.50, "y": true, "z": 10}]')
    assert rows == [["1.50", "true", "10"]]


def _xlsx(sheets):
    """Build a minimal workbook; each sheet is a list of rows of (value, kind) cells."""
    buf = io.BytesIO()
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    shared = []
    with zipfile.ZipFile(buf, "w") as z:
        sheet_entries, rels = [], []
        for i, rows in enumerate(sheets, start=1):
            xml_rows = []
            for r, row in enumerate(rows, start=1):
                cells = []
                for c, cell in enumerate(row):
                    if cell is None:
                        continue
                    ref = chr(65 + c) + str(r)
                    value, kind = cell
                    if kind == "s":
                        shared.append(value)
                        cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
                    elif kind == "inline":
                        cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>')
                    elif kind == "b":
                        cells.append(f'<c r="{ref}" t="b"><v>{value}</v></c>')
                    else:
                        cells.append(f'<c r="{ref}"><v>{value}</v></c>')
                xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
            z.writestr(f"xl/worksheets/sheet{i}.xml", f'<worksheet {ns}><sheetData>{"".join(xml_rows)}</sheetData></worksheet>')
            sheet_entries.append(f'<sheet name="S{i}" sheetId="{i}" r:id="rId{i}"/>')
            rels.append(f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml" '
                        f'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"/>')
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rns}><sheets>{"".join(sheet_entries)}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{"".join(rels)}</Relationships>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}>{sst}</sst>')
    return buf.getvalue()


def test_xlsx_first_sheet_with_shared_inline_and_sparse_cells():
    book = _xlsx([
        [[("gender", "s"), ("age", "inline"), ("ok", "s")],
         [("F", "s"), ("25", "n"), ("1", "b")],
         [("M", "inline"), None, ("0", "b")]],
        [[("ignored", "s")], [("x", "s")]],
    ])
    layout, names, rows = read_xlsx(book)
    assert names == ["gender", "age", "ok"]
    assert rows == [["F", "25", "true"], ["M", None, "false"]]


def test_missing_tokens_of_a_workbook_are_gaps_below_its_header():
    book = _xlsx([[[("NA", "s"), ("n", "s")], [("NA", "s"), ("1", "n")], [("null", "inline"), ("n/a", "s")], [(" NA", "s"), ("2", "n")]]])
    assert read_xlsx(book) == ("xlsx", ["NA", "n"], [[None, "1"], [None, None], [" NA", "2"]])


def test_dispatch_rejects_and_fails():
    assert read_upload("a.txt", b"x")[1] == "rejected"
    assert read_upload("a.xls", b"x")[1] == "rejected"
    assert read_upload("a.csv", b"")[1] == "failed"
    assert read_upload("a.xlsx", b"not a zip")[1] == "failed"
    assert read_upload("a.JSON", b'[{"a": 1}]')[1] == "converted"
