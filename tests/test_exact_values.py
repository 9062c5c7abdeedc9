"""Large ids, long cells and damaged files: nothing of a table may get lost or merged."""

import io
import json
import zipfile

from pyspark.sql import functions as F

from tableaudit.operators.cell_cleaning import clean_cells
from tableaudit.operators.cells import table_cells
from tableaudit.plans.loan_audit import approx_duplicate_rows
from tableaudit.sources import readers, uploads

FIRST_INEXACT = 2 ** 53


def _typed(spark, files):
    rows = [(i, name, bytearray(content)) for i, (name, content) in enumerate(files)]
    parsed = uploads.parse_uploads(spark.createDataFrame(rows, "upload_id bigint, file_name string, content binary"))
    cells = uploads.upload_cells(parsed)
    types = uploads.infer_types(cells, uploads.upload_columns(parsed))
    return parsed, uploads.typed_cells(cells, types)


def test_cleaning_keeps_rows_whose_ids_exceed_what_doubles_hold(spark):
    ids = [FIRST_INEXACT + i for i in range(10)]
    content = "id,x\n" + "".join(f"{i},1\n" for i in ids + ids[:2])
    _, cells = _typed(spark, [("a.csv", content.encode())])
    kept = clean_cells(cells).cells.filter("column_name = 'id'").select("value").collect()
    assert len(kept) == 10
    assert len({r[0] for r in kept}) == 10


def test_table_cells_tell_large_integers_apart_and_equal_numbers_together(spark):
    df = spark.range(10).select((F.col("id") + FIRST_INEXACT).alias("n"), (F.col("id") % 2 * 1.0).alias("d"))
    cells = table_cells(df, "t", {"n": "numerical", "d": "numerical"})
    counts = dict(cells.groupBy("column_name").agg(F.count_distinct("val")).collect())
    assert counts == {"n": 10, "d": 2}


def test_long_csv_cell_is_read(spark):
    parsed, cells = _typed(spark, [("a.csv", b"a,b\n" + b"x" * 200_000 + b",1\n")])
    assert parsed.first()["status"] == "converted"
    assert cells.filter("column_name = 'a'").select(F.length("value")).first()[0] == 200_000


def test_json_lines_end_at_line_feeds_only():
    text = json.dumps({"a": "one two"}, ensure_ascii=False) + "\n" + '{"a": "three"}'
    assert readers.read_json(text.encode()) == ("lines", ["a"], [["one two"], ["three"]])
    assert readers.read_json(b'{"a": 1, "b": "x"}') == ("lines", ["a", "b"], [["1", "x"]])


def test_repeated_split_columns_get_names_of_their_own():
    doc = {"columns": ["a", "a"], "index": [0], "data": [[1, 2]]}
    assert readers.read_json(json.dumps(doc).encode())[1] == ["a", "a.1"]


def _workbook(sheet, strings=""):
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="{rel}"><sheets><sheet name="s" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{sheet}</sheetData></worksheet>")
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{strings}</sst>")
    return out.getvalue()


def test_workbook_cells_without_references_and_with_phonetic_guides():
    strings = "<si><t>name</t><rPh><t>guide</t></rPh></si><si><r><t>two </t></r><r><t>runs</t></r></si>"
    sheet = '<row><c t="s"><v>0</v></c><c t="s"><v>1</v></c></row><row><c><v>1</v></c><c><v>2</v></c></row>'
    assert readers.read_xlsx(_workbook(sheet, strings)) == ("xlsx", ["name", "two runs"], [["1", "2"]])


def test_one_damaged_workbook_fails_alone(spark):
    bad = _workbook('<row><c t="s"><v>7</v></c></row>')  # names a shared string that isn't there
    parsed, _ = _typed(spark, [("bad.xlsx", bad), ("good.csv", b"a\n1\n")])
    assert {r["file_name"]: r["status"] for r in parsed.collect()} == {"bad.xlsx": "failed", "good.csv": "converted"}


def test_lone_missing_cell_is_written_as_a_line(spark):
    line = lambda *v: spark.range(1).select(uploads.csv_line(F.array(*[F.lit(x).cast("string") for x in v]))).first()[0]
    assert [line(None), line("a"), line(None, None)] == ['""', "a", ","]


def test_rows_that_differ_only_in_which_column_is_null_are_not_repeats(spark, scratch):
    df = spark.createDataFrame([(None, 5), (5, None)], "a long, b long")
    df.write.parquet(f"{scratch}/loan_applications.parquet")
    assert approx_duplicate_rows(spark, scratch).first()["approx_duplicate_count"] == 0
