import os
import zipfile
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import functions as F

from ledgerlens.sources.workbook import _book_decoder, column_index, decode_sheet, read_books, read_workbook_rows, workbook_scan


def cell_ref(col: int, row: int) -> str:
    letters = ""
    col += 1
    while col:
        col, rem = divmod(col - 1, 26)
        letters = chr(65 + rem) + letters
    return f"{letters}{row}"


def write_xlsx(path, sheet, rows, shared=False):
    """A minimal workbook: one named sheet plus a decoy, strings shared or inline, numbers as numbers."""
    strings, cells_xml = [], []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(row):
            if v is None:
                continue
            ref = cell_ref(c, r)
            if isinstance(v, (int, float)):
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            elif shared:
                strings.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
        cells_xml.append(f'<row r="{r}">{"".join(cells)}</row>')
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                   f'<sheet name="Other" sheetId="1" r:id="rId1"/><sheet name="{sheet}" sheetId="2" r:id="rId2"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData/></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{main}"><sheetData>{"".join(cells_xml)}</sheetData></worksheet>')
        if shared:
            sis = "".join(f"<si><t>{escape(s)}</t></si>" for s in strings)
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{sis}</sst>')


def test_column_index():
    assert [column_index(x) for x in ("A", "Z", "AA", "AZ", "BA")] == [0, 25, 26, 51, 52]


def test_workbook_scan_reads_every_file_with_positions(spark, scratch):
    # Made-up sales rows for the test; the second file has its columns in another order and a gap.
    write_xlsx(os.path.join(scratch, "a.xlsx"), "Sales",
               [["Company", "InvDate", "Quantity"], ["PT A", 45366, " 1,234.5 "], ["PT B", "2024-03-15", None]])
    write_xlsx(os.path.join(scratch, "b.xlsx"), "Sales",
               [["Quantity", None, "Company", "Extra"], [7, None, "PT C", "x"]], shared=True)
    df = workbook_scan(spark, scratch, "Sales", ["Company", "InvDate", "Quantity"])
    got = sorted((os.path.basename(r.source_file), r.source_row, r.Company, r.InvDate, r.Quantity) for r in df.collect())
    assert got == [("a.xlsx", 2, "PT A", "45366", " 1,234.5 "), ("a.xlsx", 3, "PT B", "2024-03-15", None),
                   ("b.xlsx", 2, "PT C", None, "7")]
    rows = read_workbook_rows(spark, scratch, "Sales").where("source_row = 1").count()
    assert rows == 2


def test_a_long_sheet_comes_in_small_batches(scratch):
    # Made-up rows for the test.
    write_xlsx(path := os.path.join(scratch, "long.xlsx"), "Sales", [["Company", "Quantity"], *([f"PT {n}", n] for n in range(5000))])
    with open(path, "rb") as f:
        book = pa.RecordBatch.from_pydict({"book_id": [1], "file_name": ["long.xlsx"], "content": [f.read()]})
    batches = list(_book_decoder({"Sales": ("sales", frozenset({"company"}))})([book]))
    assert max(b.num_rows for b in batches) <= 2000
    rows = [r for b in batches for r in b.to_pylist()]
    assert [(r["row_number"], dict(r["cells"])) for r in rows] == [(n + 2, {"company": f"PT {n}", "quantity": str(n)}) for n in range(5000)]


def test_workbooks_of_one_file_are_dealt_to_many_tasks(spark, scratch):
    # Made-up workbooks for the test.
    write_xlsx(path := os.path.join(scratch, "one.xlsx"), "Sales", [["Company"], ["PT A"]])
    with open(path, "rb") as f:
        content = f.read()
    spark.createDataFrame([(n, f"{n}.xlsx", content) for n in range(60)], "book_id long, file_name string, content binary").coalesce(1).write.parquet(table := os.path.join(scratch, "books"))
    rows = read_books(spark.read.parquet(table), {"Sales": ("sales", frozenset({"company"}))})
    per_task = rows.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in per_task) == 60 and len(per_task) > 1


def test_cells_in_every_form(scratch):
    # A made-up sheet: text in runs, a formula, an error, empty cells, gaps, cells and rows without references, and indentation.
    write_xlsx(path := os.path.join(scratch, "forms.xlsx"), "Sales", [["shared"]], shared=True)
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    sheet = f"""<x:worksheet xmlns:x="{main}"><x:sheetData>
      <x:row r="2"><x:c r="B2" t="inlineStr"><x:is><x:r><x:t>a &amp; </x:t></x:r> <x:r><x:t>b</x:t></x:r></x:is></x:c><x:c r="AA2" t="s"><x:v>0</x:v></x:c></x:row>
      <x:row><x:c><x:f>1+1</x:f><x:v>2</x:v></x:c><x:c/><x:c t="e"><x:v>#N/A</x:v></x:c><x:c><x:v/></x:c><x:c t="inlineStr"/></x:row>
      <x:row r="9"/></x:sheetData></x:worksheet>"""
    with zipfile.ZipFile(path) as old, zipfile.ZipFile(new := os.path.join(scratch, "new.xlsx"), "w") as z:
        for name in old.namelist():
            z.writestr(name, sheet if name.endswith("sheet2.xml") else old.read(name))
    with open(new, "rb") as f:
        rows = list(decode_sheet(f.read(), "Sales"))
    assert rows == [(2, [None, "a & b", *[None] * 24, "shared"]), (3, ["2", None, "#N/A", None, ""]), (9, [])]
