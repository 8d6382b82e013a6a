"""Reading many Excel workbooks, one named sheet each, as all-text rows.

``binaryFile`` lists and reads the workbooks; each one is decoded
on an executor, so many workbooks decode in parallel.  A workbook is a zip
archive and cannot be split, so the unit of parallelism is the file; the
format itself caps a sheet at 1,048,576 rows, which bounds one task's work.
Cells are returned as the text stored in the sheet: numbers (dates included,
as day serials) in their stored form, strings from the shared-string table or
inline.  Typing is left to the cleaners, exactly as for the other sources.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from itertools import islice
from xml.etree import ElementTree
from xml.parsers import expat

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.functions.headers import column_name

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}

ROW_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("source_row", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


class SheetNotFoundError(KeyError):
    """A workbook has no sheet of the requested name."""


def column_index(letters: str) -> int:
    """0-based column of a cell reference's letters: A -> 0, Z -> 25, AA -> 26."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


# Bytes of a sheet parsed at a time; their rows are handed on before more are read.
CHUNK_BYTES = 1 << 16


def _xml_parser() -> expat.XMLParserType:
    """A parser that names each element by its namespace and tag, and gives the text between two tags in one piece."""
    parser = expat.ParserCreate(namespace_separator=" ")
    parser.buffer_text = True
    return parser


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    item, part = f"{NS['m']} si", f"{NS['m']} t"
    out: list[str] = []
    text: list[str] = []
    parts: list[str] = []

    def start(tag: str, _) -> None:
        if tag == part:
            text.clear()

    def end(tag: str) -> None:
        if tag == part:
            parts.extend(text)
        elif tag == item:
            out.append("".join(parts))
            parts.clear()

    parser = _xml_parser()
    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, text.append
    with zf.open("xl/sharedStrings.xml") as file:
        parser.ParseFile(file)
    return out


def _sheet_path(zf: zipfile.ZipFile, sheet: str) -> str:
    book = ElementTree.parse(zf.open("xl/workbook.xml")).getroot()
    rid = None
    for s in book.iter(f"{{{NS['m']}}}sheet"):
        if s.get("name") == sheet:
            rid = s.get(f"{{{NS['r']}}}id")
    if rid is None:
        raise SheetNotFoundError(sheet)
    rels = ElementTree.parse(zf.open("xl/_rels/workbook.xml.rels")).getroot()
    for rel in rels.iter(f"{{{NS['rel']}}}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise SheetNotFoundError(sheet)


class _SheetRows:
    """Collects the rows of a sheet as its XML is read.

    A sheet is little else than cells, so this works on the parser's events; building an element for each cell takes several times as long.
    """

    def __init__(self, strings: list[str]):
        self.strings = strings
        self.rows: list[tuple[int, list[str | None]]] = []
        self.number = 0
        self.columns: dict[str, int] = {}
        self.parser = _xml_parser()
        self._handle()

    def _column(self, ref: str, following: int) -> int:
        """The 0-based column of a cell reference; a cell without one follows the last."""
        found = _CELL_REF.match(ref)
        if not found:
            return following
        return self.columns.setdefault(ref.rstrip("0123456789"), column_index(found.group(1)))

    def _handle(self) -> None:
        row, cell, value, part = (f"{NS['m']} {tag}" for tag in ("row", "c", "v", "t"))
        strings, columns = self.strings, self.columns
        text: list[str] = []  # since the last value or part of a text began
        cells: list[str | None] = []
        position, kind, found, parts, own_number = -1, None, None, [], None

        def start(tag: str, attributes: dict[str, str]) -> None:
            nonlocal position, kind, found, parts, own_number
            if tag == value or tag == part:
                text.clear()
            elif tag == cell:
                ref = attributes.get("r", "")
                letters = ref.rstrip("0123456789")
                position = columns[letters] if letters in columns and letters != ref else self._column(ref, len(cells))
                kind, found, parts = attributes.get("t"), None, []
            elif tag == row:
                own_number = attributes.get("r")

        def end(tag: str) -> None:
            nonlocal cells, found
            if tag == value:
                if found is None:
                    found = "".join(text)
            elif tag == cell:
                if kind == "inlineStr":
                    content = "".join(parts)
                elif not found:
                    content = None
                else:
                    content = strings[int(found)] if kind == "s" else found
                if position == len(cells):
                    cells.append(content)
                else:
                    cells.extend([None] * (position + 1 - len(cells)))
                    cells[position] = content
            elif tag == part:
                parts.extend(text)
            elif tag == row:
                self.number = int(own_number or self.number + 1)
                self.rows.append((self.number, cells))
                cells = []

        self.parser.StartElementHandler, self.parser.EndElementHandler, self.parser.CharacterDataHandler = start, end, text.append

    def read(self, chunk: bytes) -> list[tuple[int, list[str | None]]]:
        """The rows that end in the next part of the file; an empty part ends it."""
        self.parser.Parse(chunk, not chunk)
        rows, self.rows[:] = self.rows[:], []
        return rows


def decode_sheet(content: bytes, sheet: str):
    """Yield (row number, list of cell texts) for every row of one sheet of one workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        rows = _SheetRows(_shared_strings(zf))
        with zf.open(_sheet_path(zf, sheet)) as file:
            while chunk := file.read(CHUNK_BYTES):
                yield from rows.read(chunk)
            yield from rows.read(b"")


# Rows handed back to Spark at a time, so that a large sheet streams out in chunks and a worker holds few rows as Python objects.
CHUNK_ROWS = 2_000


def _chunked(rows, columns):
    while out := list(islice(rows, CHUNK_ROWS)):
        yield pd.DataFrame(out, columns=columns)


def _row_decoder(sheet: str):
    columns = [f.name for f in ROW_SCHEMA.fields]

    def rows_of(pdf):
        for path, content in zip(pdf["path"], pdf["content"]):
            for row, cells in decode_sheet(bytes(content), sheet):
                yield path, sheet, row, cells

    def decode(batches):
        for pdf in batches:
            yield from _chunked(rows_of(pdf), columns)
    return decode


def _table_decoder(sheet: str, headers: list[str]):
    columns = ["source_file", "sheet", "source_row", *headers]

    def rows_of(pdf):
        for path, content in zip(pdf["path"], pdf["content"]):
            rows = decode_sheet(bytes(content), sheet)
            first = next(rows, None)
            if first is None:
                continue
            where = {h: i for i, h in enumerate(first[1]) if h is not None}
            pick = [where.get(h) for h in headers]
            for row, cells in rows:
                yield (path, sheet, row, *[cells[i] if i is not None and i < len(cells) else None for i in pick])

    def decode(batches):
        for pdf in batches:
            yield from _chunked(rows_of(pdf), columns)
    return decode


def _files(spark: SparkSession, path: str, glob: str) -> DataFrame:
    # Workbooks are not splittable: each file is read whole by one task, and
    # Spark packs small files into tasks up to spark.sql.files.maxPartitionBytes.
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")


def read_workbook_rows(spark: SparkSession, path: str, sheet: str, glob: str = "*.xlsx") -> DataFrame:
    """Every row of the named sheet of every workbook under ``path``: file, sheet, row number, cell texts."""
    return _files(spark, path, glob).mapInPandas(_row_decoder(sheet), ROW_SCHEMA)


def workbook_scan(spark: SparkSession, path: str, sheet: str, headers: list[str], glob: str = "*.xlsx") -> DataFrame:
    """Decode the named sheet of every workbook under ``path`` into text columns named by its header row.

    The first row of each sheet is its header; a requested header absent from a
    workbook gives nulls.  Rows keep their file and sheet row number.
    """
    schema = T.StructType(ROW_SCHEMA.fields[:3] + [T.StructField(h, T.StringType()) for h in headers])
    return _files(spark, path, glob).mapInPandas(_table_decoder(sheet, list(headers)), schema)


BOOK_ROW_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("book_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("sheet", T.StringType()), T.StructField("row_number", T.LongType()),
    T.StructField("cells", T.MapType(T.StringType(), T.StringType())),
])


BOOK_ROW_ARROW = pa.schema([
    ("dataset", pa.string()), ("book_id", pa.int64()), ("file_name", pa.string()), ("sheet", pa.string()), ("row_number", pa.int64()),
    ("cells", pa.map_(pa.string(), pa.string())),
])


def _sheet_names(content: bytes) -> list[str]:
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        return [s.get("name") for s in ElementTree.parse(zf.open("xl/workbook.xml")).iter(f"{{{NS['m']}}}sheet")]


def _book_decoder(sheets: dict[str, tuple[str, frozenset[str]]]):
    def rows_of(books):
        # One workbook at a time leaves the Arrow batch, which may hold thousands.
        for book, name, content in zip(*(books.column(c) for c in ("book_id", "file_name", "content"))):
            book, name, content = book.as_py(), name.as_py(), content.as_py()
            for sheet in _sheet_names(content):
                if sheet not in sheets:
                    continue
                dataset, required = sheets[sheet]
                rows = ((n, cells) for n, cells in decode_sheet(content, sheet) if any(c is not None for c in cells))
                header = [(i, column_name(h)) for i, h in enumerate(next(rows, (0, []))[1]) if h is not None]
                names = [h for _, h in header]
                if len(set(names)) < len(names) or not required <= set(names):
                    raise ValueError(f"sheet {sheet!r} of {name!r}: repeated headers, or without {sorted(required - set(names))}")
                for n, cells in rows:
                    yield dataset, book, name, sheet, n, [(h, cells[i]) for i, h in header if i < len(cells)]

    def decode(batches):
        for books in batches:
            rows = rows_of(books)
            while chunk := list(islice(rows, CHUNK_ROWS)):
                yield pa.RecordBatch.from_arrays([pa.array(values, f.type) for values, f in zip(zip(*chunk), BOOK_ROW_ARROW)], schema=BOOK_ROW_ARROW)
    return decode


def read_books(books: DataFrame, sheets: dict[str, tuple[str, frozenset[str]]]) -> DataFrame:
    """Rows of workbooks held as ``book_id``, ``file_name`` and binary ``content``.

    ``sheets`` gives each sheet's dataset and the column names it must have; other sheets are skipped, and a sheet
    that lacks one raises.  Each row's cells are keyed by normalized column name, so the
    order and spelling of headers don't matter.  Rows without any value are left out.

    Workbooks are small for what it takes to decode them, and one file of the table may hold thousands.  So they are first dealt evenly to as
    many tasks as the session has shuffle partitions.
    """
    tasks = int(books.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return books.select("book_id", "file_name", "content").repartition(tasks, "book_id").mapInArrow(_book_decoder(sheets), BOOK_ROW_SCHEMA)


# The decoders run on executors; ship this module with the task by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(sys.modules[column_name.__module__])
