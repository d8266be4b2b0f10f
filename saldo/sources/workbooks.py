"""The payments sheet from a folder of spreadsheet workbooks (``.xlsx``).

Files are listed and read with Spark's ``binaryFile`` source, and each workbook is
decoded inside a task with ``mapInArrow``: a workbook cannot be split, so the
parallelism comes from the number of files.  Its sheet is parsed piece by piece and passed on
in batches of bounded size; only the packed file and its table of shared texts are held.  Only the sheet named ``pagos`` is
read; its first row is the header.  Files that are not workbooks, or have no such
sheet, yield no rows and are reported in the per-file counts.

The decoder reads the Office Open XML parts directly (workbook, relationships,
shared strings, worksheet) with the standard library, so executors need no
spreadsheet package.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, time, timedelta
from decimal import Decimal, InvalidOperation
from functools import cache
from itertools import islice
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from saldo.operators.payments import conform_payment_sheet, normalise_header
from saldo.sources.shipping import ship_package
from saldo.sources.schemas import SHEET_COLUMNS, SHEET_REQUIRED

SHEET_NAME = "pagos"
#: Decoded rows that a task passes on together.
BATCH_ROWS = 10_000
#: Bytes of unpacked XML that are parsed at a time.
PIECE_BYTES = 1 << 14

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_R_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL, _INLINE, _VALUE, _TEXT = (f"{{{_NS['m']}}}{tag}" for tag in ("c", "is", "v", "t"))

# Decoded rows: the file, the row number in the sheet and the cell texts by header.  The
# header's own row (number 1) holds the required columns that the sheet lacks, if any.
RAW_SCHEMA = StructType(
    [StructField("_archivo", StringType(), False), StructField("_fila", LongType(), False), StructField("_faltan", StringType(), True)]
    + [StructField(c, StringType(), True) for c in SHEET_COLUMNS]
)


@cache
def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    """Concatenated text of an inline or shared string item, white space kept."""
    if len(node) == 1 and node[0].tag == _TEXT:
        return node[0].text or ""
    return "".join(t.text or "" for t in node.iter(_TEXT))


def _sheet_part(zf: zipfile.ZipFile, sheet_name: str) -> str | None:
    workbook = ET.fromstring(zf.read("xl/workbook.xml"))
    rel_id = None
    for sheet in workbook.iter(f"{{{_NS['m']}}}sheet"):
        if sheet.get("name") == sheet_name:
            rel_id = sheet.get(_R_ID)
            break
    if rel_id is None:
        return None
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{{{_NS['rel']}}}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    return None


def _number_text(raw: str) -> str:
    """A numeric cell as plain decimal text (no exponent)."""
    try:
        value = Decimal(raw)
    except InvalidOperation:
        return raw
    text = format(value, "f")
    return text


# Number formats that every workbook has for dates and times.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_NOT_FORMAT = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]')


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Cell styles that show a number as a date."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    styles = ET.fromstring(zf.read("xl/styles.xml"))
    dates = set(_DATE_FORMATS)
    for own in styles.iter(f"{{{_NS['m']}}}numFmt"):
        if re.search("[ymdhs]", _NOT_FORMAT.sub("", own.get("formatCode", "")).lower()):
            dates.add(int(own.get("numFmtId")))
    cells = styles.find("m:cellXfs", _NS)
    return {i for i, xf in enumerate(cells if cells is not None else ()) if int(xf.get("numFmtId", 0)) in dates}


def _first_day(zf: zipfile.ZipFile) -> datetime:
    """The day that the workbook's date numbers count from."""
    settings = ET.fromstring(zf.read("xl/workbook.xml")).find("m:workbookPr", _NS)
    from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
    return datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)


def _date_text(raw: str, first_day: datetime) -> str:
    """A date cell as ``yyyy-MM-dd``, with its time if it has one."""
    try:
        instant = first_day + timedelta(seconds=round(float(raw) * 86400))
    except (ValueError, OverflowError):
        return raw
    return instant.strftime("%Y-%m-%d" if instant.time() == time() else "%Y-%m-%d %H:%M:%S")


def _elements(zf: zipfile.ZipFile, part: str, parent: str) -> Iterator[ET.Element]:
    """Each child of the element ``parent`` (a path from above the part's root), gone from
    memory after those that were parsed with it."""
    builder = ET.TreeBuilder()
    top = builder.start("part", {})
    parser = ET.XMLParser(target=builder)
    with zf.open(part) as stream:
        while piece := stream.read(PIECE_BYTES):
            parser.feed(piece)
            held = top.find(parent, _NS)
            if held is not None:
                yield from held[:-1]  # the last one may go on in the next piece
                del held[:-1]
    parser.close()
    held = top.find(parent, _NS)
    yield from held if held is not None else ()


class _Values:
    """What the cells of a workbook need to show their values as text."""

    def __init__(self, zf: zipfile.ZipFile):
        strings = "xl/sharedStrings.xml"
        self.shared = [_text_of(si) for si in _elements(zf, strings, "m:sst")] if strings in zf.namelist() else []
        self.date_styles, self.first_day = _date_styles(zf), _first_day(zf)

    def text(self, kind: str, style: str, raw: str) -> str:
        if kind == "s":
            return self.shared[int(raw)]
        if kind == "b":
            return "TRUE" if raw == "1" else "FALSE"
        if kind in ("str", "e"):
            return raw
        if kind == "d":
            return raw.replace("T", " ").removesuffix("Z").removesuffix(" 00:00:00")
        if int(style) in self.date_styles:
            return _date_text(raw, self.first_day)
        return _number_text(raw)


def _cell_text(cell: ET.Element, values: _Values) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        inline = cell.find(_INLINE)
        return _text_of(inline) if inline is not None else None
    v = cell.find(_VALUE)
    return None if v is None or v.text is None else values.text(kind, cell.get("s", "0"), v.text)


def decode_sheet(content: bytes, sheet_name: str = SHEET_NAME) -> Iterator[list[str | None]] | None:
    """Rows of one sheet as lists of cell texts (NULL for empty cells), or ``None``
    when the content is not a workbook or has no such sheet."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        part = _sheet_part(zf, sheet_name)
    except (zipfile.BadZipFile, KeyError, ET.ParseError):
        return None
    if part is None or part not in zf.namelist():
        return None
    return _sheet_rows(zf, part)


def _sheet_rows(zf: zipfile.ZipFile, part: str) -> Iterator[list[str | None]]:
    """Most sheets hold nothing but plain cells, which a pattern reads several times faster than
    an XML parser.  At anything else the parser takes over, after the rows already read."""
    values = _Values(zf)
    done = 0
    try:
        for row in _plain_rows(zf, part, values):
            yield row
            done += 1
    except _NotPlain:
        yield from islice(_parsed_rows(zf, part, values), done, None)


def _parsed_rows(zf: zipfile.ZipFile, part: str, values: _Values) -> Iterator[list[str | None]]:
    for row in _elements(zf, part, "m:worksheet/m:sheetData"):
        cells: dict[int, str | None] = {}
        next_col = 0
        for c in row.findall(_CELL):
            ref = c.get("r")
            col = _column_index(ref.rstrip("0123456789")) if ref else next_col
            next_col = col + 1
            cells[col] = _cell_text(c, values) or None
        yield [cells.get(i) for i in range(max(cells, default=-1) + 1)]


class _NotPlain(Exception):
    """A sheet has more than plain cells."""


_PLAIN_START = re.compile(
    rb'(?:<\?xml version="1\.0" encoding="(?:UTF|utf)-8"(?: standalone="yes")?\?>)?\s*<worksheet [^<>]*?\bxmlns="'
    + re.escape(_NS["m"]).encode()
    + rb'"[^<>]*>(?:(?!<!)[^\x00])*?<sheetData>'
)
# Column, style, type, and the value or the inline text.
_PLAIN_CELL = re.compile(
    r'<c r="([A-Z]+)[0-9]+"(?: s="([0-9]+)")?(?: t="([A-Za-z]+)")?'
    r'(?:/>|>(?:<v>([^<\r]*)</v>|<is><t(?: xml:space="preserve")?>([^<\r]*)</t></is>)</c>)'
)
_BETWEEN_ROWS = re.compile(r"\s*(?:</row>\s*)?(?:<row(?: [^<>]*)?(?<!/)>\s*)?")
_REFERENCE = re.compile("&([^;]*);?")
_CHARACTERS = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'"}


def _character(reference: re.Match) -> str:
    name = reference[1]
    try:
        if name.startswith("#"):
            return chr(int(name[2:], 16) if name[1:2] == "x" else int(name[1:]))
        return _CHARACTERS[name]
    except (KeyError, ValueError):
        raise _NotPlain from None


def _plain_rows(zf: zipfile.ZipFile, part: str, values: _Values) -> Iterator[list[str | None]]:
    with zf.open(part) as stream:
        held = stream.read(PIECE_BYTES)
        start = _PLAIN_START.match(held)
        if not start:
            raise _NotPlain
        held = held[start.end() :]
        while True:
            rows, end, _ = held.partition(b"</sheetData>")
            cut = len(rows) if end else rows.rfind(b"</row>") + len(b"</row>")
            if end or cut >= len(b"</row>"):
                yield from _plain_cells(rows[:cut].decode(), values)
                held = held[cut:]
            if end:
                break
            piece = stream.read(PIECE_BYTES)
            if not piece:
                raise _NotPlain
            held += piece
        while stream.read(PIECE_BYTES):  # the archive's checksum is compared at the end
            pass


def _plain_cells(text: str, values: _Values) -> list[list[str | None]]:
    """The rows of a text of whole rows."""
    parts = _PLAIN_CELL.split(text)
    rows: list[list[str | None]] = []
    row: list[str | None] = []
    for between, letters, style, kind, raw, inline in zip(*(parts[i::6] for i in range(6))):
        if between:
            if "<row" in between:
                row = []
                rows.append(row)
            if not _BETWEEN_ROWS.fullmatch(between):
                raise _NotPlain
        shown = inline if kind == "inlineStr" else raw
        if shown and "&" in shown:
            shown = _REFERENCE.sub(_character, shown)
        if shown and kind != "inlineStr":
            shown = values.text(kind or "n", style or "0", shown)
        at = _column_index(letters)
        if at != len(row):
            if at < len(row):
                raise _NotPlain
            row.extend([None] * (at - len(row)))
        row.append(shown or None)
    if not _BETWEEN_ROWS.fullmatch(parts[-1]) or "<row" in parts[-1]:
        raise _NotPlain
    return rows


def _batch(path: str, first: int, rows: list[list[str | None]], positions: dict[str, int], missing: str | None = None) -> pa.RecordBatch:
    """Rows of a sheet from number ``first`` on, with the cells at ``positions``."""
    columns = {name: [row[i] if i < len(row) else None for row in rows] for name, i in positions.items()}
    columns |= {"_archivo": [path] * len(rows), "_fila": range(first, first + len(rows)), "_faltan": [missing] * len(rows)}
    nothing = [None] * len(rows)
    arrays = [pa.array(columns.get(f.name, nothing), pa.int64() if f.name == "_fila" else pa.string()) for f in RAW_SCHEMA]
    return pa.RecordBatch.from_arrays(arrays, names=RAW_SCHEMA.fieldNames())


def _decode_files(batches):
    """Batches of ``BATCH_ROWS`` rows at most, so a task never holds a whole sheet."""
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            rows = decode_sheet(content.as_py())
            if rows is None:
                continue
            header = [normalise_header(h) if h is not None else None for h in next(rows, [])]
            positions = {name: header.index(name) for name in SHEET_COLUMNS if name in header}
            missing = ",".join(sorted(c for c in SHEET_REQUIRED if c not in positions))
            if not {"tipo_item", "codigo_item"} <= set(positions):  # one tag alone says nothing
                positions = {name: i for name, i in positions.items() if name not in ("tipo_item", "codigo_item")}
            yield _batch(path, 1, [[]], {}, missing)
            first = 2
            while payments := list(islice(rows, BATCH_ROWS)):
                yield _batch(path, first, payments, positions)
                first += len(payments)


def read_workbook_rows(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Decoded rows of every ``pagos`` sheet in the folder, headers included, with file and
    row number.  Spark deals the files over its read tasks by size; contents are not
    shuffled."""
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    return files.select("path", "content").mapInArrow(_decode_files, RAW_SCHEMA)


def sheet_rows(rows: DataFrame) -> DataFrame:
    """The payments among decoded rows."""
    return rows.where(F.col("_fila") > 1).drop("_archivo", "_fila", "_faltan")


def read_payment_workbooks(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """The payments sheet from all workbooks of a folder: eleven typed columns."""
    return conform_payment_sheet(sheet_rows(read_workbook_rows(spark, folder, glob)))


def workbook_counts(rows: DataFrame) -> DataFrame:
    """Payment rows and missing required columns per workbook."""
    return rows.groupBy(F.col("_archivo").alias("archivo")).agg(
        F.count_if(F.col("_fila") > 1).alias("filas"), F.max("_faltan").alias("columnas_faltantes")
    )
