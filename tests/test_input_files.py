"""Input files as people write them: date cells, columns in another order, odd times."""

import csv
import io
import random
import sys
import tracemalloc
import zipfile

import pytest
from pyspark.sql import functions as F

from saldo.functions.dates import payment_date
from saldo.sources import workbooks
from saldo.sources.flat_csv import read_flat_instalments_csv
from saldo.sources.workbooks import decode_sheet

_MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(from_1904: int) -> bytes:
    """A sheet, made up for the test, with a date, a date with time, an ISO date and a number."""
    cells = '<c r="A1" s="1"><v>45657</v></c><c r="B1" s="2"><v>45657.5</v></c><c r="C1" t="d"><v>2024-12-31T00:00:00Z</v></c><c r="D1"><v>45657</v></c>'
    parts = {
        "xl/workbook.xml": f'<workbook {_MAIN} xmlns:r="{_R}"><workbookPr date1904="{from_1904}"/><sheets><sheet name="pagos" sheetId="1" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="a" Target="worksheets/s.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet {_MAIN}><numFmts><numFmt numFmtId="170" formatCode="dd/mm/yyyy hh:mm"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/></cellXfs></styleSheet>',
        "xl/worksheets/s.xml": f"<worksheet {_MAIN}><sheetData><row>{cells}</row></sheetData></worksheet>",
    }
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w") as zf:
        for name, text in parts.items():
            zf.writestr(name, text)
    return held.getvalue()


def test_date_cells_are_dates():
    assert list(decode_sheet(workbook(0))) == [["2024-12-31", "2024-12-31 12:00:00", "2024-12-31", "45657"]]
    assert next(decode_sheet(workbook(1)))[0] == "2029-01-01"


def peak_memory(rows: int) -> int:
    """Bytes held at most while a sheet of so many rows, made up for the test, is decoded."""
    held = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(workbook(0))) as old, zipfile.ZipFile(held, "w", zipfile.ZIP_DEFLATED) as new:
        for name in old.namelist():
            new.writestr(name, old.read(name))
        cells = "<row><c><v>7</v></c><c t=\"str\"><v>texto</v></c></row>" * rows
        new.writestr("xl/worksheets/largo.xml", f"<worksheet {_MAIN}><sheetData>{cells}</sheetData></worksheet>")
        new.writestr("xl/workbook.xml", f'<workbook {_MAIN} xmlns:r="{_R}"><sheets><sheet name="pagos" sheetId="1" r:id="b"/></sheets></workbook>')
        new.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="b" Target="worksheets/largo.xml"/></Relationships>')
    content = held.getvalue()
    del cells, held
    tracemalloc.start()
    assert sum(row == ["7", "texto"] for row in decode_sheet(content)) == rows
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak - len(content)


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_memory_does_not_grow_with_the_rows_of_a_sheet():
    assert peak_memory(40_000) < peak_memory(2_000) + 200_000


def test_csv_columns_are_found_by_name(spark, tmp_path):
    names = ["codigo_proforma", "estado", "documento_cliente", "tipo", "monto_programado", "fecha_vcto", "nombres_cliente", "apellidos_cliente"]
    (tmp_path / "a.csv").write_text(",".join(names) + "\nPF1,pendiente,00123,deposito,10.50,2024-01-31,Ana,\n")
    row = read_flat_instalments_csv(spark, str(tmp_path)).first()
    assert (row.codigo_proforma, row.estado, row.documento_cliente, row.apellidos_cliente) == ("PF1", "pendiente", "00123", None)
    assert str(row.monto_programado) == "10.50" and str(row.fecha_vcto) == "2024-01-31"


def test_only_whole_and_possible_texts_are_dates(spark):
    texts = ["2024-01-01", "2024-01-01 23:59", "2024-01-01\n", "2024-01-01 99:99", "2024-01-01 24:00"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = frame.select("i", payment_date(F.col("t")).isNotNull()).orderBy("i").collect()
    assert [r[1] for r in found] == [True, True, False, False, False]


def test_one_csv_file_is_read_by_many_tasks(spark, tmp_path):
    """The texts are made up for the test: line breaks, quotes and commas inside fields, one
    field longer than several blocks."""
    rng = random.Random(5)
    names = ["codigo_proforma", "estado", "documento_cliente", "tipo", "monto_programado", "fecha_vcto", "nombres_cliente", "apellidos_cliente"]
    odd = lambda: "".join(rng.choice(["a", "é", '"', "\n", "\r\n", ",", " x "]) for _ in range(rng.randrange(1, 12)))
    rows = [[f"PF{i}", "pendiente", f"{i:08}", odd(), "10.50", "2024-01-31", odd() if i % 3 else "Ana", "Paz"] for i in range(2000)]
    rows[700][3] = 'largo\n"' * 3000
    with open(tmp_path / "uno.csv", "w", newline="", encoding="utf-8") as out:
        csv.writer(out, lineterminator="\n").writerows([names, *rows])
    with open(tmp_path / "dos.csv", "w", newline="", encoding="utf-8-sig") as out:
        csv.writer(out, lineterminator="\r\n").writerows([names, ["PX", *rows[0][1:]]])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        tasks = spark.read.text(str(tmp_path / "uno.csv")).rdd.getNumPartitions()
        found = read_flat_instalments_csv(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert tasks > 20
    expected = {r[0]: (r[2], r[3], r[6]) for r in [*rows, ["PX", *rows[0][1:]]]}
    assert len(found) == len(expected)
    assert {r.codigo_proforma: (r.documento_cliente, r.tipo, r.nombres_cliente) for r in found} == expected


def test_csv_files_with_another_or_no_header_are_refused(spark, tmp_path):
    names = ["codigo_proforma", "estado", "documento_cliente", "tipo", "monto_programado", "fecha_vcto", "nombres_cliente", "apellidos_cliente"]
    (tmp_path / "a.csv").write_text(",".join(names) + "\n1,2,3,4,5,6,7,8\n")
    (tmp_path / "b.csv").write_text(",".join(reversed(names)) + "\n1,2,3,4,5,6,7,8\n")
    with pytest.raises(Exception, match="different headers"):
        read_flat_instalments_csv(spark, str(tmp_path)).collect()
    (tmp_path / "c").mkdir()
    (tmp_path / "c" / "a.csv").write_text("estado,tipo\n1,2\n")
    with pytest.raises(ValueError, match="codigo_proforma"):
        read_flat_instalments_csv(spark, str(tmp_path / "c"))


def test_cells_are_decoded_with_few_calls():
    """Rows larger than a piece of XML come whole, at some calls for each cell and not for
    each XML element.  The texts are made up for the test."""
    cell = '<c r="{}{}" t="inlineStr"><is><t>{}</t></is></c>'
    rows = "".join(f'<row r="{r}">{"".join(cell.format(c, r, f"{c}{r}" * 9) for c in "ABCDEFGH")}</row>' for r in range(1, 2001))
    held = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(workbook(0))) as old, zipfile.ZipFile(held, "w") as new:
        for name in old.namelist():
            sheet = f"<worksheet {_MAIN}><sheetData>{rows}</sheetData></worksheet>"
            new.writestr(name, sheet if name.endswith("/s.xml") else old.read(name))
    calls = 0

    def count(frame, event, arg):
        nonlocal calls
        calls += event in ("call", "c_call")

    sys.setprofile(count)
    try:
        decoded = list(decode_sheet(held.getvalue()))
    finally:
        sys.setprofile(None)
    assert decoded == [[f"{c}{r}" * 9 for c in "ABCDEFGH"] for r in range(1, 2001)]
    assert calls < 15 * 8 * 2000


def _sheet(rows: str) -> bytes:
    """A workbook with the given rows, which are made up for the test."""
    held = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(workbook(0))) as old, zipfile.ZipFile(held, "w") as new:
        for name in old.namelist():
            new.writestr(name, f'<?xml version="1.0" encoding="UTF-8"?><worksheet {_MAIN}><sheetData>{rows}</sheetData></worksheet>' if name.endswith("s.xml") and "worksheets" in name else old.read(name))
    return held.getvalue()


_PLAIN_ROW = (
    '<row r="1" spans="1:5"><c r="A1" t="inlineStr"><is><t xml:space="preserve"> a &amp;&#13;&lt;b&#x3e; </t></is></c>'
    '<c r="C1"><v>1E3</v></c><c r="D1" s="0"/><c r="E1" t="d"><v>2024-12-31T00:00:00</v></c></row>'
)


def test_plain_sheets_are_read_without_an_xml_parser(monkeypatch):
    monkeypatch.setattr(workbooks, "_parsed_rows", None)
    row = [" a &\r<b> ", None, "1000", None, "2024-12-31"]
    assert list(decode_sheet(_sheet(_PLAIN_ROW * 500))) == [row] * 500
    assert list(decode_sheet(_sheet(""))) == []


@pytest.mark.parametrize(
    "other, read",
    [
        ('<row r="2"><c r="A2"><f>1+1</f><v>2</v></c></row>', [["2"]]),
        ('<row r="2"><!-- </row> --><c r="A2" t="inlineStr"><is><r><t>x</t></r><r><t>y</t></r></is></c></row>', [["xy"]]),
        ('<row r="2"><c r="A2" t="str"><v><![CDATA[</row><row>]]></v></c></row>', [["</row><row>"]]),
        ('<row r="2"/><row r="3"></row>', [[], []]),
        ('<row r="2"><c r="B2"><v>2</v></c><c r="A2"><v>1</v></c></row>', [["1", "2"]]),
        ('<row r="2"><c><v>1</v></c><c t="str"><v>\r\n2</v></c></row>', [["1", "\n2"]]),
    ],
)
def test_other_sheets_are_read_on_from_where_they_are_not_plain(other, read):
    plain = [" a &\r<b> ", None, "1000", None, "2024-12-31"]
    assert list(decode_sheet(_sheet(_PLAIN_ROW * 200 + other + _PLAIN_ROW * 200))) == [plain] * 200 + read + [plain] * 200
