"""Readers and writers: payment sheets, workbooks, CSV round trips, snapshots."""

import datetime as dt
import io
import os
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from saldo.operators.payments import MissingColumnsError, conform_payment_sheet
from saldo.sources import sinks
from saldo.sources.flat_csv import read_flat_instalments_csv
from saldo.sources.workbooks import decode_sheet, read_payment_workbooks

D = Decimal


def test_sheet_headers_are_conformed(spark):
    df = spark.createDataFrame([("C1", "12.50", "x")], "` CODIGO_PROFORMA ` string, ` Monto_Pagado ` string, Moneda string")
    out = conform_payment_sheet(df).first()
    assert out["codigo_proforma"] == "C1" and out["monto_pagado"] == D("12.50") and out["moneda"] == "x"
    assert out["tipo_item"] is None and out["codigo_item"] is None


def test_one_tag_column_absent_nulls_both(spark):
    df = spark.createDataFrame([("C1", D("1"), "deposito")], "codigo_proforma string, monto_pagado decimal(18,2), tipo_item string")
    out = conform_payment_sheet(df).first()
    assert out["tipo_item"] is None and out["codigo_item"] is None


def test_missing_required_columns_are_named_sorted(spark):
    df = spark.createDataFrame([("x",)], "moneda string")
    with pytest.raises(MissingColumnsError, match="codigo_proforma, monto_pagado"):
        conform_payment_sheet(df)


def _workbook(sheets: dict, shared: list[str]) -> bytes:
    """A minimal workbook; the cell contents are made up for the test."""
    buf = io.BytesIO()
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(buf, "w") as zf:
        entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets))
        zf.writestr("xl/workbook.xml", f"<workbook {ns} {rns}><sheets>{entries}</sheets></workbook>")
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="worksheet" Target="worksheets/s{i + 1}.xml"/>' for i in range(len(sheets))
        )
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>',
        )
        sst = "".join(f'<si><t xml:space="preserve">{s}</t></si>' for s in shared)
        zf.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
        for i, body in enumerate(sheets.values()):
            zf.writestr(f"xl/worksheets/s{i + 1}.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
    return buf.getvalue()


PAGOS_SHEET = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t> Monto_Pagado</t></is></c>'
    '<c r="C1" t="s"><v>1</v></c></row>'
    '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2"><v>1250.5</v></c><c r="C2" t="inlineStr"><is><t xml:space="preserve"> estacionamiento </t></is></c></row>'
    '<row r="3"><c r="A3" t="s"><v>3</v></c><c r="C3" t="inlineStr"><is><t></t></is></c></row>'
)


def test_decode_sheet_reads_strings_numbers_and_gaps():
    content = _workbook({"otra": '<row r="1"><c r="A1"><v>1</v></c></row>', "pagos": PAGOS_SHEET},
                        ["codigo_proforma", "tipo_item", "PF1", "PF2"])
    rows = list(decode_sheet(content))
    assert rows[0] == ["codigo_proforma", " Monto_Pagado", "tipo_item"]
    assert rows[1] == ["PF1", "1250.5", " estacionamiento "]
    assert rows[2] == ["PF2", None, None]
    assert decode_sheet(b"not a zip") is None


def test_read_payment_workbooks_folder(spark, tmp_path):
    content = _workbook({"pagos": PAGOS_SHEET}, ["codigo_proforma", "tipo_item", "PF1", "PF2"])
    for name in ("a.xlsx", "b.xlsx"):
        (tmp_path / name).write_bytes(content)
    (tmp_path / "notes.txt").write_text("not a workbook")
    rows = read_payment_workbooks(spark, str(tmp_path)).collect()
    assert len(rows) == 4
    assert sorted((r["codigo_proforma"], r["monto_pagado"], r["tipo_item"]) for r in rows) == [
        # The sheet has no item code, so its item type says nothing.
        ("PF1", D("1250.50"), None),
        ("PF1", D("1250.50"), None),
        ("PF2", None, None),
        ("PF2", None, None),
    ]


def test_csv_round_trip_keeps_null_empty_quotes_and_spaces(spark, tmp_path):
    # The names below are made up for the test.
    rows = [
        ("a", None, D("1.00"), dt.date(2024, 1, 2), 0.1),
        ("", ' comillas "dobles" ', D("-2.50"), None, None),
        (" Núñez, Ana ", "línea", None, dt.date(2024, 12, 31), 1e-7),
    ]
    df = spark.createDataFrame(rows, "t string, u string, m decimal(18,2), d date, r double")
    path = str(tmp_path / "out")
    sinks.write_csv(df, path)
    back = sinks.read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_flat_csv_keeps_identifiers_as_text(spark, tmp_path):
    path = tmp_path / "cuotas.csv"
    path.write_text(
        "estado,codigo_proforma,tipo,monto_programado,fecha_vcto,nombres_cliente,apellidos_cliente,documento_cliente\n"
        'pendiente,PF1, Estacionamiento ,123.45,2024-01-31,Ana,,00000042\n'
        'pendiente,PF2,,abc,31/01/2024,"Luis, Jr",Pérez, 0042\n',
        encoding="utf-8",
    )
    rows = read_flat_instalments_csv(spark, str(path)).collect()
    assert rows[0]["documento_cliente"] == "00000042" and rows[0]["tipo"] == " Estacionamiento "
    assert rows[0]["monto_programado"] == D("123.45") and rows[0]["fecha_vcto"] == dt.date(2024, 1, 31)
    assert rows[0]["apellidos_cliente"] is None
    assert rows[1]["monto_programado"] is None and rows[1]["fecha_vcto"] is None
    assert rows[1]["nombres_cliente"] == "Luis, Jr" and rows[1]["documento_cliente"] == " 0042"


def test_snapshot_day_is_replaced_even_when_empty(spark, tmp_path):
    root = str(tmp_path / "snaps")
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    sinks.write_snapshot(df, root, dt.date(2024, 1, 1))
    sinks.write_snapshot(df, root, dt.date(2024, 1, 2))
    sinks.write_snapshot(df.limit(0), root, dt.date(2024, 1, 2))
    got = sinks.read_snapshots(spark, root).collect()
    assert [(r["k"], r["snapshot_date"]) for r in got] == [("a", dt.date(2024, 1, 1))]
    assert os.path.isdir(root)


def test_written_tables_are_packed_well(spark, tmp_path):
    """The rows are made up for the test."""
    rows = spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("referencia"))
    rows.write.parquet(str(tmp_path / "plain"))
    sinks.write_parquet(rows, str(tmp_path / "packed"))
    plain, packed = (sum(f.stat().st_size for f in (tmp_path / name).glob("*.parquet")) for name in ("plain", "packed"))
    assert packed < 0.7 * plain
    assert spark.read.parquet(str(tmp_path / "packed")).exceptAll(rows).isEmpty()
