"""Sources and sinks: exact round trips, workbook decoding, JDBC (embedded Derby)."""

import datetime as dt
import io
import math
import os
import tracemalloc
import uuid
import zipfile
from collections import Counter

import pytest
from pyspark.sql import types as T
from clinark.sources.parquet import parquet_scan, parquet_sink

NAN = float("nan")

# Made-up text with the characters that usually break exports.
ODD_TEXT = ["plain", "", None, "  lead and trail  ", "tab\there", "line\nbreak", "crlf\r\nx",
            'quote " inside', "comma, inside", "back\\slash\\", "\\", "Öl é nbsp", "01234",
            "_x000D_ literal", "semi;colon:x"]


def _norm(rows):
    return Counter(tuple("NaN" if isinstance(v, float) and math.isnan(v) else
                         (repr(v) if isinstance(v, float) else v) for v in r) for r in rows)


def _odd_frame(spark):
    rows = [(t, i * 1.5 if i % 4 else [NAN, -0.0, 1e-300, None][i % 16 // 4],
             dt.date(2020, 1, 1) + dt.timedelta(days=i) if i % 5 else None, i)
            for i, t in enumerate(ODD_TEXT)]
    return spark.createDataFrame(rows + rows[:2], "s string, d double, day date, n bigint")


def test_parquet_round_trip(spark, scratch):
    df = _odd_frame(spark)
    path = os.path.join(scratch, "pq")
    parquet_sink(df, path)
    parquet_sink(df, path)
    assert _norm(parquet_scan(spark, path).collect()) == _norm(df.collect())


# Workbooks --------------------------------------------------------------

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _xlsx(sheets: list[str], shared: str | None = None, styles: str | None = None,
          absolute_target: bool = False) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        entries = "".join(f'<sheet name="S{i}" sheetId="{i}" r:id="rId{i}"/>'
                          for i in range(1, len(sheets) + 1))
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{_MAIN}" xmlns:r="{_REL}">'
                                       f'<sheets>{entries}</sheets></workbook>')
        prefix = "/xl/" if absolute_target else ""
        rels = "".join(f'<Relationship Id="rId{i}" Type="{_REL}/worksheet" '
                       f'Target="{prefix}worksheets/sheet{i}.xml"/>' for i in range(1, len(sheets) + 1))
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                    f'relationships">{rels}</Relationships>')
        for i, body in enumerate(sheets, start=1):
            zf.writestr(f"xl/worksheets/sheet{i}.xml",
                        f'<worksheet xmlns="{_MAIN}"><sheetData>{body}</sheetData></worksheet>')
        if shared is not None:
            zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{_MAIN}">{shared}</sst>')
        if styles is not None:
            zf.writestr("xl/styles.xml", f'<styleSheet xmlns="{_MAIN}">{styles}</styleSheet>')
    return buf.getvalue()


SCHEMA = T.StructType([T.StructField("START", T.StringType()), T.StructField("PATIENT", T.StringType()),
                       T.StructField("CODE", T.LongType()), T.StructField("DESCRIPTION", T.StringType())])

HEADER = ('<row r="1"><c r="A1" t="inlineStr"><is><t>START</t></is></c>'
          '<c r="B1" t="inlineStr"><is><t>PATIENT</t></is></c>'
          '<c r="C1" t="inlineStr"><is><t>CODE</t></is></c>'
          '<c r="D1" t="inlineStr"><is><t>DESCRIPTION</t></is></c></row>')

# Shared strings: a rich-text entry with a phonetic run, and escaped control characters.
SHARED = ('<si><r><t xml:space="preserve">  rich </t></r><r><t>text</t></r><rPh><t>skip</t></rPh></si>'
          '<si><t>cr_x000D_lf_x005F_x0041_</t></si>')
STYLES = ('<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/></numFmts>'
          '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="14"/></cellXfs>')


# JDBC -------------------------------------------------------------------

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _derby():
    # In-process, in-memory database: nothing listens on a port.
    return f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true"


def test_parquet_files_are_compressed_with_zstd(spark, scratch):
    from clinark.sources.parquet import parquet_sink

    parquet_sink(spark.range(3), f"{scratch}/ids")
    assert [f for f in os.listdir(f"{scratch}/ids") if f.endswith(".zstd.parquet")]
