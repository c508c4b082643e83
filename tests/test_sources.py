"""Landing text parsing, delimiter detection, workbook and JSON readers."""

import io
import os
import zipfile

from strata.sources import detect_delimiters, read_regions_lines, read_seller_lines, split_delimited_lines


def lines_frame(spark, files):
    rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no int, line string")


def test_detect_delimiters(spark):
    df = lines_frame(
        spark,
        {"a.csv": ["a;b;c", "1;2;3"], "b.csv": ["a,b"], "c.csv": ["a;b,c"], "d.csv": [""], "e.txt": ["a;b;c"]},
    )
    got = {r.source_file: r.delimiter for r in detect_delimiters(df).collect()}
    assert got == {"a.csv": ";", "b.csv": ",", "c.csv": ",", "d.csv": ","}


def test_seller_files_quotes_empty_fields_and_blank_lines(spark):
    header = "seller_id,seller_name,canal_id,regional_code,hire_date,status"
    # made-up seller lines for the test
    df = lines_frame(
        spark,
        {
            "landing/vendedores_export.csv": [header.replace(",", ";"), "V1;Ana; 2;sul;2020-01-02;", "V2;Bia;;NE;x;ativo"],
            "landing/vendedores_novos.csv": [header, 'v3,"Silva, Joao",1,S,01/02/2020,ativo', ""],
        },
    )
    rows = {(r.source_file, r.line_no): r for r in read_seller_lines(df).collect()}
    assert len(rows) == 3
    r1 = rows[("landing/vendedores_export.csv", 2)]
    assert (r1.seller_name, r1.canal_id, r1.status) == ("Ana", " 2", None)
    assert rows[("landing/vendedores_export.csv", 3)].canal_id is None
    assert rows[("landing/vendedores_novos.csv", 2)].seller_name == "Silva, Joao"


def test_regions_pipe(spark):
    df = lines_frame(
        spark,
        {"landing/cadastro_regionais.txt": ["regional_code|regional_name|state|manager_name|active_flag", "S|Sul|SC|Ana|S", "S|Sul|SC|Ana|S", "|x||y|N"]},
    )
    rows = read_regions_lines(df).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [2, 3, 4]
    assert rows[2].regional_code is None and rows[2].state is None


def test_split_with_reordered_header(spark):
    df = lines_frame(spark, {"f.csv": ["b,a", "2,1"]})
    r = split_delimited_lines(df, ["f.csv"], ["a", "b", "c"]).first()
    assert (r.a, r.b, r.c) == ("1", "2", None)


def _xlsx(rows_sheet1, shared=False):
    """A tiny workbook written by hand: made-up cells for the reader test."""
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    strings = []

    def cell(ref, v):
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        if shared:
            strings.append(v)
            return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'

    body = ""
    for i, row in enumerate(rows_sheet1, start=1):
        cells = "".join(cell(f"{chr(65 + j)}{i}", v) for j, v in enumerate(row) if v is not None)
        body += f'<row r="{i}">{cells}</row>'
    sheet = f'<worksheet xmlns="{ns}"><sheetData>{body}</sheetData></worksheet>'
    wb = (
        f'<workbook xmlns="{ns}" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
        '<sheets><sheet name="a" sheetId="1" r:id="rId1"/><sheet name="b" sheetId="2" r:id="rId2"/></sheets></workbook>'
    )
    rels = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="t" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="rId2" Type="t" Target="worksheets/sheet2.xml"/></Relationships>'
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{ns}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>no</t></is></c></row></sheetData></worksheet>')
        if shared:
            sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}">{sst}</sst>')
    return buf.getvalue()


def test_lake_overwrite_refuses_other_schema_and_appends(spark, tmp_path):
    import pytest

    from strata.lake import Lake

    lake = Lake(spark, str(tmp_path / "lake"), "t_lake")
    a = spark.createDataFrame([(1, "x")], "id int, v string")
    _, n = lake.overwrite_rows(a, "raw", "t")
    assert n == 1
    lake.append(a, "raw", "t")
    assert lake.table("raw", "t").count() == 2
    with pytest.raises(ValueError):
        lake.overwrite_rows(spark.createDataFrame([(1,)], "id long"), "raw", "t")
    stored, n = lake.replace(spark.createDataFrame([(1,)], "id long"), "raw", "t")
    assert n == 1 and stored.columns == ["id"]
    assert lake.tables("raw") == ["t"]


def test_lake_root_setting(spark, tmp_path):
    from strata.lake import LAKE_ROOT_CONF, Lake

    spark.conf.set(LAKE_ROOT_CONF, str(tmp_path / "stable"))
    try:
        lake = Lake.for_sources(spark, "/some/landing")
        assert lake.root.startswith(str(tmp_path / "stable"))
    finally:
        spark.conf.unset(LAKE_ROOT_CONF)
    assert not Lake.for_sources(spark, "/some/landing").root.startswith(str(tmp_path / "stable"))
