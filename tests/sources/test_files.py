import datetime
import itertools
import json
import zipfile

import pytest
from pyspark.sql.functions import regexp_replace, substring

from tablestats.plans.ingest.files import (
    load_delimited,
    load_with_normalized_header,
    load_workbooks,
)
from tablestats.sources.delimited import (
    Dialect,
    infer_schema,
    read_delimited,
    write_delimited,
)
from tablestats.sources.geojson import extract_outer_rings, read_features, vertices
from tablestats.sources.store import Store
from tablestats.sources.tables import DIALECTS, read_table
from tests.helpers import assert_rows_equal, create_df, load


@pytest.mark.parametrize("separator", [",", ";", "\t", " "])
def test_round_trip_preserves_quotes_separators_and_line_breaks(
    spark, tmp_path, separator
):
    texts = [
        "".join(chars)
        for n in range(4)
        for chars in itertools.product('"\\,; \t\r\n#é', repeat=n)
    ] + [None]
    df = create_df(
        spark,
        [(text, i / 7, text) for i, text in enumerate(texts)],
        "a string, x double, b string",
    )
    dialect = Dialect(
        separator, decimal_mark=",", encoding="ISO-8859-1", multiline=True
    )
    write_delimited(df, str(tmp_path / "out"), dialect)
    assert_rows_equal(
        read_delimited(spark, str(tmp_path / "out"), df.schema, dialect),
        df,
        rel=0,
        abs_tol=0,
    )


@pytest.mark.parametrize(
    "name", ["trips", "crimes", "houses", "exam_results", "employment"]
)
def test_tables_round_trip_through_csv(spark, sample_dir, tmp_path, name):
    df = read_table(spark, sample_dir, name)
    write_delimited(df, f"{tmp_path}/{name}.csv", DIALECTS.get(name, Dialect()))
    if name == "exam_results":
        df = df.withColumn(
            "estu_inst_municipio",
            regexp_replace("estu_inst_municipio", r"[^\x00-\xFF]", "?"),
        )
    assert_rows_equal(read_table(spark, str(tmp_path), name), df.replace("NA", None))


def test_load_delimited_quarantines_malformed_records_and_invalid_values(
    spark, tmp_path
):
    # The records are synthetic, and the last four are deliberately corrupted.
    lines = [
        "ID;NAME;SCORE;DAY",
        '1;"Peña; ""x""";1,5;1/2/69',
        '2;"";NA;NA',
        "3;a;1.5;2/30/01",
        "x;b;2;1/1/01",
        "5;c",
        "6;d;1;NA;e",
    ]
    (tmp_path / "in.csv").write_bytes("\n".join(lines).encode("latin-1"))
    dialect = Dialect(
        ";", ",", encoding="ISO-8859-1", multiline=True, short_years_from=1969
    )
    output_dir = str(tmp_path / "out")
    df = load_delimited(
        spark,
        str(tmp_path / "in.csv"),
        "id int, name string, score double, day date",
        dialect,
        output_dir,
        True,
    )
    assert_rows_equal(
        df,
        [
            (1, 'Peña; "x"', 1.5, datetime.date(1969, 1, 2)),
            (2, "", None, None),
            (3, "a", None, None),
            (None, "b", 2.0, datetime.date(2001, 1, 1)),
        ],
    )
    store = Store(spark, output_dir)
    assert_rows_equal(
        store.read("malformed"), [("in.csv", line) for line in lines[-2:]]
    )
    assert_rows_equal(
        store.read("unconverted").drop("file"),
        [("score", "1.5"), ("day", "2/30/01"), ("id", "x")],
    )
    assert_rows_equal(store.read("load_report"), [(4, 2, 3)])
    assert_rows_equal(
        store.read("type_conflicts"),
        [
            ("id", "string", "int"),
            ("score", "string", "double"),
            ("day", "string", "date"),
        ],
    )


def test_read_table_raises_on_invalid_value_instead_of_returning_null(spark, tmp_path):
    # The second area id is deliberately corrupted.
    header = "area_id,mes,unemployment_rate,employed,unemployed,inactive"
    (tmp_path / "employment.csv").write_text(
        f'{header}\n1,2020-01-01,NA,,"",4\n3.0,2020-01-01,1,2,3,4\n'
    )
    df = read_table(spark, str(tmp_path), "employment")
    assert_rows_equal(
        df.drop("area_id", "mes"), [(None, None, None, 4.0), (1.0, 2.0, 3.0, 4.0)]
    )
    with pytest.raises(Exception, match="employment.csv: area_id is no bigint: 3.0"):
        df.collect()


def test_load_delimited_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        load_delimited(spark, str(tmp_path), "a int, b int", Dialect())


def test_schema_inference_picks_the_narrowest_type(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "a;b;c;d;e;f;g\n1;1;2020-01-02;2020-01-02 03:04:05;TRUE;y;NA\nNA;2,5;NA;NA;false;n;NA\n"
    )
    types = [
        field.dataType.simpleString()
        for field in infer_schema(spark, str(tmp_path), Dialect(";", ","))
    ]
    assert types == [
        "bigint",
        "double",
        "date",
        "timestamp_ntz",
        "boolean",
        "string",
        "void",
    ]


def test_headers_are_normalized_and_collisions_rejected(spark, tmp_path):
    (tmp_path / "good.csv").write_text('"",Lot.Area,Park Name\n1,25,"a, b"\n')
    (tmp_path / "clash.csv").write_text("LotArea,lot area\n1,2\n")
    df = load_with_normalized_header(
        spark, str(tmp_path / "good.csv"), "lot_area int", Dialect(), str(tmp_path)
    )
    assert df.first().asDict() == {"column_1": "1", "lot_area": 25, "park_name": "a, b"}
    assert ("Lot.Area", "lot_area") in Store(spark, str(tmp_path)).read(
        "column_names"
    ).collect()
    with pytest.raises(ValueError, match="share a name"):
        load_with_normalized_header(
            spark, str(tmp_path / "clash.csv"), "lot_area int", Dialect()
        )


def write_workbook(path, rows_xml: str, properties_xml: str = "") -> None:
    """Write a synthetic workbook whose first sheet is stored as sheet2.xml instead of the usual sheet1.xml."""
    with zipfile.ZipFile(path, "w") as archive:
        sheets_xml = '<sheet name="data" r:id="b"/><sheet name="notes" r:id="a"/>'
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="m" xmlns:r="r">{properties_xml}<sheets>{sheets_xml}</sheets></workbook>',
        )
        relationships_xml = '<Relationship Id="a" Target="worksheets/sheet1.xml"/>'
        relationships_xml += '<Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/>'
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships_xml}</Relationships>",
        )
        archive.writestr(
            "xl/sharedStrings.xml",
            '<sst xmlns="m"><si><t>title</t></si><si><r><t>ri</t></r><r><t>ch</t></r></si></sst>',
        )
        for sheet_number, content in enumerate(
            ['<row><c r="C2"><v>99</v></c></row>', rows_xml], 1
        ):
            sheet_data = f'<row><c t="s"><v>0</v></c></row>{content}'
            archive.writestr(
                f"xl/worksheets/sheet{sheet_number}.xml",
                f'<worksheet xmlns="m"><sheetData>{sheet_data}</sheetData></worksheet>',
            )


def test_load_workbooks_maps_cells_by_position_and_reports_corrupt_files(
    spark, tmp_path
):
    input_dir = tmp_path / "books"
    schema = "day date, label string, count int"
    input_dir.mkdir()
    rows_with_refs = '<row><c r="A2"><v>43831</v></c><c r="C2"><v>3.0</v></c><c r="AA2"><v>1</v></c></row><row><c r="A3"/></row>'
    row_without_refs = (
        '<row><c><v>59</v></c><c t="s"><v>1</v></c><c t="e"><v>#N/A</v></c></row>'
    )
    write_workbook(input_dir / "a.xlsx", rows_with_refs + row_without_refs)
    inline_string_row = '<row><c><v>1</v></c><c t="inlineStr"><is><t> x </t></is></c><c><v>2.5</v></c></row>'
    write_workbook(
        input_dir / "b.xlsx", inline_string_row, '<workbookPr date1904="1"/>'
    )
    write_workbook(input_dir / "cut.xlsx", rows_with_refs + "<row><c>")
    (input_dir / "text.xlsx").write_text("no workbook")
    df = load_workbooks(
        spark,
        str(input_dir),
        schema,
        str(tmp_path),
        from_file={"file": substring("file", 1, 1)},
    )
    assert_rows_equal(
        df,
        [
            ("a", datetime.date(2020, 1, 1), None, 3),
            ("a", datetime.date(1900, 2, 28), "rich", None),
            ("b", datetime.date(1904, 1, 2), " x ", None),
        ],
    )
    assert_rows_equal(
        Store(spark, str(tmp_path)).read("unreadable").select("file"),
        [("cut.xlsx",), ("text.xlsx",)],
    )
    expected_unconverted = [
        ("a.xlsx", "column_27", "1"),
        ("a.xlsx", "count", "#N/A"),
        ("b.xlsx", "count", "2.5"),
    ]
    assert_rows_equal(
        Store(spark, str(tmp_path)).read("unconverted"), expected_unconverted
    )
    assert_rows_equal(
        load_workbooks(spark, str(input_dir), schema, sheet="notes").select("count"),
        [(99,)] * 3,
    )


def test_feature_collection_file_and_table_have_the_same_vertices(
    spark, sample_dir, tmp_path
):
    table_rings_df = extract_outer_rings(
        read_features(spark, sample_dir, "neighborhoods")
    )
    features = load(sample_dir, "neighborhoods").set_index("feature_id").feature
    valid_features = [
        json.loads(features[row.feature_id])
        for row in table_rings_df.select("feature_id").distinct().collect()
    ]
    (tmp_path / "neighborhoods.geojson").write_text(
        json.dumps({"type": "FeatureCollection", "features": valid_features}, indent=1)
    )
    file_rings_df = extract_outer_rings(
        read_features(spark, str(tmp_path), "neighborhoods")
    )
    assert_rows_equal(
        vertices(file_rings_df).drop("feature_id"),
        vertices(table_rings_df).drop("feature_id"),
        rel=0,
        abs_tol=0,
    )


def test_feature_parsing_allows_duplicate_keys_but_requires_strict_json(spark):
    # All but the first three features are deliberately corrupted.
    geometry = (
        '"geometry":{"type":"Polygon","coordinates":[[[0,0],[1,0],[0.5,1],[0,0]]]}'
    )
    valid = f'{{"properties":{{"x":1,"x":2,"Name":"a\\u00e9"}},{geometry}}}'
    features = [valid, f'{{"properties":[],{geometry}}}', f" {{{geometry}}} "]
    features += [
        valid[:-1],
        f"{valid} x",
        f"{valid},{valid}",
        f"[{valid}]",
        valid.replace('"', "'"),
        valid.replace("2", "NaN"),
    ]
    rings_df = extract_outer_rings(
        create_df(
            spark, enumerate([*features, "", None]), "feature_id long, feature string"
        )
    )
    assert_rows_equal(
        rings_df.selectExpr("feature_id", "name", "size(ring)"),
        [(0, "aé", 4), (1, None, 4), (2, None, 4)],
    )
