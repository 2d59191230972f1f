"""Copy the sample tables and inject schema-valid edge cases: nulls, duplicates, skewed keys and unusual values."""

import datetime
import json
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tablestats.sources.tables import SCHEMAS

FILES_PER_TABLE = 3

NON_NULL_COLUMNS = {
    "films": ["rental_duration", "title"],
    "rentals": [
        "customer_id",
        "film_id",
        "inventory_id",
        "rental_date",
        "store_address",
        "store_id",
    ],
    "payments": ["amount", "customer_id", "payment_date"],
    "bike_days": ["dteday", "system_id"],
    "quotes": ["market_id", "symbol", "trade_date"],
    "employment": ["mes"],
}
TABLES_ALLOWING_DUPLICATES = ["crimes", "exam_results", "employment", "lineitem"]

# Column groups in which a single hot key is assigned to a third of the rows.
SKEWED_COLUMNS = {
    "trips": [["strt_statn"], ["duration"]],
    "crimes": [["latitude", "longitude"], ["offense_code_group"]],
    "rentals": [["film_id"]],
    "payments": [["rental_id"], ["customer_id"], ["payment_date"]],
    "houses": [["neighborhood"]],
    "exam_results": [["inst_nombre_institucion", "estu_inst_municipio"]],
    "lineitem": [["l_orderkey"]],
}

# These strings are synthetic test data, and many are deliberately malformed.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "NA",
    " padded ",
    'say "hi"',
    '"',
    '""',
    "a;b,c",
    "back\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
]
EDGE_CASE_STRINGS += [
    "É",
    "E\u0301",
    "\U0001f6b2",
    "\uffee",
    "\t",
    "#x",
    "null",
    "Park",
]
EDGE_CASE_TIMESTAMPS = [
    "2/29/2012 23:59:59",
    "2/29/2013 10:00:00",
    "3/11/2012 02:30:00",
    "11/4/2012 01:30:00",
    "13/1/2012 10:00:00",
]
EDGE_CASE_TIMESTAMPS += [
    "1/1/2012 24:00:00",
    "1/1/2012 10:00:60",
    "1/1/2012 1:00:00",
    "1/1/12 10:00:00",
    "001/1/2012 10:00:00",
]
EDGE_CASE_TIMESTAMPS += [
    " 1/1/2012 10:00:00",
    "1/1/2012 10:00:00 ",
    "1/1/2012 10:00:00\n",
    "1/1/2012 10:00:00.5",
    "0/0/2012 00:00:00",
]

EDGE_CASE_VALUES = {
    "start_date": EDGE_CASE_TIMESTAMPS,
    "end_date": [*EDGE_CASE_TIMESTAMPS, "10/10/1582 12:00:00"],
    "duration": [-(2**31), -1, 0, 900, 2**31 - 1],
    "birth_date": [-(2**31), 0, 2**31 - 1],
    "strt_statn": [-1, 0],
    "end_statn": [-1, 0],
    "zip_code": ["'00000", "''12345", "12345", "'1234", "12345\n", "١٢٣٤٥"],
    "bike_nr": [
        "TEST-2-b7",
        "B9223372036854775807",
        "B9223372036854775808",
        "--",
        "İ5",
        "b" + "0" * 30 + "7",
    ],
    "yearbuilt": [-3, 0, 1, 1582],
    "yearremodadd": [0, 9999, 10000],
    "mosold": [-1, 0, 13],
    "grlivarea": [-5, 0],
    "lotarea": [-4, 0, 20000],
    "saleprice": [-2500, 0, 500, 1500, 2500],
    "amount": [Decimal("-999.99"), Decimal("0.00"), Decimal("999.99")],
    "payment_date": [
        datetime.datetime(2005, 4, 3, 2, 30),
        datetime.datetime(2005, 12, 31, 23, 59, 59, 999999),
    ],
    "price": [-1.0, 0.0],
    "latitude": [-1e300, 1e300, 0.0, 1.0],
    "l_extendedprice": [float("nan"), float("inf"), float("-inf")],
    "unemployment_rate": [0.0],
    "inactive": [1.5e-7, 1.2345678901234567e19],
    "categories": [
        [],
        [None],
        [{"category_id": None, "name": "x"}],
        [
            {"category_id": 2, "name": None},
            {"category_id": 2, "name": "b"},
            {"category_id": 1, "name": None},
            None,
        ],
        [
            {"category_id": 9, "name": None},
            {"category_id": 3, "name": "z"},
            {"category_id": 3, "name": "Z"},
        ],
    ],
}


def _make_feature_json(name, geometry_type: str, coordinates) -> str:
    return json.dumps(
        {
            "properties": {"Name": name},
            "geometry": {"type": geometry_type, "coordinates": coordinates},
        }
    )


_SQUARE = [[0, 0], [0, 1], [-60, 1], [-60, 0], [0, 0]]
EDGE_CASE_FEATURES = [
    _make_feature_json("NA", "Polygon", [_SQUARE]),
    _make_feature_json("", "MultiPolygon", [[_SQUARE], [_SQUARE[::-1]]]),
    _make_feature_json(
        ' two\nlines, "quoted"\\ ',
        "Polygon",
        [[[-1, -1], [-1, -1], [-1, -1], [-1, -1]]],
    ),
    _make_feature_json(
        "12_3", "Polygon", [[[-180, -90], [180, -90], [0, 90], [-180, -90]]]
    ),
    _make_feature_json("empty", "Polygon", []),
    _make_feature_json("line", "MultiLineString", [_SQUARE]),
    _make_feature_json("trailing", "Polygon", [_SQUARE]) + " x",
    _make_feature_json("quotes", "Polygon", [_SQUARE]).replace('"', "'"),
]


def _inject_edge_cases(name: str, table: pa.Table, rng: random.Random) -> list[dict]:
    rows = table.to_pylist()
    if name == "employment":
        # Rows with the same area and month must be identical, so deduplicate now and add duplicates after mutation.
        rows = list({(row["area_id"], row["mes"]): row for row in rows}.values())
    for columns in SKEWED_COLUMNS.get(name, []):
        hot_key = {column: rows[len(rows) // 2][column] for column in columns}
        for row in rng.sample(rows, len(rows) // 3):
            row.update(hot_key)
    for field in list(table.schema)[1:]:
        edge_cases = EDGE_CASE_VALUES.get(field.name, []) + (
            EDGE_CASE_STRINGS
            if field.type == pa.string() and field.name != "symbol"
            else []
        )
        nulls = (
            []
            if field.name in NON_NULL_COLUMNS.get(name, [])
            else [None] * (len(rows) // 200 + 1)
        )
        values = (2 * edge_cases + nulls)[-(len(rows) // 3) :]
        # Leave half of the areas unmodified, since most forecasts exclude series with gaps.
        candidate_rows = [row for row in rows if row.get("area_id", 0) % 2 == 0]
        for row, value in zip(rng.sample(candidate_rows, len(values)), values):
            row[field.name] = value
    if name in TABLES_ALLOWING_DUPLICATES:
        rows += rng.choices(rows, k=len(rows) // 20) + [rows[7]] * (len(rows) // 10)
    if name == "neighborhoods":
        rows += [
            {"feature_id": 1000 + i, "feature": feature}
            for i, feature in enumerate(EDGE_CASE_FEATURES)
        ]
    if name == "quotes":
        extra_quotes = [
            rows[9] | {"price": rng.uniform(1, 99)} for _ in range(len(rows) // 2)
        ]
        extra_quotes += [
            row | {"market_id": -1, "symbol": symbol}
            for row, symbol in zip(rows[::40], ["avr", "", "AVR", "RATE"] * 3)
        ]
        rows += [
            row | {"quote_id": 10**9 + i}
            for i, row in enumerate([*extra_quotes, rows[0] | {"market_id": -2}])
        ]
    rng.shuffle(rows)
    return rows


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = _inject_edge_cases(name, table, random.Random(name))
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(FILES_PER_TABLE):
            pq.write_table(
                pa.Table.from_pylist(rows[part::FILES_PER_TABLE], table.schema),
                table_dir / f"{part}.parquet",
            )
