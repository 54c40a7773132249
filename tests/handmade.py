"""Builders for small test tables. All data, including the corrupted text, is synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hemline import schema

TABLES = {
    "raw_listings": schema.RAW_LISTINGS,
    "raw_files": schema.RAW_FILES,
    "bronze_listings": schema.BRONZE,
}

_PRICES = [
    "2,999",
    "₹799",
    "Rs. 1,299",
    "-5",
    "2e3",
    "0",
    "N/A",
    "1.2.3",
    ".",
    "5.",
    "１２３",
    "+40",
]

EDGE_CASE_VALUES = {
    "_id": ["a", "b", "B", "é", "\U0001f9f5", "\uff5e"],
    "pid": [
        *(f"P{number}" for number in range(24)),
        *"ABCDEFGHIJKLMNOPQRST",
        "p1",
        " P1",
        "P1 ",
    ],
    "title": [
        "Navy Plain Cotton Tee for Men",
        "NAVY PLAIN COTTON TEE FOR MEN",
        "Navy\u200b Striped Cotton Tee for Men, Set of 2",
        "Écru Plain Linen Tee",
        "Plain Tee",
        "Tee",
        "\x00\x1f\x85\ufffd",
        "#1, !!!",
    ],
    "brand": [
        "Acme",
        " acme ",
        "ACME\t",
        "Acme\xa0",
        "Élite",
        "élites",
        "Elite",
        "lite",
        "  ",
        "&",
    ],
    "category": ["Tops", "tops ", "TOPS", "Bags, Cases", "Élan"],
    "sub_category": ["Tees", " tees", "Totes"],
    "actual_price": _PRICES,
    "selling_price": [*_PRICES, "1000", "800", "801"],
    "description": [
        'Say "hi", then\nleave',
        "back\\slash\\",
        "a\r\nb",
        "lone\rreturn",
        '"',
        " ",
    ],
    "discount": [
        "57% off",
        "57 % OFF",
        "Up to 57.5% off",
        "Save 200",
        "Buy 2: 5% off, 9% more",
        "%",
    ],
    "average_rating": ["3.9", "4", "5", "3.9/5", "3,9", "7.5", "New"],
    "out_of_stock": ["True", "false", "1", "Y", " true ", "sold out"],
    "seller": ["Depot", "depot ", "Mart", "Outlet"],
    "product_details": [
        '[{"Fit": "Slim"}, {"Fabric": " Cotton "}, {"Fit": "Boxy"}]',
        "[{'Fit': 'slim', 'Colour': 'Écru'}]",
        '{"Fit": "Slim", "Fit": "Wide", "": "x", "fit": ""}',
        '{"Size":{"cm":40,"tags":["a",1]},"Lined":true,"Trim":null,"Pieces":2}',
        '{"Fabric": "Cr\\u00eape"} and more',
        '[{"Fit": "Slim"}, {"Fab',
        '[{"Fit": "Slim"}, 3]',
        '[{"Fit": "Slim"}, null]',
        '[{}, {"Fit": "Slim"}]',
        "[]",
        "{}",
        "plain text",
        "  ",
    ],
    "crawled_at": [
        "03/03/2024, 23:59:59",
        "04/03/2024, 00:00:00",
        "04/03/2024, 20:30:13",
        "09/03/2024, 20:45:00",
        "31/12/1969, 23:30:00",
        "30/02/2024, 10:00:00",
        "4/3/2024, 20:30:13",
        "04/03/2024, 20:30:13 ",
        "2024-03-04T20:30:13",
    ],
    "url": ["https://shop.example/a", "https://shop.example/b"],
    "images": [
        *(
            f'["https://img.example/{n}.jpg", "https://img.example/{n + 1}.jpg"]'
            for n in range(30)
        ),
        "['https://img.example/3.jpg']",
        "[http://img.example/x.jpg http://img.example/x.jpg]",
        "no photo",
    ],
}

_STORED_PRICES = [
    None,
    0.0,
    0.799,
    100.0,
    100.0,
    500.0,
    501.0,
    999.0,
    1234.565,
    99799.0,
    3.1e17,
]


def day(number: int) -> date:
    """Return the given day of March 2024."""
    return date(2024, 3, number)


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def make_listing(pid: str | None, **cells) -> dict:
    """Build a valid raw record, with optional field overrides."""
    defaults = {
        "brand": "Acme",
        "category": "Tops",
        "actual_price": "1,000",
        "selling_price": "800",
        "average_rating": "4.0",
        "out_of_stock": "false",
        "crawled_at": "01/03/2024, 10:00:00",
        "upload_date": day(4),
    }
    return {**defaults, "pid": pid, **cells}


def loaded(pid: str | None, ingestion_day: int, **cells) -> dict:
    """Build a valid bronze row ingested on a day in March 2024, with optional field overrides."""
    defaults = {
        "brand": "Acme",
        "category": "Tops",
        "sub_category": "Tees",
        "actual_price_num": 1000.0,
        "selling_price_num": 800.0,
        "average_rating_num": 4.0,
        "out_of_stock_bool": False,
    }
    return {**defaults, "pid": pid, "ingestion_date": day(ingestion_day), **cells}


def arrow_table(table: str, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table]))


def raw_frame(spark, rows):
    return spark.createDataFrame(arrow_table("raw_listings", rows))


def bronze_frame(spark, rows):
    return spark.createDataFrame(arrow_table("bronze_listings", rows))


def csv_bytes(
    rows, header=schema.TEXT_COLUMNS, encoding="latin-1", line_end="\n"
) -> bytes:
    """Serialize raw records as CSV. Header names match fields ignoring case and padding."""
    lines = []
    for cells in [
        header,
        *([row.get(name.strip().lower()) for name in header] for row in rows),
    ]:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\r\n").writerow(cells)
        lines.append(buffer.getvalue().removesuffix("\r\n") + line_end)
    return "".join(lines).encode(encoding, "replace")


def packed(contents) -> list[dict]:
    """Build ``raw_files`` rows from file contents, with upload times seven hours apart."""
    return [
        {
            "file_id": file_id,
            "file_name": f"upload-{file_id}.csv",
            "uploaded_at": utc(2024, 3, 4, 23) + timedelta(hours=7 * file_id),
            "content": content,
        }
        for file_id, content in enumerate(contents)
    ]


def write_tables(folder: Path, **rows_by_table) -> str:
    """Write the given rows to a data directory. Omitted tables are written empty."""
    for table in TABLES:
        pq.write_table(
            arrow_table(table, rows_by_table.get(table, [])),
            folder / f"{table}.parquet",
        )
    return str(folder)


def _edge_case_records(rng: random.Random, count: int) -> list[dict]:
    return [
        {
            name: rng.choice([*values, None, ""])
            for name, values in EDGE_CASE_VALUES.items()
        }
        for _ in range(count)
    ]


def edge_case_raw_listings() -> list[dict]:
    rng = random.Random(1)
    records = _edge_case_records(rng, 400)
    near_duplicates = [
        {**record, "images": rng.choice([None, "", "z"])} for record in records[:150]
    ]
    return [
        {**record, "upload_date": day(rng.choice([4, 5, 7]))}
        for record in records + near_duplicates + records[100:250]
    ]


def edge_case_bronze_listings() -> list[dict]:
    rng = random.Random(2)
    rows_by_key = {}
    for record in _edge_case_records(rng, 420):
        ingestion_date = day(rng.choice([1, 2, 4, 8, 9, 11, 15]))
        rows_by_key[record["pid"], ingestion_date] = {
            **record,
            "average_rating_num": rng.choice([None, -1.0, 0.0, 3.9, 4.1, 5.0, 7.5]),
            "out_of_stock_bool": rng.choice([None, True, True, False]),
            "crawled_ts": rng.choice([None, utc(2024, 3, 1), utc(2024, 3, 9, 20, 45)]),
            "actual_price_num": rng.choice([None, 0.0, 999.0, 999.0, 999.0, 2999.0]),
            "selling_price_num": rng.choice(_STORED_PRICES),
            "ingestion_date": ingestion_date,
        }
    unchanged_rows = [
        loaded("STEADY", ingestion_day, category="Flat", selling_price_num=None)
        for ingestion_day in (1, 2, 8)
    ]
    return [*rows_by_key.values(), *unchanged_rows, loaded(None, 12, category="Lone")]


def edge_case_files() -> list[bytes]:
    rng = random.Random(3)
    columns = list(schema.TEXT_COLUMNS)

    def make_csv(header=columns, **csv_options) -> bytes:
        return csv_bytes(_edge_case_records(rng, 25), header, **csv_options)

    default_csv = make_csv()
    extra_columns_csv = (
        "pid,Row No,ship.weight,Sponsored,huge,\n"
        "A,1,1.5,true,1234567890123456789,\n"
        "B,-2,3,FALSE,1,x"
    )
    return [
        default_csv,
        default_csv,
        make_csv(line_end="\r\n"),
        make_csv(encoding="utf-8"),
        make_csv(sorted(columns), encoding="utf-8-sig"),
        make_csv([f" {name.upper()} " for name in columns]),
        make_csv([name.replace("_", " ") for name in columns]),
        make_csv(list(schema.REQUIRED_COLUMNS)),
        make_csv([name for name in columns if name != "crawled_at"]),
        make_csv([*columns, "PID", "pid", "url"]),
        b"\n\r\n" + make_csv().replace(b"images\n", b"images\n\n\r\n"),
        make_csv() + make_csv(),
        make_csv()
        + b'only,three,cells\n \n""\n'
        + b"," * 20
        + b'\nx,5" heel,"a"b,c""d\n',
        make_csv() + b'x,CUT,"never closed, \n""so it runs on',
        make_csv().rstrip(b"\n"),
        extra_columns_csv.encode(),
        csv_bytes([]),
        b'pid,"title\nA,B\n',
        b"\xef\xbb\xbf",
        b"",
    ]


def write_edge_case_tables(folder: Path) -> str:
    return write_tables(
        folder,
        raw_listings=edge_case_raw_listings(),
        raw_files=packed(edge_case_files()),
        bronze_listings=edge_case_bronze_listings(),
    )
