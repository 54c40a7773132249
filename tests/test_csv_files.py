"""Test all readers of uploaded CSV files against Python's ``csv`` module.

The malformed files are synthetic test data.
"""

import csv
import gzip
import random
import re
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from hemline.catalog.landing import FILE_COLUMN, register_landing
from hemline.catalog.queries import discover_raw_schema, register_landing_folder
from hemline.functions import csv_syntax, encodings
from hemline.ingest import queries
from hemline.ingest.deliveries import repeated_files
from hemline.ingest.quarantine import quarantine_records
from hemline.ingest.raw import RawSource
from hemline.ingest.recode import recode_to_utf8
from hemline.jobs.queries import raw_to_bronze, recoded_folder_to_bronze
from hemline.operators.columns import ColumnError
from hemline.runtime import session_settings
from hemline.schema import BRONZE, REQUIRED_COLUMNS, TEXT_COLUMNS
from hemline.sources.tables import raw_files
from hemline.sources.uploads import (
    WHOLE_FILE_BYTES,
    read_folder_uploads,
    read_table_uploads,
)
from hemline.streaming.queries import stream_csv_ingest
from tests import handmade
from tests.compare import assert_same_rows, read_table
from tests.plain_python import (
    row_to_dict,
    csv_rows,
    ends_inside_quotes,
    header_and_rows,
    instant,
    number,
)


def parse_raw_files(data_dir):
    return [
        (file, *header_and_rows(file["content"]))
        for file in read_table(data_dir, "raw_files")
    ]


def is_valid_header(header):
    return len(set(header)) == len(header) and set(header) >= set(REQUIRED_COLUMNS)


def typed(record):
    for name in ("actual_price", "selling_price", "average_rating"):
        record[f"{name}_num"] = number(record[name])
    out_of_stock = record["out_of_stock"]
    record["out_of_stock_bool"] = out_of_stock and out_of_stock.lower() in {
        "true",
        "1",
        "yes",
        "y",
    }
    return {**record, "crawled_ts": instant(record["crawled_at"])}


def read_valid_records(data_dir):
    """Yield (typed record, source file) pairs from files that pass bronze header validation."""
    for file, header, rows in parse_raw_files(data_dir):
        if is_valid_header(header):
            yield from (
                (typed(row_to_dict(header, row, TEXT_COLUMNS)), file) for row in rows
            )


def build_expected_bronze_rows(records):
    def recency_key(record):
        return [
            (record[name] is not None, record[name])
            for name in ("crawled_ts", *TEXT_COLUMNS)
        ]

    latest_by_pid = {
        record["pid"]: record for record in sorted(records, key=recency_key)
    }
    bronze_records = (
        {**record, "ingestion_date": handmade.day(11)}
        for record in latest_by_pid.values()
    )
    return [[record[name] for name in BRONZE.names] for record in bronze_records]


def generate_random_csv_files(count, length=400):
    rng = random.Random(7)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        "a",
        "é",
        " ",
        "\\",
        ',"',
        '",',
    ]
    texts = ("".join(rng.choices(tokens, k=length)) for _ in range(count))
    return [f"h,{text}z".encode("latin-1") for text in texts]


def create_raw_files_df(spark, files):
    return spark.createDataFrame(handmade.arrow_table("raw_files", files))


def collect_cells_by_file(uploads):
    fields_df = uploads.records().select(
        "file_name", "record_no", csv_syntax.split_fields("record")
    )
    rows_by_file = defaultdict(list)
    for name, record_no, row in sorted(fields_df.collect()):
        assert record_no == len(rows_by_file[Path(name).name]) and "" not in row
        rows_by_file[Path(name).name].append([cell or "" for cell in row])
    return rows_by_file


@pytest.mark.parametrize(
    "whole_file_bytes", [WHOLE_FILE_BYTES, 0], ids=["whole", "sliced"]
)
def test_parser_matches_csv_module_on_random_input(spark, whole_file_bytes):
    files = handmade.packed(
        generate_random_csv_files(60) + generate_random_csv_files(5, length=20_000)
    )
    uploads = read_table_uploads(
        create_raw_files_df(spark, files), whole_file_bytes=whole_file_bytes
    )
    expected = {file["file_name"]: csv_rows(file["content"]) for file in files}
    assert collect_cells_by_file(uploads) == expected


def test_large_packed_file_is_parsed_across_partitions(spark):
    files = handmade.packed([b"pid,title\n" + b'A,"two\nlines"\n' * 100_000])
    cells_df = read_table_uploads(
        create_raw_files_df(spark, files), whole_file_bytes=2**20
    ).cells(["title"])
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = [
            row["count"]
            for row in cells_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 25_000


@pytest.mark.parametrize(
    ("encoding", "title"),
    [("cp1252", "“Café” – 5 €"), ("iso-8859-15", "Œillet €"), ("koi8-r", "Шарф")],
)
def test_reads_single_byte_encodings(spark, encoding, title):
    files = handmade.packed([handmade.csv_bytes([{"title": title}], encoding=encoding)])
    uploads = read_table_uploads(create_raw_files_df(spark, files), encoding)
    assert uploads.cells(["title"]).collect() == [(title,)]


@pytest.mark.parametrize("encoding", ["utf-16", "shift_jis", "cp500"])
def test_rejects_encodings_not_splittable_on_line_feeds(spark, encoding):
    with pytest.raises(ValueError, match=encoding):
        read_table_uploads(create_raw_files_df(spark, []), encoding)


def test_large_cell_is_not_truncated(spark):
    description = 'one "line", then\n' * 100_000
    files = handmade.packed(
        [handmade.csv_bytes([{"description": description, "url": "after"}])]
    )
    uploads = read_table_uploads(create_raw_files_df(spark, files))
    assert uploads.cells(["description", "url"]).collect() == [(description, "after")]


@pytest.mark.parametrize(("length", "block_bytes"), [(400, "64"), (20_000, "9000")])
def test_splitting_files_into_blocks_preserves_records(
    spark, tmp_path, length, block_bytes
):
    contents = {
        f"{i}.csv": content
        for i, content in enumerate(generate_random_csv_files(6, length))
    }
    contents["long-header.csv"] = b'\n\na,"b\nc"\n1,2\n'
    contents["long-cell.csv"] = b'a,b\n1,"' + b"line\n\n" * 200 + b'"\n2,3\n'
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        uploads = read_folder_uploads(spark, str(tmp_path), whole_file_bytes=0)
        assert collect_cells_by_file(uploads) == {
            name: csv_rows(data) for name, data in contents.items()
        }
        headers = {
            Path(file.file_name).name: file.header for file in uploads.files.collect()
        }
    assert headers == {
        name: header_and_rows(data)[0] for name, data in contents.items()
    }


@pytest.mark.parametrize(
    "encoding", [encodings.LATIN_1, encodings.UTF_8, encodings.DETECT]
)
def test_folder_reader_matches_table_reader_on_small_large_and_compressed_files(
    spark, odd_dir, tmp_path, encoding
):
    (tmp_path / "nested").mkdir()
    for i, content in enumerate(handmade.edge_case_files()):
        if i % 3:
            (tmp_path / f"{i}.csv").write_bytes(content)
        else:
            (tmp_path / "nested" / f"{i}.csv.gz").write_bytes(gzip.compress(content))
    metadata_columns = ["encoding", "header", "record_no"]
    table_df = read_table_uploads(raw_files(spark, odd_dir), encoding).cells(
        TEXT_COLUMNS, metadata_columns
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        folder_uploads = read_folder_uploads(
            spark, str(tmp_path), encoding, whole_file_bytes=5_000
        )
        assert_same_rows(folder_uploads.cells(TEXT_COLUMNS, metadata_columns), table_df)


def test_raw_to_bronze(spark, data_dir):
    bronze_df = raw_to_bronze(spark, data_dir)
    assert bronze_df.schema == BRONZE
    assert_same_rows(
        bronze_df,
        build_expected_bronze_rows(
            record for record, _ in read_valid_records(data_dir)
        ),
    )


def test_recoded_folder_to_bronze(spark, data_dir):
    expected = build_expected_bronze_rows(
        map(typed, read_normalized_records(data_dir, TEXT_COLUMNS, REQUIRED_COLUMNS))
    )
    assert_same_rows(recoded_folder_to_bronze(spark, data_dir), expected)


def test_header_layout_history(spark, data_dir):
    dates_by_header = defaultdict(list)
    for file, header, _ in parse_raw_files(data_dir):
        dates_by_header[tuple(header)].append(file["uploaded_at"].date())
    expected = [
        (",".join(header), is_valid_header(header), len(dates), min(dates), max(dates))
        for header, dates in dates_by_header.items()
    ]
    assert_same_rows(queries.header_layout_history(spark, data_dir), expected)


def test_repeated_upload_audit(spark, data_dir):
    files_by_content = defaultdict(list)
    for file, header, _ in parse_raw_files(data_dir):
        if header:
            text = repr(csv_rows(file["content"]))
            files_by_content[text].append(
                (file["uploaded_at"], file["file_id"], file["file_name"])
            )
    expected = [
        (file_id, name, uploaded_at, min(files)[-1], len(files))
        for files in files_by_content.values()
        for uploaded_at, file_id, name in sorted(files)[1:]
    ]
    assert_same_rows(queries.repeated_upload_audit(spark, data_dir), expected)


def test_chunked_files_are_duplicates_only_if_all_chunks_match_in_order(spark):
    head, chunk_a, chunk_b = (
        line * csv_syntax.RECORDS_PER_CHUNK for line in (b"pid\n", b"A\n", b"B\n")
    )
    contents = [
        head + chunk_a + chunk_b,
        head + chunk_b + chunk_a,
        head + chunk_a + chunk_a,
        head,
        head + chunk_a + chunk_b,
    ]
    uploads = read_table_uploads(
        create_raw_files_df(spark, handmade.packed(contents)), whole_file_bytes=0
    )
    duplicates_df = repeated_files(uploads).select("file_name", "original_name")
    assert duplicates_df.collect() == [("upload-4.csv", "upload-0.csv")]


@pytest.mark.parametrize(
    "whole_file_bytes", [WHOLE_FILE_BYTES, 0], ids=["whole", "sliced"]
)
def test_detects_duplicate_files_regardless_of_size_and_compression(
    spark, tmp_path, whole_file_bytes
):
    content = b"pid\n" + b"".join(b"P%d\n" % i for i in range(700))
    variants = {
        "a.csv": content,
        "b.csv": b"\n" + content,
        "c.csv.gz": gzip.compress(content),
    }
    for name, data in {**variants, "other.csv": content + b"Q"}.items():
        (tmp_path / name).write_bytes(data)
    uploads = read_folder_uploads(
        spark, str(tmp_path), whole_file_bytes=whole_file_bytes
    )
    assert [row.copies for row in repeated_files(uploads).collect()] == [3, 3]


def test_stream_csv_ingest(spark, data_dir):
    columns = ["pid", "brand", "selling_price_num", "crawled_ts"]
    expected = [
        (
            file["file_id"],
            file["uploaded_at"].date(),
            *(record[name] for name in columns),
        )
        for record, file in read_valid_records(data_dir)
    ]
    assert_same_rows(stream_csv_ingest(spark, data_dir), expected)


def test_validate_csv_headers(spark, data_dir):
    expected = []
    for file, header, _ in parse_raw_files(data_dir):
        missing = set(REQUIRED_COLUMNS) - set(header)
        duplicates = {name for name in header if header.count(name) > 1}
        unknown = set(header) - set(TEXT_COLUMNS)
        column_lists = [
            ",".join(sorted(names)) for names in (missing, unknown, duplicates)
        ]
        expected.append(
            (
                file["file_id"],
                len(header),
                *column_lists,
                not missing and not duplicates,
            )
        )
    assert_same_rows(queries.validate_csv_headers(spark, data_dir), expected)


def test_quarantine_malformed_records(spark, data_dir):
    expected = []
    for file, header, rows in parse_raw_files(data_dir):
        for record_no, row in enumerate(rows, start=1):
            record_info = (file["file_id"], record_no, len(header), len(row))
            if record_no == len(rows) and ends_inside_quotes(file["content"]):
                expected.append((*record_info, "open_quote"))
            elif len(row) != len(header):
                expected.append(
                    (*record_info, "too_few" if len(row) < len(header) else "too_many")
                )
    assert_same_rows(queries.quarantine_malformed_records(spark, data_dir), expected)


def test_every_record_is_either_valid_or_quarantined(spark, odd_dir, tmp_path):
    quarantined_df = quarantine_records(
        read_table_uploads(raw_files(spark, odd_dir)), str(tmp_path)
    )
    valid_df = spark.read.parquet(str(tmp_path / "records" / "verdict=sound"))
    uploaded_count = sum(len(rows) for _, _, rows in parse_raw_files(odd_dir))
    assert valid_df.count() + quarantined_df.count() == uploaded_count
    assert "only,three,cells" in {row.record for row in quarantined_df.collect()}


def test_read_mixed_encoding_csv(spark, data_dir):
    columns = ["pid", "title", "brand", "category", "selling_price", "description"]
    expected = []
    for file in read_table(data_dir, "raw_files"):
        is_utf8 = file["content"].decode("utf-8", "ignore").encode() == file["content"]
        encoding = "UTF-8" if is_utf8 else "ISO-8859-1"
        header, rows = header_and_rows(file["content"], encoding)
        for row in rows:
            expected.append(
                (file["file_id"], encoding, *row_to_dict(header, row, columns).values())
            )
    assert_same_rows(queries.read_mixed_encoding_csv(spark, data_dir), expected)


def read_normalized_records(data_dir, columns, required=()):
    for _, header, rows in parse_raw_files(data_dir):
        header = [name.replace(" ", "_") for name in header]
        if len(set(header)) == len(header) and set(header) >= set(required):
            yield from (row_to_dict(header, row, columns) for row in rows)


def test_recode_csv_to_utf8(spark, data_dir):
    expected = read_normalized_records(data_dir, TEXT_COLUMNS)
    assert_same_rows(queries.recode_csv_to_utf8(spark, data_dir), expected)


def test_recoded_files_are_standard_csv_with_all_columns(spark, odd_dir, tmp_path):
    recode_to_utf8(read_table_uploads(raw_files(spark, odd_dir)), str(tmp_path))
    columns = [*TEXT_COLUMNS, "row_no", "ship.weight", "sponsored", ""]
    output_rows, column_counts = [], set()
    for part_file in (tmp_path / "listings").glob("*/*.csv"):
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            rows = list(csv.DictReader(csv_file))
        output_rows += [[row.get(name) or None for name in columns] for row in rows]
        column_counts |= set(map(len, rows))
    assert min(column_counts) == len(TEXT_COLUMNS) < max(column_counts)
    assert_same_rows(output_rows, read_normalized_records(odd_dir, columns))
    skipped_df = spark.read.parquet(str(tmp_path / "skipped_files"))
    assert_same_rows(
        skipped_df.select("file_name", "repeated_columns"),
        [("upload-9.csv", "pid,url")],
    )


def test_recoding_reports_files_missing_required_columns(spark, tmp_path):
    files = handmade.packed([b"Crawled At\nnow\n", b"Pid,Crawled At\nA,now\n"])
    uploads = read_table_uploads(create_raw_files_df(spark, files))
    recoded_df = recode_to_utf8(uploads, str(tmp_path), required=["pid", "crawled_at"])
    assert recoded_df.select("pid", "crawled_at").collect() == [("A", "now")]
    skipped_df = spark.read.parquet(str(tmp_path / "skipped_files"))
    assert skipped_df.select("file_name", "missing_required").collect() == [
        ("upload-0.csv", "pid")
    ]


def test_recoding_handles_many_distinct_column_names(spark, tmp_path):
    headers = [[f"c{file_no}_{i}" for i in range(500)] for file_no in range(50)]
    files = handmade.packed(
        f"pid,{','.join(names)}\n".encode() * 2 for names in headers
    )
    assert (
        recode_to_utf8(
            read_table_uploads(create_raw_files_df(spark, files)), str(tmp_path)
        ).count()
        == 50
    )
    outputs = [
        csv_rows(part_file.read_bytes())
        for part_file in tmp_path.glob("listings/*/*.csv")
    ]
    assert all(
        header[17:] == record[17:] and len(header) == 517 for header, record in outputs
    )
    assert len({name for header, _ in outputs for name in header[17:]}) == 25_000


def cleaned(cell):
    while cell and not cell.isascii():
        try:
            cell = cell.encode("latin-1").decode()
        except UnicodeError:
            break
    nonprintable_pattern = (
        "[\x00-\x08\x0b\x0c\x0e-\x1f\x7f-\x9f\u200b-\u200d\ufeff\ufffd]"
    )
    return re.sub(nonprintable_pattern, "", cell or "") or None


def test_clean_and_recode_csv(spark, data_dir):
    expected = (
        list(map(cleaned, row.values()))
        for row in read_normalized_records(data_dir, TEXT_COLUMNS)
    )
    assert_same_rows(queries.clean_and_recode_csv(spark, data_dir), expected)


def test_cleaning_repairs_nested_mojibake_in_every_column(spark, tmp_path):
    content = "title,note\n é₹\u200b ,é\x01\n".encode()
    for _ in range(5):
        content = content.decode("latin-1").encode()
    uploads = read_table_uploads(create_raw_files_df(spark, handmade.packed([content])))
    assert recode_to_utf8(uploads, str(tmp_path), clean=True).first().title == " é₹ "
    [part_file] = tmp_path.glob("listings/*/*.csv")
    assert [row[-1] for row in csv_rows(part_file.read_bytes(), "utf-8")] == [
        "note",
        "é",
    ]


def test_register_landing_folder(spark, data_dir):
    rows_by_category = defaultdict(list)
    for file, header, rows in parse_raw_files(data_dir):
        for cells in (row_to_dict(header, row, filter(None, header)) for row in rows):
            num_non_null = sum(cell is not None for cell in cells.values())
            rows_by_category[cells.get("category")].append(
                (file["file_id"], cells.get("pid"), num_non_null)
            )
    expected = []
    for category, rows in rows_by_category.items():
        file_ids, pids, num_non_null = zip(*rows)
        expected.append(
            (
                category,
                len(rows),
                len({*file_ids}),
                len({*pids} - {None}),
                sum(num_non_null),
            )
        )
    assert_same_rows(register_landing_folder(spark, data_dir), expected)


def test_landing_view_reflects_folder_without_modifying_files(spark, tmp_path):
    def register_and_read_view():
        view = spark.table(register_landing(spark, RawSource(str(tmp_path)), "landed"))
        return view.columns, sorted(row[1:] for row in view.fillna("-").collect())

    (tmp_path / "a.csv").write_bytes(b'PID, Title ,pid\nA,"Caf\xe9\n""x""",B\n')
    assert (
        register_and_read_view()
        == register_and_read_view()
        == ([FILE_COLUMN, "pid", "title"], [("A", 'Café\n"x"')])
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(b"it's.a `${env:HOME},pid\r\n1,C,surplus")
    )
    columns, rows = register_and_read_view()
    assert columns == [FILE_COLUMN, "it's.a `${env:home}", "pid", "title"]
    assert rows == [("-", "A", 'Café\n"x"'), ("1", "C", "-")]
    assert sorted(file.name for file in tmp_path.iterdir()) == ["a.csv", "b.csv.gz"]


def test_discover_raw_schema(spark, data_dir):
    files_by_column = defaultdict(set)
    values_by_column = defaultdict(list)
    for file, header, rows in parse_raw_files(data_dir):
        for i, name in enumerate(header):
            files_by_column[name].add(file["file_id"])
            values_by_column[name] += [
                row[i] for row in rows if i < len(row) and row[i]
            ]
    type_patterns = {
        "bigint": r"-?\d{1,18}",
        "double": r"-?\d+(\.\d+)?",
        "boolean": "true|false",
    }
    expected = []
    for name, values in values_by_column.items():
        matching_types = [
            data_type
            for data_type, pattern in type_patterns.items()
            if values
            and all(
                re.fullmatch(pattern, value, re.ASCII | re.IGNORECASE)
                for value in values
            )
        ]
        expected.append(
            (
                name,
                len(files_by_column[name]),
                len(values),
                [*matching_types, "string"][0],
            )
        )
    assert_same_rows(discover_raw_schema(spark, data_dir), expected)


def test_uniform_csv_is_normalised_and_rejects_mismatched_header(spark, tmp_path):
    header = [" PID ", *REQUIRED_COLUMNS[1:], "Brand", "unknown"]
    padded_listing = handmade.make_listing("A", brand=" Café ")
    (tmp_path / "a.csv").write_bytes(handmade.csv_bytes([padded_listing], header))
    source = RawSource(str(tmp_path), "uniform-csv")
    listings_df = source.read(spark).listings
    assert listings_df.columns == [*TEXT_COLUMNS, "upload_date"]
    assert listings_df.select("pid", "brand", "title").collect() == [
        ("A", " Café ", None)
    ]
    (tmp_path / "b.csv").write_bytes(
        handmade.csv_bytes([handmade.make_listing("B")], header[::-1])
    )
    with pytest.raises(Exception, match="header does not conform"):
        source.read(spark).listings.collect()


def test_matches_native_spark_reader_on_well_formed_files(spark, tmp_path):
    records = [
        handmade.make_listing(pid, description='Café, "two"\nlines\\') for pid in "AB"
    ]
    (tmp_path / "a.csv").write_bytes(handmade.csv_bytes(records))
    native, custom = (
        RawSource(str(tmp_path), raw_format).read(spark)
        for raw_format in ("multiline-csv", "csv")
    )
    assert custom.listings.count() == 2
    assert_same_rows(native.listings, custom.listings)


def test_rejects_table_missing_required_column(spark, tmp_path):
    incomplete_df = handmade.raw_frame(spark, [handmade.make_listing("A")]).drop(
        "crawled_at"
    )
    incomplete_df.write.parquet(f"{tmp_path}/raw")
    with pytest.raises(ColumnError, match="crawled_at"):
        RawSource(f"{tmp_path}/raw", "table").read(spark)
