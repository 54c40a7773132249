"""Test that mojibake is repaired and other text is unchanged, using synthetic encoding errors."""

from hemline.ingest.queries import repair_garbled_text
from hemline.ingest.sanitize import repair_mojibake, write_sanitized
from hemline.schema import TEXT_COLUMNS
from tests.compare import assert_same_rows, read_table
from tests.handmade import make_listing, edge_case_raw_listings, raw_frame


def to_mojibake(value):
    return value.encode("utf-8").decode("latin-1") if isinstance(value, str) else value


def restored(text):
    try:
        return text and text.encode("latin-1").decode("utf-8")
    except UnicodeError:
        return text


def test_mojibake_repair_round_trip(spark):
    original_rows = edge_case_raw_listings()
    corrupted_rows = [
        {name: to_mojibake(value) for name, value in row.items()}
        for row in original_rows
    ]
    expected = [[*row.values(), 0] for row in original_rows]
    for row in original_rows:
        expected.append(
            [*row.values(), sum(to_mojibake(value) != value for value in row.values())]
        )
    assert_same_rows(
        repair_mojibake(raw_frame(spark, original_rows + corrupted_rows)), expected
    )


def test_repair_runs_before_control_character_removal(spark, tmp_path):
    raw_df = raw_frame(spark, [make_listing("A", title=to_mojibake("Écru\u200b Tee"))])
    sanitized_df = write_sanitized(raw_df, str(tmp_path), repair=True)
    assert sanitized_df.select("title", "repaired_cells", "removed_chars").first() == (
        "Écru Tee",
        1,
        1,
    )


def test_repair_garbled_text(spark, data_dir):
    expected = []
    for row in read_table(data_dir, "raw_listings"):
        if count := sum(restored(row[name]) != row[name] for name in TEXT_COLUMNS):
            expected.append((row["_id"], row["upload_date"], count))
    repaired_df = repair_garbled_text(spark, data_dir)
    assert_same_rows(
        repaired_df.select("_id", "upload_date", "repaired_cells"), expected
    )
    assert repaired_df.where(
        "contains(title, 'Ã') OR contains(description, 'Ã')"
    ).isEmpty()
