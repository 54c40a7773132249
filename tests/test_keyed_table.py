"""Test KeyedTable upserts and versioning against a dict reference model."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from hemline import schema
from hemline.sources.keyed_table import KeyedTable

TABLE_SCHEMA = schema.struct_of(key=schema.STRING, value=schema.BIGINT)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "table"), TABLE_SCHEMA, ("key",), updates_per_snapshot=3
    )


def rows(table, **values):
    return table.spark.createDataFrame(list(values.items()), TABLE_SCHEMA)


def content(table, as_of=None):
    stored_rows = table.read(as_of).collect()
    assert len(stored_rows) == len(dict(stored_rows))
    return dict(stored_rows)


def test_upserts_deletes_and_snapshots(table):
    rng = random.Random(12)
    history = [{}]
    assert content(table) == {}
    for version in range(8):
        changes = {
            key: rng.randint(-2, 5) for key in rng.sample([None, "", *"abcd"], 3)
        }
        changes_df = table.spark.createDataFrame(list(changes.items()), TABLE_SCHEMA)
        table.upsert(changes_df, version, remove_if=col("value") < 0)
        merged = {**history[-1], **changes}
        history.append({key: value for key, value in merged.items() if value >= 0})
        assert content(table) == history[-1]
    assert content(table, as_of=4) == history[5]
    assert Path(table.superseded_folders()[-1]).name == "000000000006-changes"
    table.set_aside_superseded()
    assert table.versions() == [6, 7] and content(table) == history[-1]


def test_uncommitted_version_is_ignored_and_can_be_retried(table):
    table.replace(rows(table, a=1), 0)
    success_marker_option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    uncommitted_writer = rows(table, a=2, b=2).write.option(
        success_marker_option, False
    )
    uncommitted_writer.parquet(f"{table.path}/000000000001-changes")
    assert content(table) == {"a": 1} and table.next_version() == 1
    table.upsert(rows(table, a=3), 1)
    assert content(table) == {"a": 3}


def test_committed_version_cannot_be_overwritten(table):
    table.upsert(rows(table, a=1), 5)
    for version in (4, 5):
        with pytest.raises(ValueError, match="already at or past"):
            table.upsert(rows(table, a=2), version)
