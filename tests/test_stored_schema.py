"""Test how jobs handle schema drift in the stored bronze files."""

import logging

import pytest
from pyspark.sql.functions import lit

from hemline.cli import main
from hemline.jobs import layers
from hemline.lake import BY_LOAD
from hemline.operators.columns import ColumnError
from hemline.sources.sinks import replace_partitions
from tests.compare import assert_same_rows, data_files
from tests.handmade import bronze_frame, day, loaded


def write_bronze_partition(lake, load_day, transform):
    replace_partitions(
        transform(bronze_frame(lake.spark, [loaded("A", load_day)])),
        lake.bronze,
        BY_LOAD,
    )


@pytest.mark.parametrize(
    ("change", "fault"),
    [
        (
            lambda df: df.drop("selling_price_num"),
            "selling_price_num is missing in 2024-03-02",
        ),
        (lambda df: df.withColumn("pid", lit(7)), "pid is retyped in 2024-03-02"),
    ],
)
def test_breaking_schema_change_fails_quality_gate_and_silver(
    lake, tmp_path, capsys, change, fault
):
    write_bronze_partition(lake, 1, lambda df: df)
    layers.build_silver(lake)
    files_before = data_files(lake.silver)
    write_bronze_partition(lake, 2, change)
    with pytest.raises(ColumnError, match=fault):
        layers.build_silver(lake)
    assert data_files(lake.silver) == files_before
    gate_args = [
        "quality-gate",
        "--processed",
        lake.root,
        f"--results={tmp_path}/out",
        "--min-rows=1",
    ]
    assert main(gate_args) == 1 and fault in capsys.readouterr().err
    assert main([*gate_args, "--only", "2024-03-01"]) == 0


def test_silver_tolerates_optional_column_drift_and_keeps_extra_columns(lake, caplog):
    write_bronze_partition(
        lake, 1, lambda df: df.drop("images", "discount").withColumn("a.note", lit("x"))
    )
    retyped_columns = {"out_of_stock_bool": lit("true"), "a.note": lit(5)}
    write_bronze_partition(lake, 2, lambda df: df.withColumns(retyped_columns))
    with caplog.at_level(logging.INFO, "hemline"):
        layers.build_silver(lake)
    assert "a.note:string" in caplog.text and "out_of_stock_bool:string" in caplog.text
    silver_df = lake.spark.read.parquet(lake.silver)
    assert_same_rows(
        silver_df.select("ingestion_date", "images", "out_of_stock_bool", "`a.note`"),
        [(day(1), None, False, "x"), (day(2), None, True, "5")],
    )
