"""Test the command-line interface for the corpus queries."""

import pytest

from hemline.llm.__main__ import QUERIES, main
from tests.compare import read_table


def test_writes_query_output_to_new_directory(spark, odd_dir, tmp_path):
    main(
        [
            "document_fingerprints",
            "--data",
            odd_dir,
            "--output",
            f"{tmp_path}/out.parquet",
        ]
    )
    texts = {row["doc_id"]: row["text"] for row in read_table(odd_dir, "documents")}
    rows, seen = read_table(str(tmp_path), "out"), {}
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            seen.setdefault(texts[row["doc_id"]], row["signatures"])
            == row["signatures"]
        )


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(query.__name__ in help_text for query in QUERIES)
