"""Jobs write what they report beside their result."""

import pytest

from loomkit.plans import kv


def _read(spark, path):
    return spark.read.parquet(str(path)).collect()


def test_row_count_of_the_table(spark, sf0001, tmp_path):
    rows = kv.kv_table_load(spark, sf0001, out_dir=str(tmp_path)).count()
    assert [r.n_rows for r in _read(spark, tmp_path / "row_count")] == [rows]
