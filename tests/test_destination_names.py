"""Destination names read back from cell folders stay text."""

from __future__ import annotations

from streamland.sinks.cells import CELL_COLUMNS, read_cells, write_cells


def test_numeric_table_names_keep_their_zeros(spark, tmp_dir):
    cells = spark.createDataFrame([("shop", "007", "r", "f", "q", "v")], list(CELL_COLUMNS))
    write_cells(cells, f"{tmp_dir}/cells")
    assert [r.table_name for r in read_cells(spark, f"{tmp_dir}/cells").collect()] == ["007"]
