"""Both layouts of a table are found, by a local path and by one with a scheme."""

from __future__ import annotations

import pytest

from trialrecon.sources.tables import read_table


@pytest.mark.parametrize("scheme", ["", "file://"])
@pytest.mark.parametrize("name", ["units.parquet", "units"])
def test_a_table_is_a_file_or_a_folder_of_its_name(spark, tmp_path, scheme, name):
    spark.range(3).write.parquet(str(tmp_path / name))
    assert read_table(spark, f"{scheme}{tmp_path}", "units", "id").count() == 3
