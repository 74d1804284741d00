"""CSV deliveries with mixed headers, and tables that stay readable while they are replaced.

All rows here are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tillwatch.sources.raw import read_csv_deliveries, read_raw_csv
from tillwatch.sources.versions import current_table, replace_table, superseded_versions

SHOP_FILES = {
    "one.csv": 'store_number,shop_name,region,format\n007,"Harbour\nStreet",North,Local\n12,"Quay ""Side"", east",,"  Superstore "\n',
    "two with space.csv": 'format,region,extra,shop_name,store_number\r\nLocal,"",x,\\back,1\r\nLocal,South,,"7",014\r\n',
    "three.csv": "shop_name,store_number,format,region\n",
    "empty.csv": "",
}
SHOPS = [
    ("007", "Harbour\nStreet", "North", "Local"),
    ("014", "7", "South", "Local"),
    ("1", "\\back", None, "Local"),
    ("12", 'Quay "Side", east', None, "  Superstore "),
]


def _folder(files: dict[str, str]) -> str:
    folder = tempfile.mkdtemp(prefix="deliveries-")
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", newline="") as out:
            out.write(text)
    return folder


def test_columns_bind_by_name_in_every_file(spark):
    folder = _folder(SHOP_FILES)
    assert sorted(map(tuple, read_csv_deliveries(spark, folder, "shop_dimensions").collect())) == SHOPS
    one = os.path.join(folder, "one.csv")
    assert read_csv_deliveries(spark, one, "shop_dimensions").count() == 2
    assert read_csv_deliveries(spark, _folder({"empty.csv": ""}), "shop_dimensions").count() == 0


def test_a_missing_column_names_the_file(spark):
    folder = _folder(SHOP_FILES | {"short.csv": "store_number,region,format\n1,North,Local\n"})
    with pytest.raises(ValueError, match="shop_name.*short.csv"):
        read_csv_deliveries(spark, folder, "shop_dimensions")


def _write_csv(df, folder, name, columns):
    df.select(*columns).write.options(header=True, escape='"').csv(os.path.join(folder, name))


def test_a_stopped_write_leaves_the_table_in_force(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="versions-"), "table")
    assert current_table(spark, path) is None
    first = replace_table(spark.range(5), path)
    failing = spark.range(100).select(F.when(F.col("id") == 70, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        replace_table(failing, path)
    assert current_table(spark, path).count() == 5 and superseded_versions(spark, path) == []
    # A table can be replaced by one that is made from it, and readers of the old version keep it.
    replace_table(current_table(spark, path).where("id > 1"), path)
    assert current_table(spark, path).count() == 3 and first.count() == 5
    assert len(superseded_versions(spark, path)) == 1


def test_one_header_for_all_files_still_reads_with_the_plain_reader(spark):
    path = os.path.join(_folder(SHOP_FILES), "one.csv")
    assert sorted(map(tuple, read_raw_csv(spark, path, "shop_dimensions", multiline=True).collect())) == [SHOPS[0], SHOPS[3]]
