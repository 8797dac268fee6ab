"""Tests that many small files are coalesced into few read tasks. All records are synthetic."""

import pyarrow as pa

from rollbook.sources.csv_files import FileList
from rollbook.sources.feed import read_feed, get_rejections, get_staged_records
from tests.support import column, work_done


def test_read_feed_coalesces_small_files_into_few_tasks(spark, tmp_path):
    empty_path, *data_paths = paths = [tmp_path / f"feed_{i}.csv" for i in range(1_600)]
    empty_path.touch()
    for i, path in enumerate(data_paths, 1):
        path.write_text(f"FIRST NAME,LAST NAME,COMPANY EMAIL,LABEL\nBo,{i}")
    columns = {
        "file_id": range(len(paths)),
        "file_path": [path.name for path in paths],
        "location": [f"file:{path}" for path in paths],
    }
    with work_done(spark) as metrics:
        feed = read_feed(
            FileList(spark.createDataFrame(pa.table(columns)), [str(tmp_path)])
        )
        last_names = column(get_staged_records(feed), "last_name", by="file_id")
    assert last_names == {i: str(i) for i in range(1, len(paths))}
    assert column(get_rejections(feed), "reason", by="file_id") == {0: "empty"}
    assert 0 < metrics["tasks"] < 80
