"""Check that archived files are extracted intact. All file contents are synthetic."""

from pathlib import Path

from rollbook.sources.archive import extract_archive
from tests.support import column, make_df


def test_extract_archive_writes_exactly_one_file_per_row(spark, tmp_path):
    texts = [None, "", "é,𠮷\r", *(f'a,b\r\n{i},"c\nd"' for i in range(40))]
    rows = [
        {"file_id": i, "file_path": "../f_1.csv", "csv_text": t}
        for i, t in enumerate(texts)
    ]
    output_dir = tmp_path / "drop [1] 5%20"
    expected = {}
    for _ in range(2):
        listing = extract_archive(make_df(spark, "feed_files", rows), str(output_dir))
        for i, location in column(listing.files, "location", by="file_id").items():
            expected[Path(location.removeprefix("file:"))] = (
                f"{texts[i] or ''}\n".encode()
            )
    assert len(expected) == 2 * len(texts)
    assert {path: path.read_bytes() for path in output_dir.iterdir()} == expected
