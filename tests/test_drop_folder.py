"""Check that ingesting many small files takes few Spark tasks. All people are fictional."""

from rollbook.sources.ledger import Ledger
from rollbook.streaming.files import start_file_intake
from tests.support import column, create_ledger, work_done


def test_stream_does_not_launch_one_task_per_file(spark, tmp_path):
    ledger_path = create_ledger(spark, tmp_path, [])
    landing_dir = tmp_path / "drop"
    num_files = 800
    landing_dir.mkdir()
    for i in range(num_files):
        (landing_dir / f"feed_{i}.csv").write_text(
            f"FIRST NAME,LAST NAME,COMPANY EMAIL,LABEL\nBo,{i}"
        )
    with work_done(spark) as metrics:
        start_file_intake(
            spark, str(landing_dir), ledger_path, f"{tmp_path}/progress"
        ).awaitTermination()
    last_names = column(Ledger(spark, ledger_path).read(), "last_name").values()
    assert sorted(map(int, last_names)) == list(range(num_files))
    assert 0 < metrics["tasks"] < num_files / 2
