"""Export and import the ledger as CSV worksheets that reviewers edit in a spreadsheet."""

from collections.abc import Collection

from pyspark.sql import (
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
    Window,
)
from pyspark.sql.functions import (
    col,
    concat,
    isnull,
    monotonically_increasing_id,
    row_number,
    size,
)

from rollbook.errors import InvalidInput
from rollbook.functions.cells import DateOrder, normalize_date_order
from rollbook.operators.ordering import with_file_order_row_number
from rollbook.operators.rows import fill_null_strings
from rollbook.schema import DATE_COLUMNS, WORKSHEET_HEADERS
from rollbook.sources.csv_files import FileList, field, get_header_names, read_files
from rollbook.sources.feed import header_to_column_name
from rollbook.sources.versioned import VersionedTable
from rollbook.storage.scratch import materialize

# A worksheet is limited to 1,048,576 rows, including the header.
MAX_SHEET_RECORDS = 1_048_575
MAX_CELL_CHARACTERS = 32_767

# Use LF line endings: with CRLF, Spark would also rewrite the line breaks inside cells.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class WorksheetExport(VersionedTable):
    """Versioned CSV exports of the ledger. Each export atomically replaces the previous one."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        records_per_file: int = MAX_SHEET_RECORDS,
    ):
        if not 1 <= records_per_file <= MAX_SHEET_RECORDS:
            raise ValueError(f"a worksheet holds 1 to {MAX_SHEET_RECORDS} records")
        super().__init__(spark, location)
        self._records_per_file = records_per_file

    def read_in_order(self) -> DataFrame:
        """Read the current export, numbering records across its files as `sheet_position`."""
        # Each file is read sequentially by one task, and no file exceeds MAX_SHEET_RECORDS.
        file_window = Window.partitionBy("_metadata.file_name").orderBy(
            monotonically_increasing_id()
        )
        index = row_number().over(file_window) - 1
        return fill_null_strings(
            with_file_order_row_number(self.read(), index, "sheet_position")
        )

    def sheet_of_rows(self) -> DataFrame:
        """Return each exported `row_id` with its file name as `sheet`."""
        return self.read().select("row_id", col("_metadata.file_name").alias("sheet"))

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format("csv").options(
            **_DIALECT, emptyValue="", maxRecordsPerFile=self._records_per_file
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("csv").options(
            **_DIALECT, multiLine=True, mode="FAILFAST"
        )


def get_sheet_headers(columns: Collection[str]) -> dict[str, str]:
    """Map each ledger column to its header in a manually maintained worksheet."""
    known_headers = {"row_id": "row_id"} | {
        column: header for header, column in WORKSHEET_HEADERS.items()
    }
    return {
        column: known_headers.get(column, column.upper().replace("_", " "))
        for column in columns
    }


def read_sheets(
    file_list: FileList,
    known_columns: Collection[str],
    date_order: DateOrder = DateOrder.YMD,
) -> DataFrame:
    """Read CSV worksheets as string columns, numbering rows across files as `sheet_row`.

    Headers not in `known_columns` or `WORKSHEET_HEADERS` become extra columns. Dates are
    normalized from `date_order` to year-month-day.

    Raises:
        InvalidInput: A file is empty or malformed. Skipping it would silently lose ledger rows.
    """
    is_malformed = isnull("header") | (size("fields") > size("header"))
    records = materialize(read_files(file_list).withColumn("damaged", is_malformed))
    if bad_record := records.filter("damaged").select("file_path", "record_no").first():
        raise InvalidInput(
            f"{bad_record.file_path} cannot be read at record {bad_record.record_no}"
        )

    headers_by_column: dict[str, list[str]] = {}
    for header in get_header_names(records):
        column = header if header in known_columns else WORKSHEET_HEADERS.get(header)
        headers_by_column.setdefault(
            column or header_to_column_name(header), []
        ).append(header)
    data_rows = records.filter(col("record_no") > 0)
    # Header spellings can vary across files. Each file uses one, and the others read as ''.
    sheet_rows = with_file_order_row_number(
        data_rows, col("record_no") - 1, "sheet_row", "file_id"
    ).select(
        "sheet_row",
        *(
            concat(*map(field, headers)).alias(column)
            for column, headers in headers_by_column.items()
        ),
    )
    iso_dates = {
        name: normalize_date_order(col(name), date_order)
        for name in DATE_COLUMNS
        if name in headers_by_column
    }
    return materialize(sheet_rows.withColumns(iso_dates))
