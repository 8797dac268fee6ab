"""Expected output columns for queries that have no reference SQL."""

from pyspark.sql import DataFrame

from rollbook.sources.tables import read_table

_IDENTITY_COLUMNS = "first_name last_name email label"
_INTAKE_COLUMNS = "batch_id warnings processed:date"
_ASSESSMENT_COLUMNS = "followup_due email_text actions"
_PREDICTION_COLUMNS = "row_id:bigint score:double actual:boolean"
_FILE_INTAKE_COLUMNS = (
    f"row_id:bigint {_IDENTITY_COLUMNS} department campus {_INTAKE_COLUMNS} email_local"
)
