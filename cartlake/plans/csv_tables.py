"""Load arbitrary CSV files into a named table using a user-defined schema."""

from pyspark.sql.types import StructType

from cartlake.sources.files import Paths, Quoting, run_with_guarded_retry, read_csv
from cartlake.tables import Lake, SchemaMismatchError, Staged, Table
from cartlake.tables.versions import is_metadata_column, require_columns


def load_csv_table(
    lake: Lake,
    path: Paths,
    name: str,
    ddl: str,
    sep: str = ",",
    quoting: Quoting = "rfc4180",
) -> Table:
    """Overwrite the table ``namespace.name`` with data from CSV files and validate the stored schema.

    ``ddl`` defines the schema, e.g. "id string, area double". Fields map to columns by position, regardless of the
    file headers; see ``read_csv``. The namespace does not have to be a medallion layer.
    """
    table = lake.table(name)
    schema = StructType.fromDDL(ddl)
    if hidden_cols := [
        col_name for col_name in schema.names if is_metadata_column(col_name)
    ]:
        raise SchemaMismatchError(
            f"{name}: a leading underscore would hide the columns {hidden_cols} from readers"
        )

    def stage_csv(guarded: bool) -> Staged:
        return table.stage(
            read_csv(lake.spark.read, path, schema, sep, quoting, guarded=guarded)
        )

    table.replace(
        run_with_guarded_retry(stage_csv), source=path, sep=sep, quoting=quoting
    )
    require_columns(table.read().schema, schema, name)
    return table
