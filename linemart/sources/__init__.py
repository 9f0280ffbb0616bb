"""Reading the raw inputs and writing the mart's tables."""

from linemart.sources.sinks import (
    append_rows,
    overwrite_folder,
    overwrite_partitions,
    overwrite_table,
    read_stage,
)
from linemart.sources.tables import (
    InputSchemaError,
    input_load_check,
    load_inputs,
    scan_table,
    schema_conforms,
)

__all__ = [
    "InputSchemaError",
    "append_rows",
    "input_load_check",
    "load_inputs",
    "overwrite_folder",
    "overwrite_partitions",
    "overwrite_table",
    "read_stage",
    "scan_table",
    "schema_conforms",
]
