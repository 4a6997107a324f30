"""Input tables, report sinks and shared storage."""

from ballotscope.sources.schemas import INPUTS
from ballotscope.sources.sinks import read_records, write_records
from ballotscope.sources.storage import checkpoint_dir, dataset_folder, report_root, snapshot
from ballotscope.sources.tables import Inputs, MissingInputError, input_row_counts, load_table

__all__ = [
    "INPUTS",
    "Inputs",
    "MissingInputError",
    "checkpoint_dir",
    "dataset_folder",
    "input_row_counts",
    "load_table",
    "read_records",
    "report_root",
    "snapshot",
    "write_records",
]
