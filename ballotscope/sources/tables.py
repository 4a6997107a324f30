"""Reading the input tables.

A table is read from ``<data_dir>/<name>.parquet`` (a file or a folder of
part files) or, when no folder is given, from the session catalog. Columns
are selected and cast to the declared schema right above the scan, so
Catalyst still prunes columns and pushes filters into the Parquet reader.
A missing table or column raises instead of silently reading NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotscope.sources import schemas


class MissingInputError(ValueError):
    """An input table or one of its declared columns is absent."""


def table_path(data_dir: str, name: str) -> str:
    """Location of a table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str | None, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one input with its declared types.

    ``schema`` defaults to the declared schema of ``name``; comparison tables
    named by the cycle settings pass the shape they must have.
    """
    schema = schema or (schemas.INPUTS | schemas.EXTRA_INPUTS).get(name)
    if schema is None:
        raise MissingInputError(f"no declared schema for table {name!r}")
    try:
        raw = spark.table(name) if data_dir is None else spark.read.parquet(table_path(data_dir, name))
    except Exception as exc:  # AnalysisException: path or table not found
        raise MissingInputError(f"cannot read table {name!r}: {exc}") from exc
    present = set(raw.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingInputError(f"table {name!r} lacks column(s) {', '.join(missing)}")
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Inputs:
    """The input tables of one reporting run, read lazily and once each."""

    def __init__(self, spark: SparkSession, data_dir: str | None):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = load_table(self.spark, self.data_dir, name, schema)
        return self._frames[name]

    def comparison(self, source: str, shape: str) -> DataFrame:
        """A comparison table named by the cycle settings, read with the shape ``shape``."""
        return self.table(source, schemas.COMPARISON_SCHEMAS[shape])

    @property
    def ballots(self) -> DataFrame:
        return self.table("ballots")

    @property
    def voters(self) -> DataFrame:
        return self.table("voters")

    @property
    def localities(self) -> DataFrame:
        return self.table("localities")

    @property
    def cycles(self) -> DataFrame:
        return self.table("cycles")

    @property
    def history_base(self) -> DataFrame:
        return self.table("history_base")

    @property
    def history_extra(self) -> DataFrame:
        return self.table("history_extra")

    @property
    def ballots_prior(self) -> DataFrame:
        return self.table("ballots_prior")


def input_row_counts(inputs: Inputs, names: tuple[str, ...] | None = None) -> DataFrame:
    """One row per input table: TableName and Rows read, exact repeats included.

    Each table is counted by its own aggregate; the union runs them as one job.
    """
    names = names or tuple(schemas.INPUTS)
    parts = [
        inputs.table(n).agg(F.count(F.lit(1)).alias("Rows")).select(F.lit(n).alias("TableName"), "Rows")
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
