"""Manage the output directory and manifest of a job run."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tiercast.session import run_concurrently
from tiercast.sources import filesystem
from tiercast.sources.delimited import DECIMAL_COMMA, Dialect, read_csv, write_csv
from tiercast.sources.scratch import new_scratch_path

MANIFEST = "run.json"

log = logging.getLogger(__name__)


class Outputs:
    """Write a job's named outputs to one directory, with a manifest that tracks the run status.

    Use as a context manager. The status is ``running`` on entry and becomes ``complete`` only if
    the block succeeds. Each output overwrites its previous version, so a partial run can be
    detected and recovered by rerunning the job. If ``out_dir`` is omitted, the run uses a new
    subdirectory of the checkpoint directory.
    """

    def __init__(self, spark: SparkSession, job: str, out_dir: str | None = None):
        self.spark = spark
        self.job = job
        self.folder = str(out_dir) if out_dir else new_scratch_path(spark, job)
        self._names: set[str] = set()
        self._figures: dict[str, Any] = {}

    def __enter__(self) -> Outputs:
        self._write_manifest("running")
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self._write_manifest("complete")
            log.info(
                "%s wrote %s to %s",
                self.job,
                ", ".join(sorted(self._names)),
                self.folder,
            )

    def path(self, name: str) -> str:
        """Register output ``name`` in the manifest and return its path."""
        self._names.add(name)
        return f"{self.folder}/{name}"

    def table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``df`` as a Parquet table and read it back."""
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(self.path(name), mode="overwrite", partitionBy=partition_by)
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )

    def tables(self, dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several independent Parquet tables concurrently and read them back."""
        written_dfs = run_concurrently(
            self.spark, *(partial(self.table, name, df) for name, df in dfs.items())
        )
        return dict(zip(dfs, written_dfs))

    def csv(
        self, name: str, df: DataFrame, dialect: Dialect = DECIMAL_COMMA
    ) -> DataFrame:
        """Write ``df`` as CSV and read it back."""
        write_csv(df, self.path(name), dialect)
        return read_csv(self.spark, self.path(name), dict(df.dtypes), dialect)

    def set_aside(self, name: str, rejected_df: DataFrame) -> None:
        """Write rejected rows to a quarantine table and report the row count."""
        self.report(**{name: self.table(name, rejected_df).count()})

    def report(self, **figures: Any) -> None:
        """Record metrics in the manifest and the log."""
        self._figures.update(figures)
        log.info("%s: %s", self.job, figures)

    def _write_manifest(self, status: str) -> None:
        manifest = {
            "job": self.job,
            "status": status,
            "outputs": sorted(self._names),
            "figures": self._figures,
        }
        manifest_json = json.dumps(manifest, indent=2, default=str)
        filesystem.write_bytes(
            self.spark, f"{self.folder}/{MANIFEST}", manifest_json.encode()
        )
