"""Job result types and helpers for row validation and quarantine."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from venuerec.functions.text import first_failed_check
from venuerec.runtime.scratch import cached, materialize_with_metrics
from venuerec.sources.tables import overwrite_table

log = logging.getLogger("venuerec")


class JobResult(NamedTuple):
    """A job's output rows and its metrics, such as rejected row counts."""

    rows: DataFrame
    figures: dict[str, float | None]


class ValidatedRows(NamedTuple):
    """Rows with a `status` column that is either 'ok' or one of the failure statuses in `faults`."""

    rows: DataFrame
    faults: tuple[str, ...]


def report(job_name: str, df: DataFrame, **metrics: float | None) -> JobResult:
    log.info("%s: %s", job_name, metrics)
    return JobResult(df, metrics)


def validate_rows(df: DataFrame, checks: Mapping[str, Column]) -> ValidatedRows:
    """Set each row's `status` to the name of the first check whose failure condition is true, or 'ok'."""
    return ValidatedRows(
        df.withColumn("status", first_failed_check(checks)), tuple(checks)
    )


def failure_count_columns(failure_statuses: Sequence[str]) -> list[Column]:
    return [
        F.expr(f"count_if(status = '{status}') AS {status}")
        for status in failure_statuses
    ]


def filter_valid_rows(
    validated: ValidatedRows, columns: Sequence[str]
) -> tuple[DataFrame, int]:
    """Materialize the given columns and return the valid rows and the number of skipped rows."""
    skipped_count = F.expr("count_if(status != 'ok')")
    df, metrics = materialize_with_metrics(
        validated.rows.select("status", *columns), "fields", skipped=skipped_count
    )
    return df.filter("status = 'ok'").drop("status"), metrics["skipped"]


def load_or_quarantine(
    job_name: str,
    validated: ValidatedRows,
    id_column: str,
    columns: Sequence[str],
    table_path: str,
    quarantine_path: str,
) -> JobResult:
    """Write valid rows to a typed table and quarantine the rest with their raw `line`.

    The result has one row per input row, with `columns` set to null for rejected rows, and
    rejection counts per status.
    """
    observation = Observation()
    with cached(
        validated.rows.selectExpr(
            id_column, "status", "if(status = 'ok', NULL, line) AS line", *columns
        )
    ) as df:
        loaded = overwrite_table(
            df.filter("status = 'ok'").select(id_column, *columns), table_path
        )
        invalid_rows = df.filter("status != 'ok'").select(id_column, "status", "line")
        quarantined = overwrite_table(
            invalid_rows.observe(observation, *failure_count_columns(validated.faults)),
            quarantine_path,
        )
    results = loaded.selectExpr(id_column, "'ok' AS status", *columns).unionByName(
        quarantined.drop("line"), allowMissingColumns=True
    )
    return report(job_name, results, **observation.get)
