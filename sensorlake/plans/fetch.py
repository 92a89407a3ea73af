"""The fetch job, optionally followed by a full rebuild. The two share only the raw folder."""

import logging
from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from sensorlake.config import POLLUTANTS
from sensorlake.operators import answers
from sensorlake.operators import attempts as attempt_rules
from sensorlake.plans.transform import Layers, transform
from sensorlake.session import cached, run_concurrently
from sensorlake.sources.parquet import append_new, write_table
from sensorlake.sources.raw_folder import RawFolder

log = logging.getLogger(__name__)


class FetchReport(NamedTuple):
    """Fetch results: the status of each run and all attempts to date that produced no snapshot."""

    runs: DataFrame
    not_landed: DataFrame
    failed_runs: int

    @property
    def exit_code(self) -> int:
        """1 if any run failed for every city, else 0, so one flaky city does not fail the job."""
        return int(self.failed_runs > 0)


def land_responses(
    attempts: DataFrame, cities: DataFrame, raw_dir: str, out_dir: str, source: str
) -> FetchReport:
    """Write responses for the listed cities to the raw folder and report all other attempts."""
    spark = attempts.sparkSession
    report_dir = f"{out_dir}/fetch_report"
    snapshots = attempt_rules.to_snapshots(attempts, cities, source)
    run_status = attempt_rules.summarize_run_status(
        attempt_rules.summarize_city_outcomes(attempts)
    )
    excluded_attempts = attempt_rules.not_landed(attempts, cities)
    _, runs, not_landed = run_concurrently(
        spark,
        lambda: RawFolder(spark, raw_dir).land(snapshots),
        lambda: write_table(run_status, f"{report_dir}/runs"),
        lambda: append_new(excluded_attempts, f"{report_dir}/not_landed", "attempt_id"),
    )
    failed_runs = runs.filter("exit_code = 1").count()
    log.log(
        logging.WARNING if failed_runs else logging.INFO,
        "%d runs failed wholly; failed and unlisted cities are in %s",
        failed_runs,
        report_dir,
    )
    return FetchReport(runs, not_landed, failed_runs)


def store_responses(requests: DataFrame, raw_dir: str, out_dir: str) -> DataFrame:
    """Store externally fetched text responses and return a profile of all stored responses.

    Each request has a ``filename``, the snapshot fields and the response text in ``answer``. Valid
    responses are written to the raw folder, and invalid ones are saved in full to the fetch report.
    The operation is idempotent.
    """
    raw = RawFolder(requests.sparkSession, raw_dir)
    is_ok = col("outcome") == answers.OK
    with cached(answers.validate_responses(requests)) as validated:
        raw.land(answers.serialize_snapshots(validated.filter(is_ok)))
        failed = append_new(
            validated.filter(~is_ok), f"{out_dir}/fetch_report/failed", "filename"
        )
    landed = answers.parse_snapshots(raw.snapshots()).withColumn(
        "outcome", lit(answers.OK)
    )
    return answers.profile_responses(
        landed.unionByName(failed, allowMissingColumns=True)
    )


def fetch_and_transform(
    attempts: DataFrame,
    cities: DataFrame,
    raw_dir: str,
    out_dir: str,
    now: datetime,
    source: str,
    pollutants: Mapping[str, str] = POLLUTANTS,
    archive_dir: str | None = None,
) -> tuple[FetchReport, Layers]:
    """Run the hourly job: land new responses, then rebuild every layer even if the fetch failed."""
    report = land_responses(attempts, cities, raw_dir, out_dir, source)
    return report, transform(
        attempts.sparkSession, raw_dir, out_dir, now, pollutants, archive_dir
    )
