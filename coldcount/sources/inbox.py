"""Input sources for report loads."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from coldcount.operators.lookups import broadcast_if_small
from coldcount.operators.validation import Reports
from coldcount.site_profile import SiteProfile
from coldcount.sources.filesystem import qualify_path
from coldcount.sources.folders import list_files
from coldcount.sources.workbooks import discover_workbooks, stage_workbook_reports

_MAX_FILTER_NAMES = 1_000


class Inbox(Protocol):
    """A report source that is cheap to list, so that only pending reports need to be read."""

    def names(self) -> DataFrame:
        """Return the `source_file` of every report."""

    def open(self, file_names: DataFrame, profile: SiteProfile) -> Reports:
        """Read the reports with the given file names."""


def _make_file_filter(file_names: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to rows from the given files.

    A short list, typical of a daily load, becomes an IN predicate that is pushed down to skip the
    files and row groups of loaded reports. A larger backlog uses a semi join instead.
    """
    collected_names = [
        row.source_file for row in file_names.take(_MAX_FILTER_NAMES + 1)
    ]
    if len(collected_names) <= _MAX_FILTER_NAMES:
        predicate = col("source_file").isin(collected_names)
        return lambda df: df.filter(predicate)
    backlog = broadcast_if_small(file_names)
    return lambda df: df.join(backlog, "source_file", "left_semi")


@dataclass
class StagedReports:
    """An inbox of reports whose cells are already staged as strings."""

    reports: Reports

    def names(self) -> DataFrame:
        return self.reports.files.select("source_file")

    def open(self, file_names: DataFrame, profile: SiteProfile) -> Reports:
        return Reports(*map(_make_file_filter(file_names), self.reports))


@dataclass
class WorkbookTable:
    """An inbox of workbooks stored in a table with `file_path` and `content` columns."""

    entries: DataFrame

    def names(self) -> DataFrame:
        return discover_workbooks(self.entries).select("source_file")

    def open(self, file_names: DataFrame, profile: SiteProfile) -> Reports:
        return stage_workbook_reports(
            discover_workbooks(self.entries).transform(_make_file_filter(file_names)),
            profile,
        )


@dataclass
class WorkbookFolder:
    """An inbox of workbooks at the top level of a directory, with any file name or size."""

    spark: SparkSession
    path: str

    def entries(self) -> DataFrame:
        """List files non-recursively as `file_path`, `modified_at` and `location`."""
        return list_files(self.spark, self.path)

    def names(self) -> DataFrame:
        return discover_workbooks(self.entries()).select("source_file")

    def open(self, file_names: DataFrame, profile: SiteProfile) -> Reports:
        directory = qualify_path(self.spark, self.path).rstrip("/")
        file_locations = file_names.withColumn(
            "location", concat(lit(f"{directory}/"), "source_file")
        )
        return stage_workbook_reports(file_locations, profile)
