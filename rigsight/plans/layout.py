"""Where a deployment keeps its datasets and tables.

A ``Lake`` names the Parquet datasets under one root folder on shared storage and
the catalog tables of the serving layer. Jobs take a ``Lake`` rather than paths so
that several deployments (or test runs) can share one Spark session.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Lake:
    """Dataset paths under ``root`` and the serving-layer table names."""

    root: str
    serving_db: str = "silver"
    staging_db: str = "staging"
    table: str = "equipment_failures"

    def _path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def bronze_equipment(self) -> str:
        return self._path("bronze", "equipment")

    @property
    def bronze_sensors(self) -> str:
        return self._path("bronze", "sensors")

    @property
    def bronze_failures(self) -> str:
        return self._path("bronze", "failures")

    @property
    def silver(self) -> str:
        return self._path("silver", "failures_enriched")

    @property
    def change_set(self) -> str:
        return self._path("staging", "failures_enriched")

    @property
    def streamed_failures(self) -> str:
        """Bronze failures written by the ingest stream, which keeps its own list of files."""
        return self._path("bronze", "failures_streamed")

    @property
    def quarantine_lines(self) -> str:
        return self._path("quarantine", "log_lines")

    @property
    def quarantine_links(self) -> str:
        return self._path("quarantine", "sensor_links")

    @property
    def serving_location(self) -> str:
        return self._path("warehouse", self.serving_db, self.table)

    @property
    def staging_location(self) -> str:
        return self._path("warehouse", self.staging_db, self.table)

    @property
    def journal(self) -> str:
        return self._path("_journal", "log")

    def namespace_location(self, db: str) -> str:
        """Folder of a catalog namespace this lake creates."""
        return self._path("warehouse", f"{db}.db")

    @property
    def live_days(self) -> str:
        """Notes of which files of the serving table count."""
        return self._path("_journal", "live_days")

    @property
    def reading_summaries(self) -> str:
        """Sketches of the readings of each sensor and event day."""
        return self._path("warehouse", "reading_summaries")

    @property
    def drift_states(self) -> str:
        """What is known of each sensor's level, one folder for each day it was brought up to."""
        return self._path("warehouse", "drift_states")

    @property
    def alarms(self) -> str:
        """Distinct failures of each equipment group that the storm stream has seen, by event day."""
        return self._path("silver", "group_alarms")

    @property
    def hourly_alarms(self) -> str:
        """Failures of each equipment group and hour, by event day."""
        return self._path("warehouse", "hourly_group_alarms")

    def scratch(self, name: str) -> str:
        return self._path("_scratch", name)

    @property
    def serving_files(self) -> str:
        """The table behind the serving table: two slots for each event day, one of them live."""
        return f"{self.serving_db}.{self.table}_files"

    @property
    def serving_table(self) -> str:
        """The serving table with its day columns (seven columns plus year, month, day)."""
        return f"{self.serving_db}.{self.table}_by_day"

    @property
    def serving_view(self) -> str:
        """The serving table's seven data columns, the name reports read."""
        return f"{self.serving_db}.{self.table}"

    @property
    def summary_table(self) -> str:
        """Daily failure counts per equipment and sensor."""
        return f"{self.serving_db}.{self.table}_daily"

    @property
    def summary_location(self) -> str:
        return self._path("warehouse", self.serving_db, f"{self.table}_daily")

    @property
    def staging_table(self) -> str:
        return f"{self.staging_db}.{self.table}"
