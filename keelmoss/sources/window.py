"""A warehouse's analysis window, persisted alongside its tables so that all jobs use the same date range."""

from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from keelmoss.settings import DEFAULT_SETTINGS, Settings
from keelmoss.sources.files import Journal

_BOUND_FIELDS = ("date_from", "date_to")


class WindowConflictError(ValueError):
    """Raised, before any changes are made, when a job conflicts with the stored window."""


def _serialise_bounds(settings: Settings) -> dict[str, str]:
    return {name: getattr(settings, name).isoformat() for name in _BOUND_FIELDS}


class StoredWindow:
    """A journal of analysis windows in which the latest entry is the active one.

    A window move is recorded twice: before any rows are removed, and as ``settled`` once all tables are updated. In
    between, only the move itself may run, so a refresh cannot partially revert a failed move.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._journal = Journal(spark, path)

    def describe(self) -> dict[str, Any] | None:
        """Return ``date_from``, ``date_to`` and ``settled``, or ``None`` if no window has been stored yet."""
        return self._journal.latest()

    def settings(self, **overrides: Any) -> Settings:
        """Return the default settings with the stored window, if any, and ``overrides`` applied."""
        stored_window = self.describe()
        bounds = (
            {name: date.fromisoformat(stored_window[name]) for name in _BOUND_FIELDS}
            if stored_window
            else {}
        )
        return replace(DEFAULT_SETTINGS, **bounds | overrides)

    def record(self, settings: Settings, settled: bool = True) -> None:
        """Store the window from ``settings`` as the active one, without checking for conflicts."""
        if (
            window := _serialise_bounds(settings) | {"settled": settled}
        ) != self.describe():
            self._journal.add(window)

    def follow(self, requested_settings: Settings | None = None) -> Settings:
        """Return job settings validated against the stored window. The first job stores its own window.

        Raises:
            WindowConflictError: If ``requested_settings`` has a different window, or a window move is incomplete.
        """
        stored_window = self.describe()
        settings = requested_settings or self.settings()
        if stored_window and not stored_window["settled"]:
            raise WindowConflictError(
                f"the move of the window to {stored_window['date_from']} is unfinished; run it again first"
            )
        self._require(settings, *_BOUND_FIELDS)
        self.record(settings)
        return settings

    def begin_move(
        self, new_start: date, requested_settings: Settings | None = None
    ) -> Settings:
        """Record a pending move of the window start to ``new_start`` and return the updated settings.

        Raises:
            WindowConflictError: If the start would move back (archived rows cannot be restored) or the end would change.
        """
        new_settings = replace(
            requested_settings or self.settings(), date_from=new_start
        )
        self._require(new_settings, "date_to")
        if self.describe() and new_start < self.settings().date_from:
            raise WindowConflictError(
                f"the window starts on {self.settings().date_from}; only a full run can move it back"
            )
        self.record(new_settings, settled=False)
        return new_settings

    def _require(self, settings: Settings, *bound_fields: str) -> None:
        stored_window = self.describe()
        requested_bounds = _serialise_bounds(settings)
        for name in bound_fields:
            if stored_window and stored_window[name] != requested_bounds[name]:
                raise WindowConflictError(
                    f"{name} is {requested_bounds[name]}, but the warehouse's window has {stored_window[name]}"
                )
