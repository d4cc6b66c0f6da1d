"""The event service as a Spark source: one task per stretch of time.

A fetch function, given by the caller, sends one request and returns its events.
Filters on time, place and magnitude become part of the request, and a request that
the service refuses as too large is cut in two until it is answered.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)

from faultline.config import DAY_US

SCHEMA = (
    "event_id string, origin_time timestamp, latitude double, longitude double, "
    "depth_km double, magnitude double, magnitude_type string"
)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


class TooManyEvents(Exception):
    """Raised by a fetch function when the service refuses a request as too large."""


@dataclass(frozen=True)
class Request:
    """A time range in microseconds, a box and a least magnitude; all bounds are included."""

    start_us: int
    end_us: int
    latitude: tuple[float, float] = (-90.0, 90.0)
    longitude: tuple[float, float] = (-180.0, 180.0)
    min_magnitude: float = float("-inf")


Fetch = Callable[[Request], pa.Table]


def answers(fetch: Fetch, request: Request) -> Iterator[pa.Table]:
    """Everything that matches a request; refused ranges are halved.

    The halves share no microsecond, so no event is returned twice.  A single
    instant that is still refused is an error, as it would leave a hole.
    """
    waiting = [request]
    while waiting:
        part = waiting.pop()
        try:
            yield fetch(part)
        except TooManyEvents:
            if part.start_us >= part.end_us:
                raise RuntimeError(f"the service refuses even the single instant {part.start_us}") from None
            middle = (part.start_us + part.end_us) // 2
            waiting += [replace(part, start_us=middle + 1), replace(part, end_us=middle)]


@dataclass
class Stretch(InputPartition):
    request: Request


def _microseconds(value: dt.datetime) -> int:
    aware = value if value.tzinfo else value.astimezone()
    return (aware - EPOCH) // dt.timedelta(microseconds=1)


class _Reader(DataSourceReader):
    def __init__(self, fetch: Fetch, request: Request, step_us: int):
        self.fetch, self.request, self.step_us = fetch, request, step_us

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Narrow the request.  Spark tests all filters again, as the service's bounds are inclusive."""
        for one in filters:
            name = one.attribute[0] if hasattr(one, "attribute") else None
            low = isinstance(one, (GreaterThan, GreaterThanOrEqual, EqualTo))
            high = isinstance(one, (LessThan, LessThanOrEqual, EqualTo))
            r = self.request
            if name == "origin_time" and (low or high):
                at = _microseconds(one.value)
                r = replace(r, start_us=max(r.start_us, at) if low else r.start_us, end_us=min(r.end_us, at) if high else r.end_us)
            elif name in ("latitude", "longitude") and (low or high):
                least, most = getattr(r, name)
                r = replace(r, **{name: (max(least, one.value) if low else least, min(most, one.value) if high else most)})
            elif name == "magnitude" and low:
                r = replace(r, min_magnitude=max(r.min_magnitude, one.value))
            self.request = r
            yield one

    def partitions(self) -> list[Stretch]:
        r = self.request
        starts = range(r.start_us, r.end_us + 1, self.step_us)
        return [Stretch(replace(r, start_us=s, end_us=min(s + self.step_us - 1, r.end_us))) for s in starts]

    def read(self, partition: Stretch | None) -> Iterator[pa.RecordBatch]:
        if partition is not None:  # Spark asks so when there is no stretch at all
            for table in answers(self.fetch, partition.request):
                yield from table.to_batches()


def read_events(spark: SparkSession, fetch: Fetch, start_us: int, end_us: int, days: int = 30) -> DataFrame:
    """Events of a time range, both ends included, asked for in stretches of ``days``.

    ``fetch`` runs in the tasks.  It returns the columns of ``SCHEMA`` with times in
    UTC, and raises :class:`TooManyEvents` for a refused request.
    """

    class EventService(DataSource):
        @classmethod
        def name(cls) -> str:
            return "event_service"

        def schema(self) -> str:
            return SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return _Reader(fetch, Request(start_us, end_us), days * DAY_US)

    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(EventService)
    return spark.read.format("event_service").load()
