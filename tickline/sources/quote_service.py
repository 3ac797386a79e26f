"""``spark.read.format("quote_service")``: fetching quote documents as a Spark source;
``spark.readStream`` with the same name polls them at every tick.

Options:

* ``intraday``, ``crypto``, ``overview``: comma-separated symbols to fetch from each
  feed, in this order; ``position`` counts through all of them, in a stream
  through those of one feed.
* ``interval`` (intraday, default ``1min``) and ``market`` (crypto, default ``USD``).
* ``base_url`` and ``apikey`` of the service.
* ``quota`` / ``period_seconds`` (default 5 calls per 60 s), ``max_attempts`` (4),
  ``base_delay`` (2.0 s), ``request_id`` (batch only, default 0).
* Streams only: ``every_seconds`` between ticks (default 300) and ``journal``, a folder
  that all executors share.

One task paces the calls of all feeds under one quota and retries failed attempts
with exponential backoff, as :func:`tickline.sources.live.fetch_live` does.  Every
attempt is one row in the archived-response layout, so the result feeds
``resolve_attempts`` and the bronze append unchanged.

A batch makes only the calls that its query asks for: conditions on what is known
before a call (symbol, feed, interval, position) are applied to the list of calls, so
the others cost neither time nor quota.

A stream makes no calls for ticks that passed while it was stopped or busy: the
newest one is polled, the others are skipped.  Each answer is written to the
journal before the next call.  A task or a stream that is started again reads its
answers there, makes only the calls that are still open, and counts the calls it
finds there against the quota.
"""

from __future__ import annotations

import json
import sys
import time
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone

from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceStreamReader, EqualTo, Filter, In, InputPartition, IsNotNull, IsNull,
)
from pyspark.sql.types import StructType, TimestampType

from tickline import schemas
from tickline.operators.requests import CRYPTO_MARKET, DEFAULT_INTERVAL, FUNCTIONS
from tickline.sources import live

DEFAULT_EVERY_SECONDS = 300
# Columns whose values are known before a call is made.
CALL_COLUMNS = ("request_id", "position", "symbol", "data_type", "interval")
_TIMES = [f.name for f in schemas.FETCH_RESPONSES if isinstance(f.dataType, TimestampType)]


class QuoteServiceDataSource(DataSource):
    """Batch and streaming source over the quote service (see the module documentation)."""

    @classmethod
    def name(cls) -> str:
        return "quote_service"

    def schema(self) -> StructType:
        return schemas.FETCH_RESPONSES

    def reader(self, schema: StructType) -> DataSourceReader:
        return QuoteServiceReader(dict(self.options))

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return QuoteServicePoller(dict(self.options))


class Calls:
    """The calls that the options ask for, and how they are paced."""

    def __init__(self, options: dict):
        of_feed = {"intraday": {"interval": options.get("interval", DEFAULT_INTERVAL)},
                   "crypto": {"market": options.get("market", CRYPTO_MARKET)}}
        self.requests = [
            {"symbol": symbol.strip(), "data_type": feed, "function": FUNCTIONS[feed], **of_feed.get(feed, {})}
            for feed in FUNCTIONS for symbol in options.get(feed, "").split(",") if symbol.strip()]
        if not self.requests:
            raise ValueError(f"name the symbols to fetch in the options {', '.join(FUNCTIONS)}")
        self.quota = int(options.get("quota", live.DEFAULT_QUOTA))
        self.period = float(options.get("period_seconds", live.DEFAULT_PERIOD_SECONDS))
        self.max_attempts = int(options.get("max_attempts", live.DEFAULT_MAX_ATTEMPTS))
        self.base_delay = float(options.get("base_delay", live.DEFAULT_BASE_DELAY))
        self.transport = live.HttpTransport(options["base_url"], options["apikey"])


def meets(call: dict, condition: Filter) -> bool | None:
    """Whether the rows of a call meet a condition; None if only its answer can tell."""
    column = ".".join(getattr(condition, "attribute", ()))
    if column not in CALL_COLUMNS:
        return None
    value = call.get(column)
    match condition:
        case EqualTo():
            return value is not None and value == condition.value
        case In():
            return value is not None and value in condition.value
        case IsNotNull():
            return value is not None
        case IsNull():
            return value is None
    return None


class QuoteServiceReader(DataSourceReader):
    def __init__(self, options: dict):
        self.calls = Calls(options)
        request_id = int(options.get("request_id", 0))
        self.wanted = [{"request_id": request_id, "position": n, **r} for n, r in enumerate(self.calls.requests)]

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Drops the calls that the query would discard; returns the conditions on answers."""
        for condition in filters:
            verdicts = [meets(call, condition) for call in self.wanted]
            if None in verdicts:
                yield condition
            else:
                self.wanted = [call for call, met in zip(self.wanted, verdicts) if met]

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(self.wanted)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        calls = self.calls
        schedule = live.CallSchedule(calls.quota, calls.period)
        for request in partition.value:
            for attempt in live.call_with_retries(calls.transport, request, schedule, calls.max_attempts, calls.base_delay):
                yield as_row(attempt)


def as_row(attempt: dict) -> tuple:
    return tuple(attempt[f.name] for f in schemas.FETCH_RESPONSES.fields)


class Journal:
    """Answers to the calls of a tick, one small file for each."""

    def __init__(self, folder: str):
        self.folder = folder

    def of_tick(self, tick: int) -> list[dict]:
        """The attempts of a tick in the order in which they were made."""
        files, root = FileSystem.from_uri(self.folder)
        found = []
        for info in files.get_file_info(FileSelector(f"{root}/{tick}", allow_not_found=True)):
            if info.path.endswith(".json"):
                with files.open_input_stream(info.path) as file:
                    attempt = json.loads(file.read())
                found.append(attempt | {n: attempt[n] and datetime.fromisoformat(attempt[n]) for n in _TIMES})
        return sorted(found, key=lambda a: a["requested_at"])

    def add(self, tick: int, attempt: dict) -> None:
        files, root = FileSystem.from_uri(self.folder)
        files.create_dir(f"{root}/{tick}")
        path = f"{root}/{tick}/{attempt['request_id']}-{attempt['position']}-{attempt['attempt']}"
        with files.open_output_stream(f"{path}.part") as file:
            file.write(json.dumps(attempt | {n: attempt[n] and attempt[n].isoformat() for n in _TIMES}).encode())
        files.move(f"{path}.part", f"{path}.json")


class QuoteServicePoller(DataSourceStreamReader):
    """Offsets are ticks in epoch seconds; a batch makes the calls of its last tick."""

    def __init__(self, options: dict, clock: Callable[[], float] = time.time, sleep: Callable[[float], None] = time.sleep):
        self.calls = Calls(options)
        self.every = int(options.get("every_seconds", DEFAULT_EVERY_SECONDS))
        self.journal = Journal(options["journal"])
        self.clock, self.sleep = clock, sleep

    def _tick(self) -> int:
        return int(self.clock() // self.every) * self.every

    def initialOffset(self) -> dict:
        return {"tick": self._tick() - self.every}

    def latestOffset(self) -> dict:
        return {"tick": self._tick()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition((start["tick"], end["tick"]))] if end["tick"] > start["tick"] else []

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        before, tick = partition.value
        calls, made = self.calls, self.journal.of_tick(tick)
        schedule = live.CallSchedule(calls.quota, calls.period, self.clock, self.sleep)
        for attempt in self.journal.of_tick(before) + made:
            schedule.count(attempt["requested_at"].timestamp())
        feeds, positions = list(FUNCTIONS), dict.fromkeys(FUNCTIONS, 0)
        for request in calls.requests:
            feed = request["data_type"]
            request = {"request_id": tick * 100 + feeds.index(feed) + 1, "position": positions[feed], **request}
            positions[feed] += 1
            earlier = [a for a in made if (a["request_id"], a["position"]) == (request["request_id"], request["position"])]
            for attempt in live.call_with_retries(
                    calls.transport, request, schedule, calls.max_attempts, calls.base_delay, self.sleep,
                    lambda: datetime.fromtimestamp(self.clock(), timezone.utc), earlier, lambda a: self.journal.add(tick, a)):
                yield as_row(attempt)

    def commit(self, end: dict) -> None:
        """Nothing to do: the journal may serve a restart until its files are removed with old logs."""


def register(spark: SparkSession) -> None:
    """Make the format ``quote_service`` available to ``spark.read`` and ``spark.readStream``."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(QuoteServiceDataSource)


# Readers run in Python workers; shipping this module's code with the task
# means executors need PySpark only, not an installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
