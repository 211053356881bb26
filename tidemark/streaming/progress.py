"""Track input progress with one aggregation per micro-batch, saved in the restart location."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ordering import Position
from tidemark.storage import FileSystem
from tidemark.streaming.runs import StreamRun

# Feed name used when a stream has only one feed.
DEFAULT_FEED_NAME = "input"


@dataclass(frozen=True)
class InputProgress:
    """The state of the input after a micro-batch.

    Attributes:
        rows: The row count of that micro-batch, if computed.
        last: The serialized position of the last row of each feed that has received rows.
        high_water: The maximum event time so far.
        ended: Whether the end of input was signaled.
    """

    rows: int | None = None
    last: dict[str, str] = field(default_factory=dict)
    high_water: int | None = None
    ended: bool = False


class ProgressLog:
    """Records progress for each micro-batch and rejects batches that arrive out of order."""

    def __init__(
        self,
        spark: SparkSession,
        run: StreamRun,
        order: Sequence[str],
        feeds: Sequence[str],
        event_time: str | None,
    ):
        self._run = run
        self._order = order
        self._feeds = feeds
        self._event_time = event_time
        self._files = FileSystem(spark, run.restart)

    def before(self, batch_id: int) -> InputProgress:
        if batch_id == 0:
            return InputProgress()
        return InputProgress(
            **json.loads(self._files.read_text(self._path(batch_id - 1)))
        )

    def after(
        self, batch_id: int, df: DataFrame, previous: InputProgress
    ) -> InputProgress:
        """Validate a micro-batch, then save and return the updated progress.

        ``df`` must have an ``_end`` column: true for end signals and null for data records.
        """
        is_record = F.isnull("_end")
        aggregates = {"rows": F.count_if(is_record), "ended": F.count("_end") > 0}
        if self._event_time:
            aggregates["high_water"] = F.greatest(
                F.max(self._event_time), F.lit(previous.high_water)
            )
        feed_filters = {feed: F.col("feed") == feed for feed in self._feeds} or {
            DEFAULT_FEED_NAME: is_record
        }
        if self._order:
            position = Position(df, self._order)
            for feed, in_feed in feed_filters.items():
                feed_position = F.when(in_feed, position.column)
                last = previous.last.get(feed)
                aggregates[f"last {feed}"] = position.to_text(F.max(feed_position))
                if last:
                    aggregates[f"behind {feed}"] = F.count_if(
                        feed_position < position.from_text(last)
                    )
        [metrics] = df.agg(
            *(column.alias(name) for name, column in aggregates.items())
        ).collect()
        metrics = metrics.asDict()

        if previous.ended and metrics["rows"]:
            raise ValueError(f"{self._run.input} got new rows after the end of input")
        for feed in feed_filters:
            if out_of_order_count := metrics.get(f"behind {feed}"):
                raise ValueError(
                    f"{feed} is out of order: {out_of_order_count} rows belong before {previous.last[feed]}, "
                    "which was handled already; a table in no order needs a backfill"
                )
        last = {
            feed: text for feed in feed_filters if (text := metrics.get(f"last {feed}"))
        }
        ended = previous.ended or metrics["ended"]
        current = InputProgress(
            metrics["rows"], previous.last | last, metrics.get("high_water"), ended
        )
        if not self._files.exists(self._path(batch_id)):
            self._files.create_text(self._path(batch_id), json.dumps(asdict(current)))
        self._files.discard(self._path(batch_id - 2))
        return current

    def _path(self, batch_id: int) -> str:
        return f"{self._run.restart}/reached/{batch_id}"
