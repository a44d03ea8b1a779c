"""Check incoming clicks against operator bans and the bot registry."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from botsieve.operators.bans import build_ban_timeline, flag_banned_clicks
from botsieve.operators.joins import split_by_bitmap_filter
from botsieve.operators.registry import TTL_S, clicks_while_listed
from botsieve.session import materialize, truncate_lineage
from botsieve.stores.commits import Span
from botsieve.stores.files import Folder
from botsieve.stores.keyed import KeyedTable
from botsieve.stores.table import BatchTable, unchanged
from botsieve.streaming.runtime import StreamSettings, fan_out

# Returns the archived clicks and registry writes, which must include everything the two streams have delivered.
Archive = Callable[[SparkSession], tuple[DataFrame, DataFrame]]


class BanFilter:
    """Routes every row of a click stream, even late or incomplete ones, to the ``passed`` or ``blocked`` table.

    Both tables are partitioned by arrival time (``second``), so a long run leaves one directory per hour.
    """

    _SCHEMA = (
        "event_id STRING, ip STRING, event_time BIGINT, type STRING, url STRING,"
        " is_blocked BOOLEAN, banned_since TIMESTAMP, second BIGINT"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.passed = BatchTable(
            spark, f"{path}/passed", self._SCHEMA, "second", unchanged, ["second"]
        )
        self.blocked = BatchTable(
            spark, f"{path}/blocked", self._SCHEMA, "second", unchanged, ["second"]
        )

    def start(
        self,
        events: DataFrame,
        bans: DataFrame,
        checkpoint: str,
        settings: StreamSettings = StreamSettings(),
    ) -> StreamingQuery:
        """Start or resume the streaming query. Bans are read once at startup; restart to pick up new ones."""
        timeline = truncate_lineage(build_ban_timeline(bans))

        def route_batch(clicks: DataFrame, batch_id: int) -> None:
            min_time, max_time = clicks.selectExpr(
                "min(event_time)", "max(event_time)"
            ).first()
            active_bans = timeline.filter(
                (col("event_time") <= max_time) & (col("last_time") >= min_time)
            )
            flagged = materialize(flag_banned_clicks(clicks, active_bans))
            self.passed.append(flagged.filter("NOT is_blocked"), batch_id)
            self.blocked.append(flagged.filter("is_blocked"), batch_id)

        clicks = events.selectExpr(
            "event_id",
            "ip",
            "event_time",
            "type",
            "url",
            "unix_seconds(received_at) AS second",
        )
        return fan_out(clicks, [route_batch], checkpoint, settings)

    def read(self) -> DataFrame:
        """Return the union of passed and blocked clicks."""
        return self.passed.read().unionByName(self.blocked.read()).drop("second")


def _filter_to_spans(
    df: DataFrame, time_column: str, spans: Sequence[Span], end: int
) -> DataFrame:
    """Keep rows whose ``time_column`` is in a span and before epoch second ``end``. The predicate is pushed down."""
    predicates = (
        f"{time_column} >= timestamp_seconds({first}) AND {time_column} < timestamp_seconds({min(last + 1, end)})"
        for first, last in spans
    )
    return df.filter(" OR ".join(predicates) or "false")


class ListedClicks:
    """Clicks that arrived while their IP had an unexpired registry write, each joined to the latest such write.

    Spark's stream-stream join would pair every click of a high-volume IP with all of its unexpired writes, so this job
    uses an as-of join instead. Both streams are appended to tables, and a batch reads only the time ranges its own rows
    can match, so its cost does not depend on how far one stream runs ahead. A click is matched immediately, and again
    if a better match arrives. Rows, including those pending at a restart, are evicted once both streams have advanced
    ``disorder_s`` past them.

    A batch that lags further reads the evicted rows it needs from ``archive``, so lag never changes the result. Without
    an archive the query fails rather than miss a match, and can then be resumed with one.
    """

    _CLICKS = "event_id STRING, ip STRING, received_at TIMESTAMP, second BIGINT"
    _WRITES = (
        "ip STRING, written_at TIMESTAMP, last_bot_activity TIMESTAMP, second BIGINT"
    )
    _MATCHES = (
        "event_id STRING, ip STRING, received_at TIMESTAMP, written_at TIMESTAMP, last_bot_activity TIMESTAMP,"
        " second BIGINT"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ttl_s: int = TTL_S,
        archive: Archive | None = None,
    ) -> None:
        Folder(spark, path).pin("lifetime", f"a lifetime of {ttl_s} s")
        self._matches = KeyedTable(
            spark,
            f"{path}/matches",
            self._MATCHES,
            key=["event_id"],
            time_column="second",
        )
        self.clicks = BatchTable(
            spark, f"{path}/pending-clicks", self._CLICKS, time_column="second"
        )
        self.writes = BatchTable(
            spark, f"{path}/pending-writes", self._WRITES, time_column="second"
        )
        self._ttl_s, self._archive = ttl_s, archive

    def start(
        self,
        events: DataFrame,
        writes: DataFrame,
        checkpoint: str,
        settings: StreamSettings = StreamSettings(),
    ) -> StreamingQuery:
        """Start or resume the query on a stream of clicks and a stream of registry writes."""
        combined = (
            events.filter(col("ip").isNotNull())
            .select("event_id", "ip", "received_at")
            .unionByName(
                writes.select("ip", "written_at", "last_bot_activity"),
                allowMissingColumns=True,
            )
        )
        stream = combined.withColumn(
            "second", unix_seconds(coalesce("received_at", "written_at"))
        )
        return fan_out(
            stream,
            [lambda batch, batch_id: self._write(batch, batch_id, settings)],
            checkpoint,
            settings,
        )

    def _write(self, batch: DataFrame, batch_id: int, settings: StreamSettings) -> None:
        max_times = [
            table.newest(before=batch_id) for table in (self.clicks, self.writes)
        ]
        watermark = None if None in max_times else min(max_times) - settings.disorder_s
        is_click = col("received_at").isNotNull()
        self.clicks.append(batch.filter(is_click), batch_id, watermark)
        self.writes.append(
            batch.filter(~is_click),
            batch_id,
            None if watermark is None else watermark - self._ttl_s,
        )

        batch_spans = (
            batch.groupBy(is_click).agg(F.min("second"), F.max("second")).collect()
        )
        rematch_spans = [
            (first, last + self._ttl_s)
            for is_click_span, first, last in batch_spans
            if not is_click_span
        ]
        click_spans = [
            *rematch_spans,
            *(
                (first, last)
                for is_click_span, first, last in batch_spans
                if is_click_span
            ),
        ]
        prior_clicks = self.clicks.read(before=batch_id, spans=rematch_spans)
        clicks = (
            batch.filter(is_click)
            .select(*prior_clicks.columns)
            .unionByName(prior_clicks)
            .drop("second")
        )
        write_spans = [(first - self._ttl_s, last) for first, last in click_spans]
        writes = self.writes.read(spans=write_spans).drop("second")
        if watermark is not None and any(first < watermark for first, _ in click_spans):
            if self._archive is None:
                raise ValueError(
                    f"Batch {batch_id} lags by over {settings.disorder_s} s; resume with an archive"
                )
            archived_clicks, archived_writes = self._archive(batch.sparkSession)
            evicted_clicks = _filter_to_spans(
                archived_clicks, "received_at", rematch_spans, watermark
            ).select(*clicks.columns)
            evicted_writes = _filter_to_spans(
                archived_writes, "written_at", write_spans, watermark - self._ttl_s
            ).select(*writes.columns)
            clicks = clicks.unionByName(
                split_by_bitmap_filter(evicted_clicks, batch.filter(~is_click), ["ip"])[
                    0
                ]
            ).distinct()
            writes = writes.unionByName(evicted_writes)
        matches = clicks_while_listed(clicks, writes, self._ttl_s)
        self._matches.upsert(
            matches.withColumn("second", unix_seconds("received_at")), batch_id
        )

    def read(self) -> DataFrame:
        """Return ``event_id, ip, received_at, written_at, last_bot_activity``."""
        return self._matches.read().drop("second")
