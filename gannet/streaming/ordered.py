"""Apply events in order of time on a stream that delivers them out of order.

Rules such as "a name belongs to whoever asked first" need every event in its
place.  Each key keeps the events that may still be overtaken.  Once the watermark
has passed an event, nothing earlier can come, and the event is applied.  So the
state holds what has arrived within the allowed lateness, and what the rules
remember.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

STATE = "pending string, memory string"

# Stands for a missing time: such events come last, when the input has ended.
UNTIMED = 1 << 62

# Applies the events of one key in order: (key, events, memory) gives output rows and changes the memory.
Rules = Callable[[object, list[list], dict], list[tuple]]


def _apply(rules: Rules, key, pending: list[list], memory: dict, until: float) -> tuple[list[tuple], list[list]]:
    """Output of the events up to the instant ``until`` in microseconds, and the events after it."""
    ordered = sorted({tuple(event) for event in pending}, key=lambda event: event[:2])
    due = [list(event) for event in ordered if event[0] <= until]
    return rules(key, due, memory), [list(event) for event in ordered[len(due):]]


def apply_in_order(events: DataFrame, key: str, columns: Sequence[str], rules: Rules, schema: str,
                   lateness: str = "10 minutes") -> DataFrame:
    """Apply ``rules`` to the stream ``events`` per ``key``, in order of ``ts``, then ``event_id``.

    The rules get each event as a list: its time in microseconds (``UNTIMED`` if
    it has none), its id, and ``columns`` as text.  An event that is delivered again
    counts once.  Events without an id or later than ``lateness`` are left out.
    """
    names = schema_names(schema)

    def run(group: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pending, memory = map(json.loads, state.get) if state.exists else ([], {})
        for batch in batches:
            pending += json.loads(batch.drop(columns=[key, "_time"]).to_json(orient="values"))
        rows, pending = _apply(rules, group[0], pending, memory, state.getCurrentWatermarkMs() * 1000)
        state.update((json.dumps(pending), json.dumps(memory)))
        if pending:
            state.setTimeoutTimestamp(pending[0][0] // 1000 + 1)
        yield pd.DataFrame(rows, columns=names)

    # Watermarks need a zoned timestamp; the session clock is UTC, so the instant is unchanged.
    timed = (events.withColumn("_time", F.col("ts").cast("timestamp")).withWatermark("_time", lateness)
             .where("event_id is not null")
             .select(key, F.coalesce(F.unix_micros("_time"), F.lit(UNTIMED)).alias("_micros"), "event_id",
                     *[F.col(c).cast("string").alias(c) for c in columns], "_time"))
    return timed.groupBy(key).applyInPandasWithState(run, schema, STATE, "append", GroupStateTimeout.EventTimeTimeout)


def apply_rest(spark: SparkSession, checkpoint_path: str, rules: Rules, schema: str) -> DataFrame:
    """Output of the events that a stopped stream still holds back, for when its input has ended for good."""
    names = schema_names(schema)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, pending, memory in batch.itertuples(index=False):
                rows, _ = _apply(rules, key, json.loads(pending), json.loads(memory), math.inf)
                yield pd.DataFrame(rows, columns=names)

    state = spark.read.format("statestore").load(checkpoint_path)
    key = state.schema["key"].dataType.names[0]
    return state.select(f"key.{key}", "value.groupState.pending", "value.groupState.memory").mapInPandas(run, schema)


def schema_names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(",")]
