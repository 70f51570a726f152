"""Stateful sequence streams: frame windows, recording clips and phrase assembly.

Rows carry a per-session 1-based ``seq``.  Each session's state holds the
next expected ``seq``, the rows that arrived ahead of it (out of order, up to
the allowed lateness) and the operator's own state, so rows are applied in
``seq`` order whatever the micro-batch split.  The state is the bounded
summary the operator needs (the last 29 frames, the open clip, the word
buffer), never the session's history.  Outputs are appended once, when the
row that completes them is applied.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructField, StructType

from gannet.plans.gestures import PROMPT_PREFIX, REPEATS, VOCABULARY, WINDOW

_STATE = StructType([StructField("next_seq", LongType()), StructField("pending", StringType()),
                     StructField("inner", StringType())])

Step = Callable[[dict, dict], list[dict]]


def _replay(step: Step, fields: list[str], initial: dict, out_cols: list[str], key_name: str):
    """A state function that applies rows in ``seq`` order with ``step(inner_state, row) -> outputs``."""

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            next_seq, pending_text, inner_text = state.get
            pending = json.loads(pending_text)
            inner = json.loads(inner_text)
        else:
            # A fresh copy per session: nested lists must not be shared between sessions.
            next_seq, pending, inner = 1, {}, json.loads(json.dumps(initial))
        for pdf in batches:
            for row in pdf[["seq", *fields]].to_dict("records"):
                s = int(row["seq"])
                if s >= next_seq:
                    pending[str(s)] = {f: _plain(row[f]) for f in fields}
        out: list[dict] = []
        while str(next_seq) in pending:
            row = pending.pop(str(next_seq))
            row["seq"] = next_seq
            for emitted in step(inner, row):
                emitted[key_name] = key[0]
                out.append(emitted)
            next_seq += 1
        state.update((next_seq, json.dumps(pending), json.dumps(inner)))
        if out:
            yield pd.DataFrame(out)[out_cols]

    return run


def _plain(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if hasattr(v, "item"):
        return v.item()
    return v


def _apply(stream: DataFrame, key: str, func, out_schema: str) -> DataFrame:
    return stream.groupBy(key).applyInPandasWithState(func, out_schema, _STATE, "append",
                                                      GroupStateTimeout.NoTimeout)


def stream_frame_windows(frames: DataFrame, key: str = "session", n: int = WINDOW) -> DataFrame:
    """Every full window of ``n`` consecutive hand frames, emitted when its last frame is applied.

    ``frames``: ``key, seq, value, has_hand``.  State: the last ``n - 1`` hand
    values since the last handless frame.
    """
    def step(st: dict, row: dict) -> list[dict]:
        if not row["has_hand"]:
            st["buf"] = []
            return []
        st["buf"] = (st["buf"] + [row["value"]])[-n:]
        out = []
        if len(st["buf"]) == n:
            out.append({"start_seq": row["seq"] - n + 1, "end_seq": row["seq"], "frame_values": list(st["buf"])})
        st["buf"] = st["buf"][-(n - 1):] if n > 1 else []
        return out

    func = _replay(step, ["value", "has_hand"], {"buf": []}, [key, "start_seq", "end_seq", "frame_values"], key)
    return _apply(frames, key, func,
                  f"{key} long, start_seq long, end_seq long, frame_values array<double>")


def stream_gesture_clips(frames: DataFrame, key: str = "session", n: int = WINDOW) -> DataFrame:
    """One clip per take: its first ``n`` frames, dropped when a handless frame comes first.

    ``frames``: ``key, seq, take_no, value, has_hand``.  State: the open clip.
    """
    def step(st: dict, row: dict) -> list[dict]:
        if row["take_no"] != st["take"]:
            st.update(take=row["take_no"], buf=[], first=row["seq"], done=False)
        if st["done"]:
            return []
        if not row["has_hand"]:
            st.update(buf=[], done=True)
            return []
        st["buf"].append(row["value"])
        if len(st["buf"]) < n:
            return []
        clip = {"take_no": st["take"], "first_seq": st["first"], "last_seq": row["seq"], "clip_values": st["buf"]}
        st.update(buf=[], done=True)
        return [clip]

    func = _replay(step, ["take_no", "value", "has_hand"], {"take": None, "buf": [], "first": None, "done": False},
                   [key, "take_no", "first_seq", "last_seq", "clip_values"], key)
    return _apply(frames, key, func,
                  f"{key} long, take_no long, first_seq long, last_seq long, clip_values array<double>")


def stream_phrases(label_events: DataFrame, key: str = "session", repeats: int = REPEATS) -> DataFrame:
    """Debounce predictions and assemble phrases; one row per commit with its words and prompt.

    ``label_events``: ``key, seq, kind, label``.  State: the last predicted
    label, its run length and the word buffer.  A word is emitted at run
    positions ``repeats + 1``, ``2 * repeats + 1``, ...; undo pops the last
    word; commit emits the buffer (prompt in vocabulary order) and clears it.
    """
    def step(st: dict, row: dict) -> list[dict]:
        if row["kind"] == "commit":
            words = st["words"]
            prompt = PROMPT_PREFIX + " ".join(w for w in VOCABULARY if w in words)
            st["words"] = []
            return [{"words": words, "prompt": prompt}]
        if row["kind"] == "undo":
            st["words"] = st["words"][:-1]
            return []
        label = row["label"]
        st["run"] = st["run"] + 1 if label == st["last"] else 1
        st["last"] = label
        if st["run"] > 1 and (st["run"] - 1) % repeats == 0 and label is not None:
            if not st["words"] or st["words"][-1] != label:
                st["words"].append(label)
        return []

    def with_seq(step_fn):
        def wrapped(st, row):
            out = step_fn(st, row)
            for o in out:
                o["seq"] = row["seq"]
            return out
        return wrapped

    func = _replay(with_seq(step), ["kind", "label"], {"last": None, "run": 0, "words": []},
                   [key, "seq", "words", "prompt"], key)
    return _apply(label_events, key, func, f"{key} long, seq long, words array<string>, prompt string")
