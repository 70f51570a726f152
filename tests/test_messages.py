import datetime as dt
import json
from collections import Counter

import pandas as pd
import pytest

from gannet.plans import attendance, messages
from tests.oracle import duck


def _conversations(spark, rows):
    # Made-up chat turns for the test.
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


def test_moderation_rules(spark):
    conv = _conversations(spark, [
        (1, 0, "user", "  Natural SELECTION\t\n"), (1, 1, "assistant", "politics"), (1, 2, "user", "hello"),
        (2, 0, "user", " \t\n "), (2, 1, "user", None), (2, 2, "User", "vote now"), (3, 0, "user", "devoted fan"),
        (3, 1, "user", " hi ")])
    got = {(r.conv_id, r.turn): (r.message, r.blocked, r.reply)
           for r in messages.moderate(messages.user_messages(conv)).collect()}
    assert got == {
        (1, 0): ("Natural SELECTION", True, messages.REFUSAL),
        (1, 2): ("hello", False, None),
        (3, 0): ("devoted fan", True, messages.REFUSAL),
        (3, 1): ("hi", False, None),
    }


def test_chat_requests_are_stateless_json(spark):
    conv = _conversations(spark, [(1, 0, "user", " What's up? "), (1, 2, "user", "the election"),
                                  (1, 4, "user", 'say "hi"')])
    rows = messages.chat_requests(messages.moderate(messages.user_messages(conv)), model="m-1").collect()
    parsed = {r.turn: json.loads(r.request) for r in rows}
    assert set(parsed) == {0, 4}
    assert parsed[4] == {"model": "m-1", "messages": [
        {"role": "system", "content": "You are a helpful assistant."}, {"role": "user", "content": 'say "hi"'}]}
    assert parsed[0]["messages"][1]["content"] == "What's up?"


def test_chat_replies(spark):
    responses = spark.createDataFrame(
        [("a", 200, json.dumps({"choices": [{"message": {"content": "Hi!"}}, {"message": {"content": "x"}}]})),
         ("b", 429, None), ("c", 500, "{}")], "message_id string, status int, body string")
    got = {r.message_id: r.reply for r in messages.chat_replies(responses).collect()}
    assert got == {"a": "Hi!", "b": "Error: 429", "c": "Error: 500"}


def test_log_validation_rules(spark):
    t = dt.datetime(2023, 3, 1, 8, 0, 0)
    # Made-up clock log rows, one delivered twice.
    logs = spark.createDataFrame(
        [(1, 10, "IN", t), (1, 10, "IN", t), (2, 10, "OUT", None), (3, 11, None, t), (4, 11, "", t),
         (5, 12, "in", t), (6, 12, " IN", t), (7, None, "BREAK", t)],
        "id long, user_id long, log_type string, timestamp timestamp_ntz")
    got = {r.id: (r.accepted, r.timestamp is not None) for r in attendance.validate_logs(logs).collect()}
    assert got == {1: (True, True), 2: (True, True), 3: (True, True), 4: (False, True), 5: (False, True),
                   6: (False, True), 7: (False, True)}


def _shown_reply(message, status, body):
    if any(word in message.lower() for word in messages.BLOCKED_KEYWORDS):
        return messages.REFUSAL
    if status not in (None, 200):
        return f"Error: {status}"
    try:
        content = json.loads(body)["choices"][0]["message"]["content"] if status == 200 else None
    except (TypeError, ValueError, LookupError):
        content = None
    return content if isinstance(content, str) else messages.APOLOGY


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_transcript_shows_what_a_replay_of_the_log_shows(spark, request, folder):
    log = duck(request.getfixturevalue(folder), "SELECT DISTINCT * FROM chat_log ORDER BY chat_id, sent_at, message_id")
    expected, lines = [], Counter()
    for r in log.itertuples():
        message = r.message.strip() if isinstance(r.message, str) else ""
        if message:
            status = None if pd.isna(r.status) else int(r.status)
            for speaker, text in (("user", message), ("bot", _shown_reply(message, status, r.body))):
                lines[r.chat_id] += 1
                expected.append((r.chat_id, lines[r.chat_id], speaker, text))
    got = messages.chat_transcript_job(spark, request.getfixturevalue(folder)).collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_answers_that_are_not_quite_an_answer(spark):
    # Made-up bodies: a number, nothing, text after the JSON, an escape, a cut-off body.
    answer = '{"choices": [{"message": {"content": %s}}]}'
    bodies = [answer % "5", answer % "null", answer % '"ok"' + " x", answer % '"a\\u00e9\\n\\""', answer[:30], "", "[]", answer % '""']
    rows = [(i, 1, dt.datetime(2024, 4, 1), f"m{i}", 200, body) for i, body in enumerate(bodies)]
    log = spark.createDataFrame(rows, "message_id long, chat_id long, sent_at timestamp_ntz, message string, status int, body string")
    got = {r.line: r.text for r in messages.chat_transcript(log).collect()}
    assert [got[2 * i + 2] for i in range(len(bodies))] == [_shown_reply("m", 200, body) for body in bodies]
