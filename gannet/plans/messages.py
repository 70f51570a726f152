"""Chat messages: blank filtering, keyword moderation, stateless requests and logged replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gannet.functions.text import contains_any, strip_edges
from gannet.operators.history import day_bucket, prior_aggregates
from gannet.sources.tables import Tables

# Restricted topics and the fixed refusal given for them.
BLOCKED_KEYWORDS = ["politics", "religion", "election", "god", "president", "vote"]
REFUSAL = "⚠️ That topic is restricted."
APOLOGY = "Sorry, I encountered an error. Please try again."
SYSTEM_PROMPT = "You are a helpful assistant."
DEFAULT_MODEL = "gpt-3.5-turbo"


def user_messages(conversations: DataFrame) -> DataFrame:
    """User turns, trimmed of edge whitespace of any kind; null or blank messages dropped."""
    msgs = conversations.where(F.col("role") == "user").select(
        "conv_id", "turn", strip_edges("text").alias("message"))
    return msgs.where(F.col("message").isNotNull() & (F.length("message") > 0))


def moderate(messages: DataFrame, keywords: list[str] | None = None) -> DataFrame:
    """Flag messages containing a keyword (substring, any case); flagged ones get the refusal."""
    kw = BLOCKED_KEYWORDS if keywords is None else keywords
    blocked = contains_any("message", kw)
    return messages.select("conv_id", "turn", "message", blocked.alias("blocked"),
                           F.when(blocked, F.lit(REFUSAL)).alias("reply"))


def chat_requests(moderated: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """One JSON request per allowed message: the system instruction, then the user's message."""
    body = F.struct(F.lit(model).alias("model"), F.array(
        F.struct(F.lit("system").alias("role"), F.lit(SYSTEM_PROMPT).alias("content")),
        F.struct(F.lit("user").alias("role"), F.col("message").alias("content"))).alias("messages"))
    return moderated.where(~F.col("blocked")).select("conv_id", "turn", F.to_json(body).alias("request"))


def chat_replies(responses: DataFrame) -> DataFrame:
    """The first choice's message content on status 200, else ``Error: <status>``."""
    content = F.get_json_object("body", "$.choices[0].message.content")
    return responses.select("message_id", F.when(F.col("status") == 200, content)
                            .otherwise(F.concat(F.lit("Error: "), F.col("status").cast("string"))).alias("reply"))


def chat_transcript(log: DataFrame) -> DataFrame:
    """What was shown in each chat window: chat_id, line (from 1), speaker and text.

    ``log`` has message_id, chat_id, sent_at, message and the service's status and
    body; rows with one message_id are copies.  Blank messages were never shown.  The
    bot answers a restricted topic with the refusal whatever the service said, an
    error status with that status, an answer with its text, and anything else with
    an apology.
    """
    messages = log.dropDuplicates(["message_id"]).withColumn("message", strip_edges("message")).where("message <> ''")
    # The parser stops after the first value.  Inside a list, whatever follows makes the text invalid or a second item.
    parsed = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))
    answer = F.try_variant_get(parsed, "$[0].choices[0].message.content", "variant")
    alone = F.try_variant_get(parsed, "$[1]", "variant").isNull()
    content = F.when(alone & (F.schema_of_variant(answer) == "STRING"), F.variant_get(answer, "$", "string"))
    reply = (F.when(contains_any("message", BLOCKED_KEYWORDS), REFUSAL)
             .when(F.col("status") != 200, F.concat(F.lit("Error: "), F.col("status").cast("string")))
             .otherwise(F.coalesce(F.when(F.col("status") == 200, content), F.lit(APOLOGY))))
    numbered = prior_aggregates(messages.withColumn("reply", reply).select("chat_id", "sent_at", "message_id", "message", "reply"),
                                by=["chat_id"], order=["sent_at", "message_id"], bucket=day_bucket("sent_at"),
                                sums={"before": F.lit(1).cast("bigint")})
    lines = F.array(*[F.struct((2 * F.col("before") + n).alias("line"), F.lit(speaker).alias("speaker"),
                               F.col(text).alias("text")) for n, speaker, text in ((1, "user", "message"), (2, "bot", "reply"))])
    return numbered.select("chat_id", F.explode(lines).alias("shown")).select("chat_id", "shown.*")


def chat_transcript_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chat_transcript(Tables(spark, tables_dir).chat_log)


def moderate_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return moderate(user_messages(Tables(spark, tables_dir).conversations))


def chat_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chat_requests(moderate(user_messages(Tables(spark, tables_dir).conversations)))
