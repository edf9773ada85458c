"""Chat formatting with budgeted windows.

A long conversation becomes several training texts of at most SPAN_TOKENS tokens. Running sums of turn
lengths assign each turn to a span, so spans begin and end between turns and every turn is new in
exactly one. A span's text opens with the conversation's system turn, repeats at most
HISTORY_TOKENS tokens of the turns before it, and marks as loss only the assistant turns new in it.
System turn, history and new turns all count towards the budget.

Each turn is written as ``<s>role``, a line end, its text and ``</s>``. Control strings that occur in
a text get a backslash after their first character, or one more where they have some already, so
none can be taken for a mark and the original text can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPAN_TOKENS, HISTORY_TOKENS = 2048, 512
#: Characters that count as one token, and tokens added for a turn's marks.
TOKEN_CHARS, TURN_TOKENS = 4, 4
#: Share of the room for new turns after which the next span begins; the rest takes the last turn's end.
STRETCH = 0.75

_OPEN, _CLOSE = "<s>", "</s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*/?(?:s>|INST\]))", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*/?(?:s>|INST\]))", r"$1$2")


def format_chats(conversations: DataFrame, span_tokens: int = SPAN_TOKENS, history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """Training texts of conversations (conv_id, turn, role, text), one row per span.

    Columns: conv_id, span (from 1), text, n_repeated (turns at its start that earlier spans had)
    and loss (start and end in code points of each stretch to learn from). Null roles and texts
    count as empty; rows of one turn are all kept, ordered by role and text. The first system turn is
    repeated in every later span. Turns stay whole: where the system turn and one new turn alone exceed
    the budget, they make a longer span, without history.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    by_span = Window.partitionBy("conv_id").orderBy("span")
    turns = (
        conversations.select("conv_id", "turn", role.alias("role"), escape(text).alias("body"))
        .withColumn("tokens", F.ceil(F.length("body") / TOKEN_CHARS) + TURN_TOKENS)
        .withColumn("seq", F.row_number().over(order))
        .withColumn("system", (F.col("role") == "system") & (F.count_if(F.col("role") == "system").over(order.rowsBetween(Window.unboundedPreceding, 0)) == 1))
        # The system turn is in every span, so it takes from the room for new turns instead of counting as one.
        .withColumn("prompt", F.sum(F.when(F.col("system"), F.col("tokens")).otherwise(0)).over(Window.partitionBy("conv_id")))
        .withColumn("tokens", F.when(F.col("system"), 0).otherwise(F.col("tokens")))
        .withColumn("before", F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens"))
        .withColumn("room", F.greatest(span_tokens - F.col("prompt") - history_tokens, F.floor((span_tokens - F.col("prompt")) / 2), F.lit(1)))
        # Turns that begin in the same stretch share a span. Only the last can reach beyond the room: it gets its own.
        .withColumn("stretch", F.floor(F.col("before") / F.ceil(F.col("room") * STRETCH)))
        .withColumn("start", F.min("before").over(Window.partitionBy("conv_id", "stretch")))
        .withColumn("apart", (F.col("before") > F.col("start")) & (F.col("before") + F.col("tokens") - F.col("start") > F.col("room")))
        .withColumn("span", F.dense_rank().over(Window.partitionBy("conv_id").orderBy("stretch", "apart")))
        .withColumn("next_start", F.min("before").over(by_span.rangeBetween(1, 1)))
        .withColumn("next_tokens", F.sum("tokens").over(by_span.rangeBetween(1, 1)))
        .withColumn("last_span", F.max("span").over(Window.partitionBy("conv_id")))
    )
    later = F.when(F.col("system") & (F.col("last_span") > F.col("span")), F.sequence(F.col("span"), F.col("last_span"))).when(
        F.col("next_start") - F.col("before") <= F.least(F.lit(history_tokens), span_tokens - F.col("prompt") - F.col("next_tokens")), F.array("span", F.col("span") + 1)
    ).otherwise(F.array("span"))
    placed = turns.select("conv_id", "seq", "role", "body", F.col("span").alias("own"), F.explode(later).alias("span"))
    head = F.concat(F.lit(_OPEN), escape(F.col("role")), F.lit("\n"))
    so_far = Window.partitionBy("conv_id", "span").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    pieces = (
        placed.withColumn("piece", F.concat(head, "body", F.lit(_CLOSE)))
        .withColumn("end", F.sum(F.length("piece")).over(so_far) - len(_CLOSE))
        .withColumn("fresh", F.col("own") == F.col("span"))
        .withColumn("target", F.when(F.col("fresh") & (F.col("role") == "assistant"), F.struct((F.col("end") - F.length("body")).cast("long").alias("start"), F.col("end").cast("long").alias("end"))))
    )
    return pieces.groupBy("conv_id", "span").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("seq", "piece"))), lambda p: p["piece"]), "").alias("text"),
        F.count_if(~F.col("fresh")).alias("n_repeated"), F.array_sort(F.collect_list("target")).alias("loss"),
    )


def read_back(chats: DataFrame) -> DataFrame:
    """Per conversation what its formatted texts hold: the number and a digest of its turns, and the
    characters and a digest of the text to learn from."""
    turns = F.slice(F.split("text", _CLOSE), F.col("n_repeated").cast("int") + 1, F.size(F.split("text", _CLOSE)) - 1 - F.col("n_repeated").cast("int"))
    learned = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int"))))
    spans = chats.select(
        "conv_id", "span", F.length("text").alias("chars"),
        F.transform(turns, lambda t: F.concat(unescape(F.substr(t, F.lit(len(_OPEN) + 1))), F.lit("\n"))).alias("turns"), F.array_join(learned, "").alias("learned"),
    )
    whole = lambda c: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("span", F.col(c).alias("part")))), lambda s: s["part"]), "")
    return (
        spans.withColumn("n_turns", F.size("turns")).withColumn("turns", F.array_join("turns", ""))
        .groupBy("conv_id").agg(F.sum("n_turns").alias("n_turns"), whole("turns").alias("turns"), whole("learned").alias("learned"), F.sum("chars").alias("formatted_chars"))
        .select(
            "conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars",
        )
    )
