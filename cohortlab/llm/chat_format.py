"""Renders chats as training text that a deterministic parser reads back without loss.

A turn is rendered as ``<s>role[INST]text</s>``. Texts may hold these control
strings themselves, so every turn is first rendered as it is and parsed again;
where the parser does not recover the same role and text, the characters that
can start a control string are escaped, which makes the round trip exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

OPEN, BODY, CLOSE = "<s>", "[INST]", "</s>"
ESCAPES = (("\\", "\\0"), ("<", "\\1"), ("[", "\\2"))


def escape(text: Column) -> Column:
    for plain, escaped in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a rendered chat: what stands between control strings, unescaped."""
    pieces = F.filter(F.split(formatted, CLOSE), lambda piece: piece != "")

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, BODY, 1)
        return F.struct(unescape(F.replace(role, F.lit(OPEN), F.lit(""))).alias("role"),
                        unescape(F.substr(piece, F.length(role) + len(BODY) + 1)).alias("text"))

    return F.transform(pieces, turn)


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(BODY), text, F.lit(CLOSE))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row for each conversation: conv_id, formatted, and loss_spans, which a model is trained on.

    ``turns`` has conv_id, turn, role and text; null roles and texts count as
    empty. Turns are in order of turn, ties in order of role and text, and
    repeated rows stay. loss_spans are the (start, length) in characters of the still escaped
    assistant texts in ``formatted``.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    plain = _render(F.col("role"), F.col("text"))
    source = F.array(F.struct("role", "text"))
    rows = rows.withColumn("safe", parse(plain) == source)
    body = F.when(F.col("safe"), F.col("text")).otherwise(escape(F.col("text")))
    name = F.when(F.col("safe"), F.col("role")).otherwise(escape(F.col("role")))
    rows = rows.withColumns({"body": body, "name": name})
    entry = F.struct("turn", "role", "text", _render(F.col("name"), F.col("body")).alias("rendered"), F.length(
        F.concat(F.lit(OPEN), "name", F.lit(BODY))).alias("lead"), F.length("body").alias("chars"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(entry)).alias("turns"))
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    spans = F.aggregate("turns", start, lambda done, t: F.struct(
        (done["end"] + F.length(t["rendered"])).alias("end"),
        F.when(t["role"] == "assistant", F.concat(done["spans"], F.array(F.struct(
            (done["end"] + t["lead"]).alias("start"), t["chars"].alias("length"))))).otherwise(done["spans"]).alias("spans")),
        lambda done: done["spans"])
    return chats.select("conv_id", F.array_join(F.transform("turns", lambda t: t["rendered"]), "").alias("formatted"),
                        spans.alias("loss_spans"))


def read_back(chats: DataFrame) -> DataFrame:
    """Adds what the rendered text itself says: turns, and loss_text (all text under the loss spans, unescaped)."""
    under = F.transform("loss_spans", lambda s: unescape(F.substr("formatted", s["start"] + 1, s["length"])))
    return chats.withColumns({"turns": parse(F.col("formatted")), "loss_text": F.array_join(under, "")})
