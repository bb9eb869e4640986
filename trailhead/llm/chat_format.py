"""Conversations as training text: a template per role, with loss only on what the model shall learn to say.

The roles of a conversation run through a finite-state machine whose states are the roles themselves: a
template says how a turn is marked, whether its text is learned, and which roles it may follow. Turns out of
order are formatted all the same and flagged, so a caller decides whether to drop or repair them.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhead.llm.components import save
from trailhead.llm.digests import joined_digests
from trailhead.operators.ordered import with_previous

START = ""  # the state before the first turn
BUCKET_TURNS = 4096
ORDER = ["at", "role", "head", "digest"]


@dataclass(frozen=True)
class Speaker:
    """How the turns of a role are written and where they may stand."""

    opens: str
    closes: str
    follows: tuple[str, ...]
    learned: bool = False


TEMPLATE = {
    "system": Speaker("<<SYS>>", "<</SYS>>", (START,)),
    "user": Speaker("[INST]", "[/INST]", (START, "system", "assistant")),
    "assistant": Speaker("", "</s>", ("user",), learned=True),
}
# Any other role is written with its name and fits nowhere.
NAME_OPENS, NAME_CLOSES, OTHER_CLOSES = "[ROLE]", "[/ROLE]", "[/TURN]"


def _controls(template: Mapping[str, Speaker]) -> list[str]:
    marks = {m for s in template.values() for m in (s.opens, s.closes)} | {NAME_OPENS, NAME_CLOSES, OTHER_CLOSES}
    return sorted(marks - {""})


def escape(text: Column, template: Mapping[str, Speaker] = TEMPLATE) -> Column:
    """``text`` with a backslash after the first character of each control string, so that none is left in it."""
    # Where backslashes already stand there, one more is added; all other text stays as it is.
    spots = "|".join(rf"(?<={re.escape(c[0])})(?=\\*+{re.escape(c[1:])})" for c in _controls(template))
    return F.regexp_replace(text, spots, r"\\")


def unescape(text: Column, template: Mapping[str, Speaker] = TEMPLATE) -> Column:
    """What ``escape`` was given."""
    spots = "|".join(rf"(?<={re.escape(c[0])})\\(?=\\*+{re.escape(c[1:])})" for c in _controls(template))
    return F.regexp_replace(text, spots, "")


def format_turns(turns: DataFrame, template: Mapping[str, Speaker] = TEMPLATE) -> DataFrame:
    """``conv_id, at, role, head, digest, in_order, segments``: each turn as segments of text with loss flags.

    ``turns`` has ``conv_id, turn, role, text``; other columns are left out. A conversation's text is its
    segments in the order of ``ORDER``: by ``turn`` (null first), then role and text. Repeated rows are turns
    of their own. Null roles and texts count as empty. ``in_order`` tells whether the role may follow the one
    before it. An empty table gives no rows.
    """
    t = turns.select(
        "conv_id", F.coalesce("turn", F.lit(-(2**63))).alias("at"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    t = t.withColumn("head", F.substring("text", 1, 32)).withColumn("digest", F.md5("text"))
    bucket = F.floor(F.col("at") / BUCKET_TURNS).cast("long")
    t = with_previous(t, ["conv_id"], [F.col(c) for c in ORDER], bucket, ["role"])
    state = F.coalesce("prev.role", F.lit(START))
    fits, parts = F.lit(False), None
    part = lambda text, loss=False: F.struct(text.alias("text"), F.lit(loss).alias("loss"))
    text = escape(F.col("text"), template)
    for role, s in template.items():
        here = F.array(part(F.lit(s.opens)), part(text, s.learned), part(F.lit(s.closes)))
        mine = F.col("role") == role
        fits = fits | (mine & state.isin(*s.follows) & (F.col("prev").isNull() == (state == START)))
        parts = F.when(mine, here) if parts is None else parts.when(mine, here)
    named = F.concat(F.lit(NAME_OPENS), escape(F.col("role"), template), F.lit(NAME_CLOSES))
    parts = parts.otherwise(F.array(part(named), part(text), part(F.lit(OTHER_CLOSES))))
    return t.select("conv_id", *ORDER, fits.alias("in_order"), parts.alias("segments"))


def read_turns(formatted: DataFrame, template: Mapping[str, Speaker] = TEMPLATE) -> DataFrame:
    """``conv_id``, order, ``formatted, said_by, said, learned``: role, text and learned text, parsed from the segments."""
    whole = F.array_join("segments.text", "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]), "")
    f = formatted.select("conv_id", *ORDER, "in_order", whole.alias("formatted"), unescape(learned, template).alias("learned"))
    text, size = F.col("formatted"), F.length("formatted")
    inside = lambda start, closes: F.substring(text, start + F.lit(1), size - start - F.lit(len(closes)))
    name_ends = F.locate(NAME_CLOSES, text)
    name = F.substring(text, F.lit(len(NAME_OPENS) + 1), name_ends - F.lit(len(NAME_OPENS) + 1))
    role = F.when(text.startswith(NAME_OPENS), unescape(name, template))
    said = F.when(text.startswith(NAME_OPENS), inside(name_ends + F.lit(len(NAME_CLOSES) - 1), OTHER_CLOSES))
    for r, s in sorted(template.items(), key=lambda x: -len(x[1].opens)):
        role = role.when(text.startswith(s.opens), r)
        said = said.when(text.startswith(s.opens), inside(F.lit(len(s.opens)), s.closes))
    return f.select("*", role.alias("said_by"), unescape(said, template).alias("said"))


def format_report(turns: DataFrame, template: Mapping[str, Speaker] = TEMPLATE) -> DataFrame:
    """Per conversation, from the written segments: turns, lengths and digests of all turns and of the learned text.

    ``in_order`` is true if every turn may follow the one before it.
    """
    t = read_turns(save(format_turns(turns, template), "chat_segments"), template)
    counts = t.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("n_turns"),
        F.sum(F.length("learned")).alias("loss_chars"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
        F.every("in_order").alias("in_order"),
    )
    spoken = F.concat("said_by", F.lit("\n"), "said", F.lit("\n"))
    t = t.withColumn("turns_sha256", spoken).withColumn("loss_sha256", F.col("learned"))
    digests = joined_digests(t, "conv_id", ORDER, ["turns_sha256", "loss_sha256"])
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]
    return counts.join(digests, "conv_id").select(*names)
