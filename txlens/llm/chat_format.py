"""Conversations as training text, with the parts to learn from marked.

A template states, for each role, the markers around its texts, whether a
model learns from them, and which roles may come next.  The roles act as the
states of a finite-state machine: it starts in ``START``, each turn moves it
to the turn's role if the state before allows that, and the first turn it does
not allow leaves it in error for the rest of the conversation.  Such
conversations are formatted all the same and marked, so that a caller decides
what to do with them.

Markers that occur inside a text would end its turn early.  There a backslash
after the marker's first character keeps them apart, and one more if there are
some already, so that every text can be read back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: State of the machine before the first turn.
START = ""


@dataclass(frozen=True)
class Role:
    """Markers around a role's texts, whether they are learnt, and what may follow."""
    opening: str
    closing: str
    learn: bool = False
    then: tuple[str, ...] = ()


@dataclass(frozen=True)
class Template:
    """Roles by name.  ``other`` holds the markers around the name and the text
    of roles that the template does not name; the machine never allows them."""
    roles: dict[str, Role]
    first: tuple[str, ...]
    last: tuple[str, ...]
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    markers: tuple[str, ...] = field(init=False)

    def __post_init__(self):
        openings = [r.opening for r in self.roles.values()] + [self.other[0]]
        markers = [*openings, *(r.closing for r in self.roles.values()), *self.other[1:]]
        heads = "".join({m[:1] for m in markers})
        # Markers that cannot overlap are found the same way whatever text surrounds them.
        if any(len(m) < 2 or m[0] == "\\" or set(m[1:]) & set(heads + "\\") for m in markers):
            raise ValueError("a marker needs two characters or more, and none may hold a backslash or another's first character inside")
        if len(set(openings)) < len(openings):
            raise ValueError("each role needs its own opening marker")
        object.__setattr__(self, "markers", tuple(dict.fromkeys(markers)))


INSTRUCT = Template(
    roles={
        "system": Role("[SYS]", "[/SYS]", then=("user",)),
        "user": Role("[INST]", "[/INST]", then=("assistant",)),
        "assistant": Role("<s>", "</s>", learn=True, then=("user",)),
    },
    first=("system", "user"),
    last=("assistant",),
)


def _any(texts) -> str:
    """A pattern for any of the texts.  Java reads what Python escapes."""
    return "|".join(re.escape(t) for t in sorted(texts, key=len, reverse=True))


def _split_markers(template: Template) -> str:
    """A marker's first character, backslashes, and its rest."""
    return "|".join(f"(?<={re.escape(m[0])})(?=\\\\*{re.escape(m[1:])})" for m in template.markers)


def escape(text: Column, template: Template = INSTRUCT) -> Column:
    """``text`` without any marker in it."""
    return F.regexp_replace(text, F.lit(_split_markers(template)), F.lit("\\\\"))


def unescape(text: Column, template: Template = INSTRUCT) -> Column:
    """The text that :func:`escape` was given."""
    inside = "|".join(f"(?<={re.escape(m[0])})\\\\(?=\\\\*{re.escape(m[1:])})" for m in template.markers)
    return F.regexp_replace(text, F.lit(inside), F.lit(""))


def _by_role(role: Column, template: Template, value, other: Column) -> Column:
    out = other
    for name, r in template.roles.items():
        out = F.when(role == name, F.lit(value(r))).otherwise(out)
    return out


def turn_segments(turns: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """One row per turn of ``turns`` (conv_id, turn, role, text): its number
    ``position`` in the conversation, from 0, its ``segments`` (text, learn),
    and ``allowed``, false from the first turn that the machine does not allow.

    Turns are ordered by ``turn``, null first; ties by role and text, so that
    reruns agree.  Repeated rows are turns of their own.  A null role or text is
    empty.  Rows without conv_id take no part, other columns are ignored, and an
    empty table gives an empty one.  A turn may be as long as a string can be.
    """
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    role, state = F.col("role"), F.coalesce(F.lag("role").over(order), F.lit(START))
    step = F.when(F.row_number().over(order) == 1, role.isin(*template.first))
    for name, r in template.roles.items():
        step = step.when(state == name, role.isin(*r.then))
    opening, named, closing = template.other
    start = _by_role(role, template, lambda r: r.opening, F.concat(F.lit(opening), escape(role, template), F.lit(named)))
    end = _by_role(role, template, lambda r: r.closing, F.lit(closing))
    learn = _by_role(role, template, lambda r: r.learn, F.lit(False))
    return rows.select(
        "conv_id", (F.row_number().over(order) - 1).alias("position"), "role", F.coalesce(step, F.lit(False)).alias("step"),
        F.array(F.struct(start.alias("text"), F.lit(False).alias("learn")),
                F.struct(escape(F.col("text"), template).alias("text"), learn.alias("learn")),
                F.struct(end.alias("text"), F.lit(False).alias("learn"))).alias("segments"),
    ).select("conv_id", "position", "role", "segments", F.min("step").over(
        Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)).alias("allowed"))


def format_conversations(turns: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """One row per conversation: conv_id, ``segments`` in order, and ``valid``,
    true if the machine allowed every turn and may stop after the last.  Joined,
    the segments' texts are the training text.

    A conversation becomes one row, so it must fit a string.  For odd rows see
    :func:`turn_segments`.
    """
    parts = turn_segments(turns, template).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "segments"))).alias("parts"),
        F.min("allowed").alias("allowed"), F.max_by("role", "position").isin(*template.last).alias("ended"))
    return parts.select("conv_id", F.flatten(F.col("parts.segments")).alias("segments"),
                        (F.col("allowed") & F.col("ended")).alias("valid"))


def training_text(segments: Column) -> Column:
    return F.array_join(segments["text"], "")


def learnt_text(segments: Column, template: Template = INSTRUCT) -> Column:
    """All text that a model learns from, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learn"]), lambda s: unescape(s["text"], template)), "")


def read_turns(text: Column, template: Template = INSTRUCT) -> Column:
    """The turns (role, text) that a training text was made from."""
    openings = {r.opening: name for name, r in template.roles.items()}
    head = _any([*openings, template.other[0]])
    # Each turn ends at the first closing marker, as no text holds one.
    tail = _any({r.closing for r in template.roles.values()} | {template.other[2]})

    def parse(t: Column) -> Column:
        opening = F.regexp_extract(t, f"^(?:{head})", 0)
        body = F.regexp_replace(t, F.lit(f"^(?:{head})|(?:{tail})$"), F.lit(""))
        cut = F.locate(template.other[1], body)
        role, said = F.substring(body, F.lit(1), cut - 1), F.substring(body, cut + len(template.other[1]), F.length(body))
        out = F.struct(unescape(role, template).alias("role"), unescape(said, template).alias("text"))
        for marker, name in openings.items():
            out = F.when(opening == marker, F.struct(F.lit(name).alias("role"), unescape(body, template).alias("text"))).otherwise(out)
        return out

    return F.transform(F.regexp_extract_all(text, F.lit(f"(?s)(?:{head}).*?(?:{tail})"), F.lit(0)), parse)
