"""Chat formatting: heterogeneous records to canonical turns, and turns to one training text.

Records come in layouts: a prompt with its response, an instruction with its
input and output, or a list of messages. The paths of the nested fields that a
record fills are hashed into a fingerprint, and the fingerprint selects a
declarative layout that says which path is whose turn. Fields that no layout
names, such as a source or a date, don't count.

The template marks turns with control strings. Inside texts these, and those of
other common templates, are broken up by an escape that is undone on reading.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role: string, text: string>>"
TURN_START, TURN_TEXT, TURN_END = "<|turn|>", "<|text|>", "<|end|>"
CONTROLS = (TURN_START, TURN_TEXT, TURN_END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")


@dataclass(frozen=True)
class Layout:
    """Which fields of a record hold its turns.

    turns: (role, path) in the order of speaking. Or messages: the path of a list
    of structs, whose fields role_field and text_field hold role and text.
    A record may lack the optional paths; a turn whose path it lacks is left out.
    """

    turns: tuple[tuple[str, str], ...] = ()
    messages: str | None = None
    role_field: str = "role"
    text_field: str = "content"
    optional: tuple[str, ...] = ()

    def path_sets(self) -> list[list[str]]:
        """Every set of field paths that a record of this layout can fill."""
        if self.messages:
            needed = {f"{self.messages}[].{self.role_field}", f"{self.messages}[].{self.text_field}"}
        else:
            needed = {path for _, path in self.turns}
        free = [p for p in needed if p in self.optional or p.rpartition(".")[2] in self.optional]
        return [sorted(needed - set(left_out)) for n in range(len(free) + 1) for left_out in combinations(free, n)]


LAYOUTS = (
    Layout(messages="messages", optional=("role", "content")),
    Layout(messages="conversations", role_field="from", text_field="value", optional=("from", "value")),
    Layout(turns=(("user", "prompt"), ("assistant", "response")), optional=("response",)),
    Layout(turns=(("user", "prompt"), ("assistant", "completion")), optional=("completion",)),
    Layout(turns=(("system", "system"), ("user", "prompt"), ("assistant", "response")), optional=("response",)),
    Layout(turns=(("system", "system"), ("user", "prompt"), ("assistant", "completion")), optional=("completion",)),
    Layout(turns=(("system", "instruction"), ("user", "input"), ("assistant", "output")), optional=("output",)),
    Layout(turns=(("user", "instruction"), ("assistant", "output")), optional=("output",)),
    Layout(turns=(("user", "data.question"), ("assistant", "data.answer")), optional=("data.answer",)),
)
#: Other names for the same speakers.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _filled_paths(kind: T.DataType, value: Column, path: str, known: set[str]) -> list[Column]:
    """For each known path at or below value the path if the record fills it, else null. [] stands for any element of a list."""
    if isinstance(kind, T.StructType):
        return [c for f in kind.fields for c in _filled_paths(f.dataType, value[f.name], f"{path}.{f.name}" if path else f.name, known)]
    if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType):
        names = [name for name in kind.elementType.names if f"{path}[].{name}" in known]
        return [F.when(F.exists(value, lambda x: x.getField(name).isNotNull()), F.lit(f"{path}[].{name}")) for name in names]
    return [F.when(value.isNotNull(), F.lit(path))] if path in known else []


def fingerprint(record: Column, kind: T.StructType, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """A hash of the nested field paths that the record fills, of those that layouts name, whatever their order in the schema."""
    known = {path for layout in layouts for paths in layout.path_sets() for path in paths}
    filled = F.array(*_filled_paths(kind, record, "", known)).cast("array<string>")
    return F.xxhash64(F.array_join(F.array_sort(F.array_compact(filled)), "|"))


def _has(kind: T.DataType, path: str) -> bool:
    for name in path.replace("[]", "").split("."):
        kind = kind.elementType if isinstance(kind, T.ArrayType) else kind
        if not isinstance(kind, T.StructType) or name not in kind.names:
            return False
        kind = kind[name].dataType
    return True


def _turns(layout: Layout, record: Column, kind: T.StructType) -> Column:
    def turn(role: Column, text: Column) -> Column:
        return F.struct(role.cast("string").alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))

    def field(message: Column, fields: T.StructType, name: str) -> Column:
        return message[name] if name in fields.names else F.lit(None)

    if layout.messages:
        of = record[layout.messages]
        fields = kind[layout.messages].dataType.elementType
        names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])

        def canonical(m: Column) -> Column:
            role = F.coalesce(field(m, fields, layout.role_field).cast("string"), F.lit(""))
            return turn(F.coalesce(names[role], role), field(m, fields, layout.text_field))

        return F.transform(of, canonical)
    found = []
    for role, path in layout.turns:
        if _has(kind, path):
            value = record
            for name in path.split("."):
                value = value[name]
            found.append(F.when(value.isNotNull(), turn(F.lit(role), value)))
    return F.array_compact(F.array(*found))


def canonical_turns(records: DataFrame, id_column: str, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """The id, fingerprint and canonical turns of each record; all columns but the id belong to the record.

    In messages, a missing role is "" and a missing text is empty. A prompt without a
    response gives its own turn alone. A record that matches no layout, for example one
    that fills no field, keeps its row with null turns.
    """
    kind = T.StructType([f for f in records.schema.fields if f.name != id_column])
    rows = records.select(F.col(id_column), F.struct(*[F.col(f"`{n}`") for n in kind.names]).alias("record"))
    rows = rows.withColumn("fingerprint", fingerprint(F.col("record"), kind, layouts))
    turns = F.lit(None).cast(TURNS)
    for layout in reversed(layouts):
        usable = [paths for paths in layout.path_sets() if all(_has(kind, p) for p in paths)]
        if usable and (not layout.messages or _has(kind, layout.messages)):
            known = [F.xxhash64(F.lit("|".join(paths))) for paths in usable if paths]
            turns = F.when(F.col("fingerprint").isin(*known), _turns(layout, F.col("record"), kind)).otherwise(turns)
    return rows.select(id_column, "fingerprint", turns.alias("turns"))


def escaped(text: Column) -> Column:
    """text without any control string in it: each is broken after its first character, and backslashes are doubled."""
    inner = "|".join(f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in CONTROLS)
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), inner, r"\\-")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(?:(\\)|-)", "$1")


def formatted(turns: DataFrame, id_column: str) -> DataFrame:
    """Each record's turns as segments of one training text.

    Returns the id and segments, structs of text and loss: the texts joined in order
    are the formatted text, and loss is true for what the model is trained to say,
    the assistant's words. Null turns give no segments.
    """

    def segments(turn: Column) -> Column:
        text = escaped(turn["text"])
        said = turn["role"] == "assistant"
        return F.array(
            F.struct(F.concat(F.lit(TURN_START), escaped(turn["role"]), F.lit(TURN_TEXT)).alias("text"), F.lit(False).alias("loss")),
            F.struct(text.alias("text"), said.alias("loss")),
            F.struct(F.lit(TURN_END).alias("text"), F.lit(False).alias("loss")),
        )

    return turns.select(id_column, F.flatten(F.transform(F.coalesce("turns", F.array().cast(TURNS)), segments)).alias("segments"))


def read_back(texts: DataFrame, id_column: str) -> DataFrame:
    """The id, formatted text, turns and trained-on text of formatted records, taken from the segments alone."""
    joined = texts.select(id_column, "segments", F.array_join("segments.text", "").alias("formatted"))
    pieces = F.filter(F.split("formatted", re.escape(TURN_END)), lambda p: p != "")

    def turn(piece: Column) -> Column:
        parts = F.split(piece, re.escape(TURN_TEXT), 2)
        return F.struct(
            unescaped(F.substring(parts[0], len(TURN_START) + 1, 1 << 30)).alias("role"), unescaped(parts[1]).alias("text")
        )

    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"]))
    return joined.select(id_column, "formatted", F.transform(pieces, turn).alias("turns"), F.array_join(trained, "").alias("trained"))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format conversations given as one row per turn, read them back, and return digests.

    messages has conv_id, turn, role and text. Turns are ordered by turn, rows of the
    same turn by role and text; a null role or text is empty, repeated rows count.
    """
    ordered = F.array_sort(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))))
    records = messages.groupBy("conv_id").agg(ordered.alias("messages")).select(
        "conv_id", F.transform("messages", lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content"))).alias("messages")
    )
    back = read_back(formatted(canonical_turns(records, "conv_id"), "conv_id"), "conv_id")
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
