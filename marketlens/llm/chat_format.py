"""Conversations of any known layout, formatted as one training text with a loss mask.

The paths of the fields that a record fills (``messages[].role``, ``instruction``, ...) are hashed to a fingerprint,
and the fingerprint selects a declarative mapping to turns of (role, text). The template then writes::

    <|turn|>role\\ntext<|end|>\\n

Inside roles and texts ``\\`` becomes ``\\b`` and ``<|`` becomes ``\\l``, so nothing in them can read as a mark, and
``read_turns`` restores them exactly. Everything runs as built-in expressions.

Defined cases: a null text is empty, a null role is empty, a null conversation id is a conversation of its own; a turn
without a number comes first; turns that share a number are ordered by role and text, and repeated rows stay. A record whose fingerprint no mapping knows has
null turns, so the caller can count it. Columns that no mapping names are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.common import let

TURN, END = "<|turn|>", "<|end|>\n"
TRAINED_ROLE = "assistant"


@dataclass(frozen=True)
class Layout:
    """Field paths that a record must and may fill, and how it becomes an array of (role, text)."""

    name: str
    required: tuple[str, ...]
    optional: tuple[str, ...]
    turns: Callable[[], Column]


def _turn(role: str | Column, text: Column) -> Column:
    role = F.lit(role) if isinstance(role, str) else role
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _role(name: Column) -> Column:
    return F.when(name == "human", "user").when(name == "gpt", "assistant").otherwise(name)


def _joined(*parts: str) -> Column:
    return F.concat_ws("\n", *[F.when(F.col(p) != "", F.col(p)) for p in parts])


LAYOUTS = (
    Layout("messages", ("messages[]",), ("messages[].role", "messages[].content"), lambda: F.transform("messages", lambda m: _turn(m["role"], m["content"]))),
    Layout("from_value", ("conversations[]",), ("conversations[].from", "conversations[].value"), lambda: F.transform("conversations", lambda m: _turn(_role(m["from"]), m["value"]))),
    Layout("instruction", ("instruction", "output"), ("input",), lambda: F.array(_turn("user", _joined("instruction", "input")), _turn("assistant", F.col("output")))),
    Layout("prompt", ("prompt",), ("response",), lambda: F.array(_turn("user", F.col("prompt")), _turn("assistant", F.col("response")))),
    Layout("turn_row", (), ("turn", "role", "text"), lambda: F.array(_turn(F.col("role"), F.col("text")))),
)


def _some_filled(records: Column, name: str) -> Column:
    return F.coalesce(F.exists(records, lambda e: e[name].isNotNull()), F.lit(False))


def _filled(schema: T.StructType, paths: set[str]) -> list[tuple[str, Column]]:
    """The known paths that this schema can fill, in a fixed order, each with the test for one record."""
    found = []
    for field in schema.fields:
        column, name = F.col(f"`{field.name}`"), field.name
        if isinstance(field.dataType, T.ArrayType):
            found.append((f"{name}[]", column.isNotNull()))
            if isinstance(field.dataType.elementType, T.StructType):
                found += [(f"{name}[].{x}", _some_filled(column, x)) for x in field.dataType.elementType.names]
        else:
            found.append((name, column.isNotNull()))
    return sorted((x for x in found if x[0] in paths), key=lambda x: x[0])


def _needed(layout: Layout) -> set[str]:
    return {*layout.required, *layout.optional}


def to_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` to every record.

    A layout applies to a table that has all its columns; its optional paths may be null in a record.
    """
    able = {p for p, _ in _filled(records.schema, set().union(*map(_needed, layouts)))}
    usable = [x for x in layouts if _needed(x) <= able]
    tests = _filled(records.schema, set().union(*map(_needed, usable))) if usable else []
    fingerprint = F.xxhash64(F.concat_ws("\n", *[F.when(test, F.lit(path)) for path, test in tests]))
    sets = [(x, sorted({*x.required, *extra})) for x in usable for extra in chain(*(combinations(x.optional, k) for k in range(len(x.optional) + 1)))]
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role:string,text:string>>")
    for x in reversed(usable):
        known = [F.xxhash64(F.lit("\n".join(paths))) for y, paths in sets if y is x]
        layout = F.when(F.col("fingerprint").isin(known), x.name).otherwise(layout)
        turns = F.when(F.col("layout") == x.name, x.turns()).otherwise(turns)
    return records.withColumn("fingerprint", fingerprint).withColumn("layout", layout).withColumn("turns", turns)


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<|"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<|")), F.lit("\\b"), F.lit("\\"))


def _formatted(turn: Column) -> Column:
    # A role ends at the first line feed, so those inside it are escaped too.
    role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit("\\n"))
    return F.concat(F.lit(TURN), role, F.lit("\n"), escape(turn["text"]), F.lit(END))


def format_turns(records: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the ``formatted`` text and ``loss_turns``, which marks the turns that are trained on."""
    pieces = records.select(
        key, F.col(order).alias("o"), F.posexplode("turns").alias("i", "t")
    ).select(key, F.struct("o", "i", F.col("t.role").alias("role"), _formatted(F.col("t")).alias("piece")).alias("p"))
    rows = pieces.groupBy(key).agg(F.sort_array(F.collect_list("p")).alias("p"))
    return rows.select(key, F.array_join("p.piece", "").alias("formatted"), F.transform("p.role", lambda r: r == TRAINED_ROLE).alias("loss_turns"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    parts = F.split(formatted, r"<\|end\|>\n")
    def turn(part: Column) -> Column:
        body = F.substring(part, len(TURN) + 1, 2**31 - 1)
        head = F.substring_index(body, "\n", 1)
        return F.struct(
            unescape(F.replace(head, F.lit("\\n"), F.lit("\n"))).alias("role"),
            unescape(body.substr(F.length(head) + 2, F.length(body))).alias("text"),
        )
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def digest_conversations(formatted: DataFrame, key: str) -> DataFrame:
    """Digests of all turns and of the trained texts, read back from the formatted texts."""
    read = formatted.withColumn("read", read_turns(F.col("formatted")))
    every = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform(F.filter("read", lambda t, i: F.get("loss_turns", i)), lambda t: t["text"]), "")
    return read.select(
        key,
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(every, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
