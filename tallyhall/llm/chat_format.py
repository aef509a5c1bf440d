"""Formats chats of different layouts with one template.

Records come as JSON. The paths of a record's nested fields are hashed to a
fingerprint, which selects a declarative mapping to canonical turns of role and
text. The turns are written with a template that marks where each begins and
ends, together with the parts to learn from: the assistant's texts. Control
strings inside a text are escaped, so that the output reads back to exactly the
turns that went in.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

Turn = tuple[str, str]
Span = tuple[int, int]


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    Either ``turns`` names a list whose items have a role and a text, or
    ``fields`` gives the role of each field with a text, in order. ``optional``
    fields may be missing. ``roles`` translates roles.
    """

    name: str
    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()
    optional: tuple[str, ...] = ()
    roles: tuple[tuple[str, str], ...] = ()

    def paths(self) -> list[frozenset[str]]:
        """The sets of field paths that this layout's records can have."""
        if self.turns:
            items = frozenset({f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"})
            return [items, frozenset({f"{self.turns}[]"})]
        found = [frozenset(f for f, _ in self.fields)]
        for name in self.optional:
            found += [paths - {name} for paths in found]
        return found


LAYOUTS = (
    Layout("messages", turns="messages", role="role", text="content"),
    Layout("exchange", turns="conversations", role="from", text="value", roles=(("human", "user"), ("gpt", "assistant"))),
    Layout("prompt", fields=(("system", "system"), ("prompt", "user"), ("response", "assistant")), optional=("system",)),
    Layout("completion", fields=(("prompt", "user"), ("completion", "assistant"))),
    Layout("instruction", fields=(("system", "system"), ("instruction", "user"), ("output", "assistant")), optional=("system",)),
    Layout("instruction with input", fields=(("instruction", "user"), ("input", "user"), ("output", "assistant"))),
)
_KNOWN = frozenset(p for layout in LAYOUTS for paths in layout.paths() for p in paths)

LEARNED_ROLE = "assistant"
_BEGIN, _END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(re.escape(_BEGIN) + r"([^\n]*)\n(.*?)" + re.escape(_END) + "\n", re.DOTALL)


def _paths(value: Any, at: str = "") -> Iterator[str]:
    if isinstance(value, dict) and value:
        for key, item in value.items():
            yield from _paths(item, f"{at}.{key}" if at else key)
    elif isinstance(value, list) and value:
        for item in value:
            yield from _paths(item, at + "[]")
    else:
        yield at + "[]" if isinstance(value, list) else at


def fingerprint(paths: Iterable[str]) -> str:
    """Hash of a set of field paths. Paths that no layout knows, such as metadata, don't count."""
    return hashlib.sha1("\n".join(sorted(_KNOWN.intersection(paths))).encode()).hexdigest()


_BY_FINGERPRINT = {fingerprint(paths): layout for layout in LAYOUTS for paths in layout.paths()}


def _string(value: Any) -> str:
    return value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)


def canonical(record: str | None) -> tuple[str, list[Turn]] | None:
    """The name of a record's layout and its turns; None if it is no JSON or has no known layout."""
    try:
        value = json.loads(record or "")
    except ValueError:
        return None
    layout = _BY_FINGERPRINT.get(fingerprint(_paths(value))) if isinstance(value, dict) else None
    if layout is None:
        return None
    if layout.turns:
        roles, items = dict(layout.roles), value[layout.turns]
        turns = [(_string(x.get(layout.role)), _string(x.get(layout.text))) for x in items if isinstance(x, dict)]
        return layout.name, [(roles.get(role, role), text) for role, text in turns]
    return layout.name, [(role, _string(value[field])) for field, role in layout.fields if field in value]


def escape(text: str) -> str:
    """``<|`` with a backslash inside, and one more where there are some already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def _unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def render(turns: Iterable[Turn]) -> tuple[str, list[Span]]:
    """The formatted chat, and where the texts to learn from begin and end in it."""
    out, at, learned = [], 0, []
    for role, text in turns:
        head, body = f"{_BEGIN}{_escape_role(role)}\n", escape(text)
        if role == LEARNED_ROLE:
            learned.append((at + len(head), at + len(head) + len(body)))
        out.append(f"{head}{body}{_END}\n")
        at += len(out[-1])
    return "".join(out), learned


def parse(formatted: str) -> list[Turn]:
    """The turns of a formatted chat."""
    return [(_unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_chats(records: Column) -> Column:
    """``layout, text, learned`` of JSON records; all NULL for a record without a known layout.

    ``learned`` lists the begin and end of every text under the loss mask, in
    code points. NULL texts count as empty.
    """
    span = pa.struct([("begin", pa.int64()), ("end", pa.int64())])
    kinds = {"layout": pa.string(), "text": pa.string(), "learned": pa.list_(span)}

    @F.arrow_udf("struct<layout:string,text:string,learned:array<struct<begin:long,end:long>>>")
    def formatted(batch: pa.Array) -> pa.Array:
        rows = []
        for record in batch:
            found = canonical(record.as_py())
            text, learned = render(found[1]) if found else (None, None)
            rows.append((found and found[0], text, learned and [{"begin": a, "end": b} for a, b in learned] if found else None))
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], list(kinds))

    return formatted(records)


def read_chats(text: Column, learned: Column) -> Column:
    """``turns`` (role, text) and ``learned`` (the texts under the loss mask, joined) of formatted chats."""
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])

    @F.arrow_udf("struct<turns:array<struct<role:string,text:string>>,learned:string>")
    def read(texts: pa.Array, spans: pa.Array) -> pa.Array:
        turns, masked = [], []
        for text, under in zip(texts, spans, strict=True):
            chat = text.as_py() or ""
            turns.append([{"role": role, "text": said} for role, said in parse(chat)])
            masked.append("".join(unescape(chat[s["begin"] : s["end"]]) for s in under.as_py() or ()))
        return pa.StructArray.from_arrays([pa.array(turns, pa.list_(turn)), pa.array(masked, pa.string())], ["turns", "learned"])

    return read(text, learned)
