"""Chat records of many layouts as one training format with a loss mask.

Records come as JSON objects.  A record's *fingerprint* is a hash of its nested
field paths, such as ``messages[].content``, without those that no layout names; it
selects the declarative ``Layout`` that says where the turns are.  A new source
needs a new layout, not new code.  The turns are then written with a template that marks their roles:

    <|user|>
    Hello<|end|>
    <|assistant|>
    Hi!<|end|>

Control strings inside a text, those of this template and of other common
ones, get a ``~`` after their first character (one more if they have some
already), so they neither end a turn nor read as special tokens, and reading
takes it away again.  The loss mask is a list of spans, the texts of the
assistant's turns.

Defined results: null roles and texts are empty.  A record without turns gives
an empty format and no spans.  A record of unknown layout, a null one or one
that is not a JSON object has null for layout, turns and format.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    ``fields`` gives one turn per (path, role); the paths in ``optional`` may be
    missing.  Or ``each`` names a list of turns with a ``role`` and a ``text``
    field, and ``roles`` translates the source's role names.
    """

    name: str
    fields: tuple[tuple[str, str], ...] = ()
    optional: tuple[str, ...] = ()
    each: str = ""
    role: str = ""
    text: str = ""
    roles: dict[str, str] = field(default_factory=dict, hash=False)

    def path_sets(self) -> Iterator[set[str]]:
        """The sets of field paths that records of this layout have."""
        if self.each:
            yield {self.each, f"{self.each}[].{self.role}", f"{self.each}[].{self.text}"}
            yield {self.each}  # no turns
        else:
            paths = {path for path, _ in self.fields}
            parents = {path[: m.start()] for path in paths for m in re.finditer(r"\.", path)}
            for k in range(len(self.optional) + 1):
                for missing in combinations(self.optional, k):
                    yield (paths | parents) - set(missing)

    def turns(self, record: dict) -> list[Turn]:
        if not self.each:
            return [(role, _said(value)) for path, role in self.fields for value in _values(record, path.split("."))]
        items = record[self.each] if isinstance(record[self.each], list) else []
        turns = [(_said(t.get(self.role)), _said(t.get(self.text))) for t in items if isinstance(t, dict)]
        return [(self.roles.get(role, role), text) for role, text in turns]


LAYOUTS = (
    Layout("prompt", (("system", "system"), ("prompt", "user"), ("response", "assistant")), optional=("system",)),
    Layout("instruction", (("instruction", "user"), ("output", "assistant"))),
    Layout("instruction with input", (("instruction", "system"), ("input", "user"), ("output", "assistant"))),
    Layout("question", (("data.question", "user"), ("data.answer", "assistant"))),
    Layout("messages", each="messages", role="role", text="content"),
    Layout("conversations", each="conversations", role="from", text="value", roles={"human": "user", "gpt": "assistant"}),
)


def _said(value) -> str:
    """A field's text: null is empty, and what is not text stays JSON."""
    return value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)


def _values(record: dict, path: list[str]) -> Iterator:
    for name in path[:-1]:
        record = record.get(name)
        if not isinstance(record, dict):
            return
    if path[-1] in record:
        yield record[path[-1]]


def field_paths(value, prefix: str = "") -> Iterator[str]:
    """Paths of all fields of a JSON value; list items share the path ``[]``."""
    if isinstance(value, dict):
        for name, inner in value.items():
            yield prefix + name
            yield from field_paths(inner, f"{prefix}{name}.")
    elif isinstance(value, list):
        for inner in value:
            yield from field_paths(inner, f"{prefix[:-1]}[].")


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _by_fingerprint(layouts: tuple[Layout, ...]) -> dict[str, Layout]:
    return {fingerprint(paths): layout for layout in layouts for paths in layout.path_sets()}


# -- template -----------------------------------------------------------------

TURN_END = "<|end|>\n"
#: What follows the first character of a control string: <|...|>, <s>, </s>, <<SYS>>, [INST] and their closing forms.
CONTROL = r"(\||/?s>|</?SYS>>|/?INST\])"
_PLAIN = re.compile(rf"([<\[])(~*){CONTROL}")
_ESCAPED = re.compile(rf"([<\[])~(~*){CONTROL}")
_TURN = re.compile(r"<\|([^|]*)\|>\n(.*?)<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1~\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def format_turns(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text and the spans under the loss mask, in characters."""
    parts, spans, size = [], [], 0
    for role, text in turns:
        head, body = f"<|{quote(role, safe=' ')}|>\n", escape(text)
        if role == "assistant":
            spans.append((size + len(head), size + len(head) + len(body)))
        parts += [head, body, TURN_END]
        size += len(head) + len(body) + len(TURN_END)
    return "".join(parts), spans


def parse_turns(formatted: str) -> list[Turn]:
    """The turns of a formatted text."""
    return [(unquote(role), unescape(text)) for role, text in _TURN.findall(formatted)]


# -- columns ------------------------------------------------------------------

SPANS = "array<struct<start:int,end:int>>"


def formatted_chat(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """struct(layout, formatted, loss_spans) of a column of JSON records."""
    known = _by_fingerprint(layouts)
    named = {path for layout in layouts for paths in layout.path_sets() for path in paths}
    kind = pa.struct([("layout", pa.string()), ("formatted", pa.string()),
                      ("loss_spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])

    def convert(text: str | None) -> dict:
        try:
            record = json.loads(text or "null")
        except ValueError:
            record = None
        layout = known.get(fingerprint(named.intersection(field_paths(record)))) if isinstance(record, dict) else None
        if not layout:
            return {"layout": None, "formatted": None, "loss_spans": None}
        formatted, spans = format_turns(layout.turns(record))
        return {"layout": layout.name, "formatted": formatted, "loss_spans": [{"start": a, "end": b} for a, b in spans]}

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for records in batches:
            yield pa.array([convert(r.as_py()) for r in records], kind)

    return F.arrow_udf(apply, f"layout string, formatted string, loss_spans {SPANS}")(record)


def _summary(formatted: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, mask in zip(formatted.to_pylist(), spans.to_pylist()):
        turns = parse_turns(text or "")
        learned = "".join(unescape(text[s["start"] : s["end"]]) for s in mask or ())
        rows.append({
            "n_turns": len(turns),
            "turns_sha256": hashlib.sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode()).hexdigest(),
            "loss_chars": len(learned),
            "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(),
            "formatted_chars": len(text or ""),
        })
    return pa.array(rows, pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                                     ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))


def chat_digests(formatted: DataFrame, id_col: str) -> DataFrame:
    """Counts and digests of turns and learned text, read back from columns ``formatted`` and ``loss_spans``."""
    kind = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select(id_col, F.arrow_udf(_summary, kind)("formatted", "loss_spans").alias("s")).select(id_col, "s.*")


def turns_to_records(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(id, record): tables with one row per turn (turn, role, text) as ``messages`` records.

    Turns follow their number; rows with equal numbers follow their role and text.
    """
    message = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    ordered = F.transform(F.sort_array(F.collect_list(message)), lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content")))
    return turns.groupBy(id_col).agg(F.to_json(F.struct(ordered.alias("messages"))).alias("record"))
