r"""Chat formatting with a compiled template.

A template is text with ``{{ expression }}`` and the tags ``{% for x in list %}``,
``{% if expression %}``, ``{% else %}``, ``{% generation %}`` (text that a model
learns to produce) and their ``end`` forms. Expressions know names, ``a.b``,
strings, integers, ``==``, ``!=``, ``and``, ``or``, ``not``, ``~`` (joins text) and the
filters in ``FILTERS``. Nothing else is reachable from a template: it can call
nothing and see no attribute of a Python object.

The text is parsed into a syntax tree, constant parts are computed once, and the
rest becomes nested Python closures that render a conversation and record where
the generated stretches lie.
"""

import json
import re
from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.operators.worker_code import ship_package_code

#: Each turn on lines of its own; only what the assistant says is under the loss mask.
TEMPLATE = (
    "{% for turn in turns %}<turn {{ turn.role | json }}>\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}\n</turn>\n{% endfor %}"
)

_CONTROL = re.compile(r"</?turn")
_ESCAPED = re.compile(r"\\(</?turn)")


def escape(text: str) -> str:
    """Put a backslash before control strings; :func:`unescape` takes just these off."""
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


FILTERS: dict[str, Callable] = {
    "escape": escape,
    "json": lambda x: escape(json.dumps(x, ensure_ascii=False)),
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
}

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_TOKEN = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|(\d+)|(\w+)|(==|!=|[.|~()]))")


class TemplateError(ValueError):
    """The template's text is not valid."""


class _Expression:
    """Parses one expression; the weakest operator binds last."""

    def __init__(self, text: str):
        self.tokens, at, text = [], 0, text.rstrip()
        while at < len(text):
            m = _TOKEN.match(text, at)
            if not m:
                raise TemplateError(f"cannot read {text[at:]!r}")
            self.tokens.append((m.lastindex, m[m.lastindex]))
            at = m.end()
        self.tokens.append((0, ""))

    def take(self, *wanted: str) -> str | None:
        if self.tokens[0][0] in (3, 4) and self.tokens[0][1] in wanted:
            return self.tokens.pop(0)[1]
        return None

    def parse(self):
        tree = self.binary(0)
        if self.tokens[0][0]:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return tree

    def binary(self, level: int):
        levels = (("or",), ("and",), ("==", "!="), ("~",))
        if level == len(levels):
            return self.unary()
        left = self.binary(level + 1)
        while sign := self.take(*levels[level]):
            left = (sign, left, self.binary(level + 1))
        return left

    def unary(self):
        if self.take("not"):
            return ("not", self.unary())
        kind, text = self.tokens.pop(0)
        if kind == 1:
            tree = ("value", re.sub(r"\\(.)", lambda m: {"n": "\n", "t": "\t"}.get(m[1], m[1]), text[1:-1], flags=re.DOTALL))
        elif kind == 2:
            tree = ("value", int(text))
        elif kind == 3:
            tree = ("name", text)
        elif text == "(":
            tree = self.binary(0)
            if not self.take(")"):
                raise TemplateError("missing )")
        else:
            raise TemplateError(f"unexpected {text!r}")
        while sign := self.take(".", "|"):
            kind, name = self.tokens.pop(0)
            if kind != 3 or (sign == "|" and name not in FILTERS):
                raise TemplateError(f"unknown {name!r}")
            tree = ("field" if sign == "." else "filter", tree, name)
        return tree


def _parse(template: str):
    """The syntax tree: a list of text, show, for, if and generation nodes."""
    root: list = []
    open_: list[tuple[str, list]] = [("", root)]
    at = 0
    for m in _TAG.finditer(template):
        open_[-1][1].append(("text", template[at : m.start()]))
        at = m.end()
        if m[1] is not None:
            open_[-1][1].append(("show", _Expression(m[1]).parse()))
            continue
        word, _, rest = m[2].strip().partition(" ")
        if word == "for" and (loop := re.fullmatch(r"(\w+)\s+in\s+(.+)", rest.strip(), re.DOTALL)):
            node = ("for", loop[1], _Expression(loop[2]).parse(), [])
        elif word == "if":
            node = ("if", _Expression(rest).parse(), [], [])
        elif word == "generation":
            node = ("generation", [])
        elif word == "else" and open_[-1][0] == "if":
            open_.pop()
            open_.append(("if", open_[-1][1][-1][3]))
            continue
        elif word.startswith("end") and len(open_) > 1 and word[3:] == open_[-1][0]:
            open_.pop()
            continue
        else:
            raise TemplateError(f"unexpected tag {m[2].strip()!r}")
        open_[-1][1].append(node)
        open_.append((word, node[2] if word == "if" else node[-1]))
    if len(open_) > 1:
        raise TemplateError(f"{open_[-1][0]} is not closed")
    root.append(("text", template[at:]))
    return root


_BINARY = {
    "or": lambda a, b: a or b,
    "and": lambda a, b: a and b,
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "~": lambda a, b: f"{a}{b}",
}


def _fold(tree):
    """Replace an expression without names by its value."""
    if tree[0] in ("value", "name"):
        return tree
    parts = tuple(_fold(x) if isinstance(x, tuple) else x for x in tree[1:])
    if all(x[0] == "value" for x in parts if isinstance(x, tuple)):
        return ("value", _evaluate((tree[0], *parts))({}))
    return (tree[0], *parts)


def _fold_body(body: list) -> list:
    """Fold expressions, drop branches that can't be taken and join neighbouring text."""
    out: list = []
    for node in body:
        kind = node[0]
        if kind == "show":
            node = ("show", _fold(node[1]))
            if node[1][0] == "value":
                node = ("text", str(node[1][1]))
        elif kind == "if":
            test, yes, no = _fold(node[1]), _fold_body(node[2]), _fold_body(node[3])
            if test[0] == "value":
                out += yes if test[1] else no
                continue
            node = ("if", test, yes, no)
        elif kind == "for":
            node = ("for", node[1], _fold(node[2]), _fold_body(node[3]))
        elif kind == "generation":
            node = ("generation", _fold_body(node[1]))
        if node[0] == "text" and out and out[-1][0] == "text":
            out[-1] = ("text", out[-1][1] + node[1])
        elif node != ("text", ""):
            out.append(node)
    return out


def _evaluate(tree) -> Callable[[dict], object]:
    kind = tree[0]
    if kind == "value":
        return lambda names, value=tree[1]: value
    if kind == "name":
        return lambda names, name=tree[1]: names.get(name)
    inner = _evaluate(tree[1])
    if kind == "not":
        return lambda names: not inner(names)
    if kind == "field":
        return lambda names, name=tree[2]: x.get(name) if isinstance(x := inner(names), dict) else None
    if kind == "filter":
        apply = FILTERS[tree[2]]
        return lambda names: apply("" if (x := inner(names)) is None else x)
    right, join = _evaluate(tree[2]), _BINARY[kind]
    return lambda names: join(inner(names), right(names))


class _Output:
    def __init__(self):
        self.parts, self.length, self.marks = [], 0, []

    def add(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def _render(body: list) -> Callable[[dict, _Output], None]:
    steps = [_step(node) for node in body]

    def run(names: dict, out: _Output) -> None:
        for step in steps:
            step(names, out)

    return run


def _step(node) -> Callable[[dict, _Output], None]:
    kind = node[0]
    if kind == "text":
        return lambda names, out, text=node[1]: out.add(text)
    if kind == "show":
        value = _evaluate(node[1])
        return lambda names, out: out.add("" if (x := value(names)) is None else str(x))
    if kind == "if":
        test, yes, no = _evaluate(node[1]), _render(node[2]), _render(node[3])
        return lambda names, out: (yes if test(names) else no)(names, out)
    if kind == "for":
        items, inner = _evaluate(node[2]), _render(node[3])

        def loop(names, out):
            for item in items(names) or ():
                inner({**names, node[1]: item}, out)

        return loop
    inner = _render(node[1])

    def generation(names, out):
        start = out.length
        inner(names, out)
        out.marks.append((start, out.length))

    return generation


def compile_template(template: str) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function from the template's names to the text and its generated spans."""
    run = _render(_fold_body(_parse(template)))

    def render(names: dict) -> tuple[str, list[tuple[int, int]]]:
        out = _Output()
        run(names, out)
        return "".join(out.parts), out.marks

    return render


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``spans`` under the loss mask.

    ``turns`` has one row per turn (``conv_id, turn, role, text``), which are put in
    order of turn, then role and text. A null role or text is empty; rows without a
    conversation id make up one conversation; repeated rows are repeated turns.
    Spans count code points, end exclusive. A formatted conversation is one
    string, so one conversation must fit in a task's memory.
    """

    compiled = compile_template(template)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [
                compiled({"turns": [{"role": t["role"] or "", "text": t["text"] or ""} for t in row]}) for row in batch.column(1).to_pylist()
            ]
            spans = pa.array([[{"start": a, "end": b} for a, b in marks] for _, marks in done], span)
            columns = [batch.column(0), pa.array([text for text, _ in done], pa.string()), spans]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "formatted", "spans"])

    ship_package_code()
    ids = turns.schema["conv_id"].dataType.simpleString()
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return whole.mapInArrow(render, f"conv_id {ids}, formatted string, spans array<struct<start: long, end: long>>")


_TURN = re.compile(r'<turn ("(?:[^"\\]|\\.)*+")>\n(.*?)\n</turn>\n', re.DOTALL)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a conversation formatted with ``TEMPLATE``."""
    return [(json.loads(unescape(role)), unescape(text)) for role, text in _TURN.findall(formatted)]


def conversation_digests(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Format conversations and read them back, one row each.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn as read
    from the formatted text; ``loss_chars`` and ``loss_sha256`` cover the text under
    the loss mask with its escapes undone.
    """

    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                turns = read_turns(text)
                loss = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                rows.append((
                    len(turns), sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode()).hexdigest(),
                    len(loss), sha256(loss.encode()).hexdigest(), len(text),
                ))
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["conv_id", *names])

    ids = turns.schema["conv_id"].dataType.simpleString()
    return format_conversations(turns, template).mapInArrow(
        read, f"conv_id {ids}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
