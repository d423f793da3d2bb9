"""Format conversations as training text.

A turn's content is a list of typed parts. A visitor turns them into text in
which images, audio and documents are numbered placeholders, and notes what
each placeholder refers to and how many tokens it stands for. Strings that
control a model are escaped inside texts, so they cannot end a turn, and
come back exactly when the text is read.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
LEARNED_ROLE = "assistant"
# An opening bracket and what makes it a control string: our own marks and those of common chat templates.
CONTROL = r"(?:\||/?s>|/?INST\]|</?SYS>>)"
ESCAPE = re.compile(r"([<\[])(\\*)(?=" + CONTROL + ")")
UNESCAPE = re.compile(r"([<\[])\\(\\*)(?=" + CONTROL + ")")
PLACEHOLDER = re.compile(r"<\|(?:image|audio|document) \d+\|>")
# Tokens that an attachment stands for: a patch of an image in pixels a side, a second of audio, a page.
PATCH_PIXELS, TOKENS_A_SECOND, TOKENS_A_PAGE = 28, 25, 512

PARTS = "array<struct<kind string, text string, ref string, width int, height int, seconds double, pages int>>"
TURN_SCHEMA = ("conversation long, position long, formatted string, loss array<struct<start long, length long>>, "
               "attachments array<struct<number long, kind string, ref string, tokens long>>, attached_tokens long")
ARROW_SCHEMA = pa.schema([
    ("conversation", pa.int64()), ("position", pa.int64()), ("formatted", pa.string()),
    ("loss", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
    ("attachments", pa.list_(pa.struct([("number", pa.int64()), ("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())]))),
    ("attached_tokens", pa.int64())])


def escape(text: str) -> str:
    """Put a backslash into every control string; one that has some gets one more."""
    return ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1\2", text)


class PartVisitor:
    """Flattens the parts of one turn; ``number`` is that of the conversation's last attachment."""

    def __init__(self, number: int):
        self.number = number
        self.pieces: list[tuple[str, bool]] = []  # string, whether it is the turn's own text
        self.attachments: list[dict] = []

    def visit(self, part: dict | None) -> None:
        if part:
            getattr(self, f"visit_{part['kind']}", self.visit_text)(part)

    def visit_text(self, part: dict) -> None:
        text = escape(part["text"] or "")
        if self.pieces and self.pieces[-1][1]:  # two texts may form a control string between them
            text = escape(unescape(self.pieces.pop()[0]) + (part["text"] or ""))
        self.pieces.append((text, True))

    def visit_image(self, part: dict) -> None:
        self._attach(part, math.ceil((part["width"] or 0) / PATCH_PIXELS) * math.ceil((part["height"] or 0) / PATCH_PIXELS))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part["seconds"] or 0) * TOKENS_A_SECOND))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 0) * TOKENS_A_PAGE)

    def _attach(self, part: dict, tokens: int) -> None:
        self.number += 1
        self.pieces.append((f"<|{part['kind']} {self.number}|>", False))
        self.attachments.append({"number": self.number, "kind": part["kind"], "ref": part["ref"], "tokens": tokens})


def text_part(text: str) -> Column:
    """The parts of a turn that has one text column only."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.col(text).alias("text"))).cast(
        "array<struct<kind string, text string>>")


def format_conversations(turns: DataFrame, conversation: str, turn: str, role: str, parts: Column) -> DataFrame:
    """Format every turn; a conversation's text is its rows' ``formatted``, by position.

    ``parts`` is an array of structs with kind (text, image, audio or
    document; another kind counts as text) and text, or ref and width and
    height, seconds or pages. Nulls stand for empty texts and roles and for
    sizes of 0. ``loss`` marks the stretches of ``formatted`` to learn from:
    the texts of the assistant, without marks and placeholders. Turns with
    equal or null numbers are ordered by role and parts, nulls first. Rows
    come out in order, conversation by conversation, and are handled one by
    one, so a conversation of any length fits in memory.
    """
    fields = {"kind": "string", "text": "string", "ref": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    given = turns.select(parts.alias("parts")).schema["parts"].dataType.elementType.names
    full = F.transform(parts, lambda p: F.struct(*[(p[n] if n in given else F.lit(None)).cast(t).alias(n) for n, t in fields.items()]))
    rows = turns.select(F.col(conversation).cast("long").alias("conversation"), F.col(turn).alias("turn"),
                        F.coalesce(F.col(role), F.lit("")).alias("role"), full.alias("parts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, position, number = object(), 0, 0
        for batch in batches:
            out = []
            for key, who, content in zip(*(batch.column(n).to_pylist() for n in ("conversation", "role", "parts"))):
                position, number = (position + 1, number) if key == current else (0, 0)
                current, visitor = key, PartVisitor(number)
                for part in content or []:
                    visitor.visit(part)
                number = visitor.number
                formatted, loss = f"{ROLE}{escape(who)}{TEXT}", []
                for piece, own in visitor.pieces:
                    if own and piece and who == LEARNED_ROLE:
                        loss.append({"start": len(formatted), "length": len(piece)})
                    formatted += piece
                out.append((key, position, formatted + END, loss, visitor.attachments, sum(a["tokens"] for a in visitor.attachments)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), ARROW_SCHEMA)], schema=ARROW_SCHEMA)

    return rows.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "parts").mapInArrow(run, TURN_SCHEMA)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn, without its attachments."""
    role, text = formatted[len(ROLE):-len(END)].split(TEXT, 1)
    return unescape(role), "".join(map(unescape, PLACEHOLDER.split(text)))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read conversations back from their formatted turns and describe each in a row.

    Takes the rows of :func:`format_conversations` in the order they come.
    Hashes are carried from turn to turn; no conversation is held whole.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, state = [], None
        for batch in batches:
            for key, text, loss in zip(*(batch.column(n).to_pylist() for n in ("conversation", "formatted", "loss"))):
                if state is None or key != state[0]:
                    if state:
                        out.append(state)
                    state = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, content = read_turn(text)
                learned = "".join(unescape(text[x["start"]:x["start"] + x["length"]]) for x in loss)
                state[1] += 1
                state[2].update(f"{role}\n{content}\n".encode("utf-8", "surrogatepass"))
                state[3] += len(learned)
                state[4].update(learned.encode("utf-8", "surrogatepass"))
                state[5] += len(text)
            if len(out) >= 1000:
                yield _digests(out, names)
                out = []
        if state:
            yield _digests([*out, state], names)

    return formatted.select("conversation", "formatted", "loss").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _digests(states: list[list], names: list[str]) -> pa.RecordBatch:
    rows = [(a, b, c.hexdigest(), d, e.hexdigest(), f) for a, b, c, d, e, f in states]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def format_text_turns(conversations: DataFrame) -> DataFrame:
    """Format conversations whose turns are plain texts and describe them as read back."""
    return conversation_digests(format_conversations(conversations, "conv_id", "turn", "role", text_part("text")))
