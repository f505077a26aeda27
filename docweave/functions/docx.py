"""Reading the body text of one Word (.docx) file.

This is the only per-file Python in ingestion: Spark has no unzip function and
its ``xpath`` functions lose paragraph boundaries.  The functions here are
called inside Arrow batches by :mod:`docweave.sources.word`; they use only the
standard library so every executor can run them.

The document part is unpacked and parsed piece by piece and only its text is
kept, so memory follows the text of a file, not the size that it unpacks to.

Text rules:

* body blocks in document order: one ``paragraph`` per paragraph outside
  tables (empty ones too) and one ``table_row`` per table row, whose cells are
  joined with ``" | "`` (a cell's paragraphs joined with a newline);
* runs are concatenated directly; ``w:tab`` is a tab, ``w:br``/``w:cr`` a
  newline;
* hyperlink text, tracked insertions and field results are kept; tracked
  deletions, field instructions, ruby readings and ``mc:Fallback`` copies are
  dropped.
"""

from __future__ import annotations

import codecs
import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

W = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"
MC = "{http://schemas.openxmlformats.org/markup-compatibility/2006}"

DOCUMENT_PART = "word/document.xml"
#: Bytes that are unpacked at once, and bytes without any element or text that end the reading.
PIECE, LONGEST_TAG = 1 << 20, 64 << 20
#: Most characters of text in one file, where each piece of text counts for some
#: more.  Word itself stops at 32 MB.
TEXT_LIMIT, PIECE_COST = 64 << 20, 32
#: Deepest nesting of elements.
NESTING = 2_000

# Elements whose whole subtree carries no visible body text.
_DROPPED = frozenset(
    {
        W + "del",  # tracked deletion
        W + "delText",
        W + "moveFrom",
        W + "instrText",  # field instruction, e.g. " PAGE "
        W + "delInstrText",
        W + "rt",  # ruby reading above the base text
        MC + "Fallback",  # duplicate of the mc:Choice content
        W + "pPr",
        W + "rPr",
        W + "tblPr",
        W + "trPr",
        W + "tcPr",
        W + "sectPr",
    }
)
_CHARACTERS = {W + "tab": "\t", W + "br": "\n", W + "cr": "\n", W + "noBreakHyphen": "-"}

# Elements that wrap rows, cells or paragraphs without being one.
_INSERTED = (W + "customXml", W + "ins", W + "moveTo")
_WRAPPERS = (W + "sdt", W + "sdtContent", *_INSERTED)
#: What an element is, by the context that it stands in; any other is skipped with all that it holds.
_CONTEXTS = {
    "file": {W + "body": "body"},
    "body": {W + "p": "line", W + "tbl": "table", W + "sdt": "control", MC + "AlternateContent": "choices", **dict.fromkeys(_INSERTED, "body")},
    "control": {W + "sdtContent": "body"},
    "choices": {MC + "Choice": "body"},
    "table": {W + "tr": "row", **dict.fromkeys(_WRAPPERS, "table")},
    "row": {W + "tc": "cell", **dict.fromkeys(_WRAPPERS, "row")},
    "cell": {W + "p": "line", W + "tbl": "table", **dict.fromkeys(_WRAPPERS, "cell")},
}
#: Contexts of which only the first known element counts.
_FIRST_ONLY = frozenset({"file", "control", "choices"})
_JOINED_BY = {"line": "", "row": " | ", "cell": "\n"}

# Upload checks, in the order they are applied (first failure wins).
REASONS = ("lock_file", "hidden", "not_docx", "empty", "not_zip", "no_document", "bad_xml", "too_large")


class DocxError(Exception):
    """A file that cannot give Word text; ``reason`` is one of ``REASONS``."""

    def __init__(self, reason: str, detail: str):
        super().__init__(f"{reason}: {detail}")
        self.reason = reason


class _BodyText:
    """Collects ``(kind, text)`` blocks from the events of an XML parser.

    ``open`` has one entry per element around the current place: its context,
    the list that its text goes to, and whether the element closes that list.
    """

    def __init__(self) -> None:
        self.blocks: list[tuple[str, str]] = []
        self.open: list[list] = []
        self.skipped = self.held = self.events = 0

    def start(self, tag: str, attributes: dict) -> None:
        self.events += 1
        if len(self.open) + self.skipped >= NESTING:
            raise DocxError("bad_xml", "elements are nested too deeply")
        if self.skipped:
            self.skipped += 1
            return
        if not self.open:
            self.open.append(["file", self.blocks, False])
            return
        around = self.open[-1]
        context, parts, _ = around
        if context == "line":
            if tag in _CHARACTERS:
                self._add(parts, _CHARACTERS[tag])
                inner = None
            else:
                inner = "text" if tag == W + "t" else None if tag in _DROPPED else "line"
        else:
            inner = _CONTEXTS.get(context, {}).get(tag)
        if context == "text" or inner and context in _FIRST_ONLY:
            around[0] = "past"
        if inner is None:
            self.skipped = 1
            return
        own = inner == "cell" or inner in _JOINED_BY and inner != context
        self.open.append([inner, [] if own else parts, own])

    def end(self, tag: str) -> None:
        if self.skipped:
            self.skipped -= 1
            return
        context, parts, own = self.open.pop()
        if own:
            text, above = _JOINED_BY[context].join(parts), self.open[-1][1]
            self.held += PIECE_COST
            above.append((("table_row" if context == "row" else "paragraph"), text) if above is self.blocks else text)

    def data(self, text: str) -> None:
        self.events += 1
        if not self.skipped and self.open and self.open[-1][0] == "text":
            self._add(self.open[-1][1], text)

    def _add(self, parts: list[str], text: str) -> None:
        self.held += len(text) + PIECE_COST
        parts.append(text)

    def close(self) -> list[tuple[str, str]]:
        return self.blocks


def _unpacked(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> Iterator[bytes]:
    try:
        with archive.open(info) as part:
            while piece := part.read(PIECE):
                yield piece
    except Exception as exc:  # each compression method fails in its own way
        raise DocxError("not_zip", str(exc) or type(exc).__name__) from None


def _decoded(pieces: Iterator[bytes]) -> Iterator[bytes | str]:
    """The pieces, as text if they declare an encoding that the XML parser does not know."""
    first = next(pieces, b"")
    declared = re.match(rb"""\s*<\?xml[^>]*?encoding=["']([\w.:-]+)["'][^>]*\?>""", first)
    if not declared or declared[1].lower() in (b"utf-8", b"utf-16", b"us-ascii", b"iso-8859-1"):
        yield first
        yield from pieces
        return
    name = declared[1].decode()
    b" ".decode(name)  # refuses codecs that are not text encodings
    decoder = codecs.getincrementaldecoder(name)()
    yield decoder.decode(first[declared.end() :])
    for piece in pieces:
        yield decoder.decode(piece)
    yield decoder.decode(b"", final=True)


def parse_blocks(pieces: Iterator[bytes]) -> list[tuple[str, str]]:
    """Ordered ``(kind, text)`` blocks of a document part given in pieces, or :class:`DocxError`."""
    target = _BodyText()
    parser = ET.XMLParser(target=target)
    events = quiet = 0
    try:
        for piece in _decoded(pieces):
            parser.feed(piece)
            quiet = quiet + len(piece) if target.events == events else 0
            events = target.events
            if target.held > TEXT_LIMIT or quiet > LONGEST_TAG:
                raise DocxError("too_large", f"more than {TEXT_LIMIT} characters of text, or a tag of more than {LONGEST_TAG} bytes")
        return parser.close()
    except (ET.ParseError, ValueError, LookupError) as exc:
        for _ in pieces:  # if the archive is damaged further on, that is the reason
            pass
        raise DocxError("bad_xml", str(exc)) from None


def docx_blocks(content: bytes | None) -> list[tuple[str, str]]:
    """Ordered ``(kind, text)`` blocks of a .docx file, or :class:`DocxError`."""
    if content is None:
        raise DocxError("not_zip", "no content")
    if not content:
        raise DocxError("empty", "no bytes")
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except (zipfile.BadZipFile, zipfile.LargeZipFile, ValueError, OSError) as exc:
        raise DocxError("not_zip", str(exc) or type(exc).__name__) from None
    with archive:
        try:
            info = archive.getinfo(DOCUMENT_PART)
        except KeyError:
            raise DocxError("no_document", f"no {DOCUMENT_PART} in the archive") from None
        if info.flag_bits & 0x1:
            raise DocxError("not_zip", "encrypted archive entry")
        return parse_blocks(_unpacked(archive, info))


def content_problem(content: bytes | None) -> str | None:
    """The first failing content check (``not_zip``, ``no_document``, ``bad_xml``, ``too_large``) or None."""
    try:
        docx_blocks(content)
    except DocxError as exc:
        return exc.reason
    return None
