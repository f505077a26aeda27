"""Word files read over their whole XML tree, as a plain model of the extraction."""

from __future__ import annotations

import io
import re
import zipfile
from xml.etree import ElementTree as ET

W = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"
MC = "{http://schemas.openxmlformats.org/markup-compatibility/2006}"

DOCUMENT_PART = "word/document.xml"
#: Elements that wrap rows, cells or paragraphs without being one.
_WRAPPERS = frozenset({W + "sdt", W + "sdtContent", W + "customXml", W + "ins", W + "moveTo"})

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

def _inline_text(element, out: list[str]) -> None:
    for child in element:
        tag = child.tag
        if tag in _DROPPED:
            continue
        if tag == W + "t":
            if child.text:
                out.append(child.text)
        elif tag == W + "tab":
            out.append("\t")
        elif tag == W + "br" or tag == W + "cr":
            out.append("\n")
        elif tag == W + "noBreakHyphen":
            out.append("-")
        else:
            _inline_text(child, out)


def paragraph_text(paragraph) -> str:
    out: list[str] = []
    _inline_text(paragraph, out)
    return "".join(out)


def _parts(element, tag: str):
    """Rows of a table or cells of a row, also those inside content controls, but not those of inner tables."""
    for child in element:
        if child.tag == tag:
            yield child
        elif child.tag in _WRAPPERS:
            yield from _parts(child, tag)


def _cell_text(cell) -> str:
    lines: list[str] = []
    for child in cell:
        if child.tag == W + "p":
            lines.append(paragraph_text(child))
        elif child.tag == W + "tbl":
            lines.extend(_row_text(row) for row in _parts(child, W + "tr"))
        elif child.tag in _WRAPPERS:
            lines.append(_cell_text(child))
    return "\n".join(lines)


def _row_text(row) -> str:
    return " | ".join(_cell_text(cell) for cell in _parts(row, W + "tc"))


def _body_blocks(container, out: list[tuple[str, str]]) -> None:
    for child in container:
        tag = child.tag
        if tag == W + "p":
            out.append(("paragraph", paragraph_text(child)))
        elif tag == W + "tbl":
            out.extend(("table_row", _row_text(row)) for row in _parts(child, W + "tr"))
        elif tag == W + "sdt":
            content = child.find(W + "sdtContent")
            if content is not None:
                _body_blocks(content, out)
        elif tag == MC + "AlternateContent":
            choice = child.find(MC + "Choice")
            if choice is not None:
                _body_blocks(choice, out)
        elif tag in (W + "customXml", W + "ins", W + "moveTo"):
            _body_blocks(child, out)


def word_blocks(content: bytes | None) -> list[tuple[str, str]] | None:
    """Ordered ``(kind, text)`` blocks, or None for a file that cannot be read."""
    try:
        xml = zipfile.ZipFile(io.BytesIO(content)).read(DOCUMENT_PART)
        declared = re.match(rb"""\s*<\?xml[^>]*?encoding=["']([\w.:-]+)["'][^>]*\?>""", xml)
        if declared and declared[1].lower() != b"utf-8":
            xml = xml[declared.end() :].decode(declared[1].decode())
        body = ET.fromstring(xml).find(W + "body")
    except Exception:
        return None
    blocks: list[tuple[str, str]] = []
    if body is not None:
        _body_blocks(body, blocks)
    return blocks
