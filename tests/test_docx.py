"""Word body extraction on hand-built documents."""

import io
import tracemalloc
import zipfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docweave.functions.docx import DocxError, content_problem, docx_blocks
from docweave.sources.word import extract_blocks, extract_file_blocks
from tests import brute
from tests.docx_fixtures import docx_bytes, document_xml, para, run
from tests.word_model import word_blocks


def test_word_split_over_runs_gets_no_space():
    blocks = docx_blocks(docx_bytes(para(run("Spa"), run("rk"))))
    assert blocks == [("paragraph", "Spark")]


def test_paragraph_table_paragraph_in_body_order():
    table = (
        "<w:tbl><w:tblPr/>"
        "<w:tr><w:tc>" + para(run("a1")) + "</w:tc><w:tc>" + para(run("b1")) + para(run("b1x")) + "</w:tc></w:tr>"
        "<w:tr><w:tc>" + para(run("a2")) + "</w:tc><w:tc><w:p/></w:tc></w:tr>"
        "</w:tbl>"
    )
    blocks = docx_blocks(docx_bytes(para(run("before")) + table + para(run("after"))))
    assert blocks == [
        ("paragraph", "before"),
        ("table_row", "a1 | b1\nb1x"),
        ("table_row", "a2 | "),
        ("paragraph", "after"),
    ]


def test_tracked_changes_ruby_fields_links_and_fallbacks():
    body = para(
        run("keep "),
        '<w:ins w:id="1"><w:r><w:t>inserted</w:t></w:r></w:ins>',
        '<w:del w:id="2"><w:r><w:delText>deleted</w:delText></w:r></w:del>',
        "<w:r><w:ruby><w:rt><w:r><w:t>かんじ</w:t></w:r></w:rt><w:rubyBase><w:r><w:t>漢字</w:t></w:r></w:rubyBase></w:ruby></w:r>",
        '<w:r><w:fldChar w:fldCharType="begin"/></w:r><w:r><w:instrText> PAGE </w:instrText></w:r>',
        '<w:r><w:fldChar w:fldCharType="separate"/></w:r><w:r><w:t>7</w:t></w:r><w:r><w:fldChar w:fldCharType="end"/></w:r>',
        '<w:hyperlink r:id="rId1"><w:r><w:t>link</w:t></w:r></w:hyperlink>',
        "<mc:AlternateContent><mc:Choice><w:r><w:t>box</w:t></w:r></mc:Choice>"
        "<mc:Fallback><w:r><w:t>box</w:t></w:r></mc:Fallback></mc:AlternateContent>",
        "<w:r><w:tab/><w:t>t</w:t><w:br/><w:t>n</w:t></w:r>",
    )
    assert docx_blocks(docx_bytes(body)) == [("paragraph", "keep inserted漢字7linkbox\tt\nn")]


def test_empty_paragraphs_are_blocks():
    assert docx_blocks(docx_bytes("<w:p/>" + para(run("x")))) == [("paragraph", ""), ("paragraph", "x")]


def test_escaped_characters_come_back():
    assert docx_blocks(docx_bytes(para(run("a < b & c")))) == [("paragraph", "a < b & c")]


@pytest.mark.parametrize(
    "content, reason",
    [
        (b"not a zip at all", "not_zip"),
        (docx_bytes(para(run("x")))[:40], "not_zip"),
        (docx_bytes(include_document=False), "no_document"),
        (docx_bytes(raw_xml=document_xml(para(run("x")))[:-30]), "bad_xml"),
        (b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1" + b"\x00" * 512, "not_zip"),
        (b"", "empty"),
    ],
)
def test_unreadable_files(content, reason):
    with pytest.raises(DocxError) as err:
        docx_blocks(content)
    assert err.value.reason == reason
    if reason != "empty":
        assert content_problem(content) == reason


def test_readable_file_has_no_problem():
    assert content_problem(docx_bytes(para(run("ok")))) is None


def test_declared_encoding_is_decoded():
    xml = document_xml(para(run("日本語"))).replace("UTF-8", "shift_jis").encode("shift_jis")
    assert docx_blocks(docx_bytes(raw_xml=xml)) == [("paragraph", "日本語")]
    assert content_problem(docx_bytes(raw_xml=xml.replace(b"shift_jis", b"no-such-one"))) == "bad_xml"


def test_rows_in_content_controls_and_inner_tables():
    cell = lambda inner: f"<w:tc>{inner}</w:tc>"
    table = lambda *rows: "<w:tbl>" + "".join(rows) + "</w:tbl>"
    row = lambda *cells: "<w:tr>" + "".join(cells) + "</w:tr>"
    deep = table(row(cell(para(run("c")))))
    inner = table(row(cell(para(run("b")) + deep)))
    body = table(row(cell(para(run("a")) + inner)), f"<w:sdt><w:sdtContent>{row(cell(para(run('d'))))}</w:sdtContent></w:sdt>")
    assert docx_blocks(docx_bytes(body)) == [("table_row", "a\nb\nc"), ("table_row", "d")]


def test_null_content_is_not_an_empty_file():
    assert content_problem(None) == "not_zip" and content_problem(b"") == "empty"


def test_nesting_beyond_the_stack_is_bad_xml():
    assert content_problem(docx_bytes("<w:sdt><w:sdtContent>" * 3000 + "</w:sdtContent></w:sdt>" * 3000)) == "bad_xml"


NAMES = ["w:p", "w:r", "w:t", "w:tab", "w:br", "w:tbl", "w:tr", "w:tc", "w:sdt", "w:sdtContent", "w:ins", "w:del", "w:customXml",
         "w:rPr", "w:body", "mc:AlternateContent", "mc:Choice", "mc:Fallback", "w:hyperlink"]
ELEMENTS = st.recursive(
    st.sampled_from(["a", " ", "b&amp;", "漢", "<w:p/>", "<w:t>t</w:t>", "<w:p><w:r><w:t>x</w:t></w:r></w:p>"]),
    lambda inner: st.builds(lambda name, parts: f"<{name}>{''.join(parts)}</{name}>", st.sampled_from(NAMES), st.lists(inner, max_size=4)),
    max_leaves=30)


@settings(max_examples=400, deadline=None)
@given(st.lists(ELEMENTS, max_size=5))
def test_any_nesting_reads_as_over_the_whole_tree(parts):
    content = docx_bytes("".join(parts))
    assert docx_blocks(content) == word_blocks(content)


def test_every_upload_reads_as_over_the_whole_tree(sf001):
    read = 0
    for upload in brute.uploads(sf001):
        blocks = word_blocks(upload["content"])
        if blocks is None:
            assert content_problem(upload["content"]) is not None
        else:
            read += 1
            assert docx_blocks(upload["content"]) == blocks
    assert read > 10


def packed(before: str, repeated: str, times: int, after: str) -> bytes:
    """A small file that unpacks to ``times`` megabytes of one repeated text."""
    whole, buf = document_xml("|").split("|"), io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as archive, archive.open("word/document.xml", "w") as part:
        part.write((whole[0] + before).encode())
        for _ in range(times):
            part.write((repeated * ((1 << 20) // len(repeated))).encode())
        part.write((after + whole[1]).encode())
    return buf.getvalue()


def test_memory_follows_the_text_not_the_unpacked_size():
    content = packed("<w:p><w:r><w:instrText>", "x", 200, "</w:instrText><w:t>kept</w:t></w:r></w:p>")
    tracemalloc.start()
    try:
        assert docx_blocks(content) == [("paragraph", "kept")]
        assert tracemalloc.get_traced_memory()[1] < 20 << 20
    finally:
        tracemalloc.stop()


def test_files_with_too_much_text_give_one_error_row(spark):
    files = {
        "text": packed("<w:p><w:r><w:t>", "x", 100, "</w:t></w:r></w:p>"),
        "paragraphs": packed("", "<w:p/>", 20, ""),
        "tag": packed('<w:p a="', "x", 100, '"/>'),
        "fine": docx_bytes(para(run("fine")) + "<w:p/>"),
        "none": docx_bytes(""),
    }
    table = spark.createDataFrame([(i, name, bytearray(c)) for i, (name, c) in enumerate(files.items())], "doc_id long, path string, content binary")
    rows = {(r["path"], r["block_no"]): (r["kind"], r["text"], (r["error"] or "").split(":")[0])
            for r in extract_blocks(extract_file_blocks(table)).collect()}
    error = ("error", None, "too_large")
    assert rows == {("text", 0): error, ("paragraphs", 0): error, ("tag", 0): error,
                    ("fine", 0): ("paragraph", "fine", ""), ("fine", 1): ("paragraph", "", "")}
