"""Word ingestion jobs against a brute-force model of the same rules."""

import pytest
from pyspark.sql import functions as F

from tests.docx_fixtures import paragraphs_docx
from docweave.plans import corpus
from docweave.sources import word
from docweave.sources.catalog import KeyError_, write_keyed_table
from tests import brute


@pytest.fixture(scope="module")
def expected_chunks(sf01):
    rows = set()
    for did, (path, text) in brute.documents(sf01).items():
        for no, start, piece in brute.chunks_of(text):
            rows.add((did, no, path, start, piece, brute.sha256(piece)))
    return rows


def test_word_scan_matches_model(spark, sf01):
    got = {(r.path, r.doc_id, r.upload_id, r.length) for r in corpus.word_scan(spark, sf01).collect()}
    cur = brute.current(brute.uploads(sf01))
    want = {
        (p, brute.doc_id(p), r["upload_id"], r["length"]) for p, r in cur.items() if brute.is_word(p, r["length"])
    }
    assert got == want


def test_ingest_matches_model_and_reruns_identically(spark, sf01, expected_chunks):
    first = {tuple(r) for r in corpus.ingest_word_volume(spark, sf01, schema="t_ingest").collect()}
    assert first == expected_chunks
    second = {tuple(r) for r in corpus.ingest_word_volume(spark, sf01, schema="t_ingest").collect()}
    assert second == first


def test_extract_gives_one_error_row_per_unreadable_file(spark, sf01):
    blocks = corpus.word_extract(spark, sf01)
    errors = blocks.filter(F.col("kind") == "error")
    assert errors.filter(F.col("text").isNotNull() | F.col("error").isNull() | (F.col("block_no") != 0)).count() == 0
    per_doc = errors.groupBy("doc_id").count().filter("count > 1").count()
    assert per_doc == 0
    assert blocks.groupBy("doc_id", "block_no").count().filter("count > 1").count() == 0


def test_assemble_ignores_input_order(spark, sf01):
    fb = corpus.file_blocks(corpus.ws.uploads(spark, sf01))
    direct = word.assemble_from_file_blocks(fb)
    shuffled = word.extract_blocks(fb).repartition(7).orderBy(F.rand(3))
    grouped = word.assemble_documents(shuffled)
    assert direct.exceptAll(grouped).count() == 0 and grouped.exceptAll(direct).count() == 0
    want = {did: text for did, (_, text) in brute.documents(sf01).items()}
    got = {r.doc_id: r.text for r in corpus.word_assemble(spark, sf01).collect()}
    assert got == want


def test_chunk_overlap_law(spark, sf001):
    chunks = corpus.chunk_text(spark, sf001).collect()
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    by_doc = {}
    for r in chunks:
        by_doc.setdefault(r.doc_id, []).append((r.chunk_no, r.text))
    for did, parts in by_doc.items():
        parts.sort()
        rebuilt = parts[0][1] + "".join(t[100:] for _, t in parts[1:])
        assert rebuilt == docs[did]
        assert [n for n, _ in parts] == list(range(len(parts)))


def test_chunk_table_rejects_bad_keys_and_keeps_old_content(spark, sf001):
    good = corpus.chunk_table_write(spark, sf001, schema="t_chunks")
    n = good.count()
    rows = good.collect()
    assert n == len({(r.doc_id, r.chunk_no) for r in rows})
    from docweave.sources.catalog import in_namespace

    dup = good.unionByName(good.limit(1))
    with in_namespace(spark, "t_chunks"):
        with pytest.raises(KeyError_):
            write_keyed_table(dup, "chunked_contents", ["doc_id", "chunk_no"])
        nulls = good.limit(2).withColumn("chunk_no", F.lit(None).cast("int"))
        with pytest.raises(KeyError_):
            write_keyed_table(nulls, "chunked_contents", ["doc_id", "chunk_no"])
        assert spark.table("chunked_contents").count() == n


def test_chunk_count_formula_edge_lengths(spark):
    from docweave.operators.chunk import chunk_text

    lengths = [0, 1, 500, 501, 900, 901]
    df = spark.createDataFrame([(i, "x" * n) for i, n in enumerate(lengths)] + [(99, None)], "doc_id long, text string")
    counts = {r.doc_id: r["count"] for r in chunk_text(df).groupBy("doc_id").count().collect()}
    assert [counts.get(i, 0) for i in range(len(lengths))] == [0, 1, 1, 2, 2, 3]
    assert 99 not in counts
    emoji = spark.createDataFrame([(1, "a😀日")], "doc_id long, text string")
    assert [r.text for r in chunk_text(emoji, size=2, overlap=1).orderBy("chunk_no").collect()] == ["a😀", "😀日"]


def test_directory_scan_and_ingest(spark, tmp_path):
    from tests.docx_fixtures import paragraphs_docx

    (tmp_path / "sub").mkdir()
    names = ["a.docx", "B.DOCX", "sub/c.docx", "日本 語.docx", "x+y (1).docx"]
    skipped = ["~$a.docx", "_u.docx", ".h.docx"]
    for i, name in enumerate(names + skipped):
        (tmp_path / name).write_bytes(paragraphs_docx([f"line {i} of {name}", "", f"second  line\u3000{i}"]))
    (tmp_path / "n.txt").write_text("not a word file")
    (tmp_path / "empty.docx").write_bytes(b"")
    (tmp_path / "broken.docx").write_bytes(b"not a zip")
    scanned = {r.path: r.doc_id for r in word.scan_word_directory(spark, str(tmp_path)).collect()}
    assert set(scanned) == set(names) | {"broken.docx"}
    assert all(scanned[p] == brute.doc_id(p) for p in scanned)
    table = corpus.ingest_word_directory(spark, str(tmp_path), schema="t_dir")
    texts = {r.path: r.text for r in table.collect()}
    assert set(texts) == set(names)
    assert texts["a.docx"] == "line 0 of a.docx\nsecond line 0"


def test_scan_and_ingest_match_model_on_odd_tables(spark):
    import os

    from tests.conftest import data_root

    odd = os.path.join(data_root(), "odd")
    want = set()
    for did, (path, text) in brute.documents(odd).items():
        for no, start, piece in brute.chunks_of(text):
            want.add((did, no, path, start, piece, brute.sha256(piece)))
    got = {tuple(r) for r in corpus.ingest_word_volume(spark, odd, schema="t_odd_ingest").collect()}
    assert got == want
    cur = brute.current(brute.uploads(odd))
    scan = {(r.path, r.doc_id, r.upload_id, r.length) for r in corpus.word_scan(spark, odd).collect()}
    assert scan == {(p, brute.doc_id(p), r["upload_id"], r["length"]) for p, r in cur.items() if brute.is_word(p, r["length"])}


def test_results_follow_the_log(spark, sf001, tmp_path):
    """A new upload (made up here) is seen by the same jobs in the same session."""
    root, log = str(tmp_path), spark.read.parquet(f"{sf001}/file_uploads.parquet")
    log.write.parquet(f"{root}/file_uploads.parquet")
    before = corpus.word_assemble(spark, root).count()
    row = {**log.orderBy("upload_id").first().asDict(), "upload_id": 10**9, "path": "new/file.docx", "op": "put",
           "content": bytearray(paragraphs_docx(["Brand new text."]))}
    row["length"] = len(row["content"])
    spark.createDataFrame([row], log.schema).write.mode("append").parquet(f"{root}/file_uploads.parquet")
    after = corpus.word_assemble(spark, root)
    assert after.count() == before + 1 and after.where("path = 'new/file.docx'").first()["text"] == "Brand new text."
