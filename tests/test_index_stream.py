"""The vector index kept current by a stream of uploads, and how its versions are stored."""

import datetime as dt
import re

from docweave.operators import ivf
from docweave.operators.embed import HashedTokenEmbedder
from docweave.plans import corpus, history, streams, workspace
from docweave.plans.index_jobs import INDEX_NAME, ensure_volume_index
from docweave.sources.catalog import in_namespace
from docweave.sources.volume import UPLOAD_SCHEMA
from tests.docx_fixtures import paragraphs_docx

KEY = ["doc_id", "chunk_no"]
T0 = dt.datetime(2024, 1, 1)


def _upload(number, path, hour, *paragraphs, op="put"):
    """One upload of a small Word file made up for the test; ``hour`` is its event time."""
    content = paragraphs_docx(list(paragraphs)) if op == "put" else None
    values = {"upload_id": number, "path": path, "event_time": T0 + dt.timedelta(hours=hour), "op": op,
              "content": content, "length": len(content) if content else None}
    return tuple(values.get(f.name) for f in UPLOAD_SCHEMA)


BATCHES = [
    [_upload(1, "a/one.docx", 1, "alpha " * 150, "beta"), _upload(2, "a/two.docx", 2, "gamma")],
    [_upload(3, "a/one.docx", 3, "alpha " * 150, "delta"), _upload(4, "a/three.docx", 4, "epsilon")],
    # An older version that arrives late, and the same text once more.
    [_upload(5, "a/one.docx", 2, "late"), _upload(6, "a/two.docx", 5, "gamma")],
    [_upload(7, "a/three.docx", 6, op="delete"), _upload(8, "a/one.docx", 7, "short")],
]


def _arrive(spark, root, rows, number):
    """The batch as a file of its own under a folder that a glob for ``file_uploads.parquet`` finds."""
    spark.createDataFrame(rows, UPLOAD_SCHEMA).coalesce(1).write.parquet(f"{root}/{number}")
    part = next((root / str(number)).glob("*.parquet"))
    target = root / "in" / str(number)
    target.mkdir(parents=True)
    part.rename(target / "file_uploads.parquet")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_keeps_the_index_in_line_and_writes_changed_files_only(spark, tmp_path):
    out, checkpoint, held = str(tmp_path / "out"), str(tmp_path / "ck"), []
    namespace = "t_index_stream"
    for number, batch in enumerate(BATCHES):
        _arrive(spark, tmp_path, batch, number)
        got = streams.index_word_stream(spark, f"{tmp_path}/in/*", out, checkpoint, schema=namespace)
        seen = spark.createDataFrame([r for b in BATCHES[: number + 1] for r in b], UPLOAD_SCHEMA)
        chunks = HashedTokenEmbedder().embed(corpus.volume_chunks(seen), "text")
        columns = [*KEY, "path", "content_hash", "norm2", "embedding"]
        held.append(_rows(got.select(*columns)))
        assert held[-1] == _rows(chunks.select(*columns))
    with in_namespace(spark, namespace):
        for version, rows in enumerate(held, 1):
            entries, centroids, meta = ivf.read_index(spark, INDEX_NAME, version)
            assert _rows(entries.select(*columns)) == rows
            placed = ivf.assign_cells(entries, centroids)
            assert _rows(placed.select(*KEY, "cell")) == _rows(entries.select(*KEY, "cell"))
        paths = [{r.path for r in spark.table(f"{INDEX_NAME}_v{v}").collect()} for v in (1, 2, 3, 4)]
    assert paths == [{"a/one.docx", "a/two.docx"}, {"a/one.docx", "a/three.docx"}, set(), {"a/one.docx"}]


def test_stream_over_a_whole_log_and_over_none(spark, odd, tmp_path):
    got = streams.index_word_stream(spark, odd)
    want = corpus.volume_chunks(workspace.uploads(spark, odd))
    assert want.count() > 0 and _rows(got.select(*KEY, "path", "content_hash")) == _rows(want.select(*KEY, "path", "content_hash"))
    _arrive(spark, tmp_path, [_upload(1, "a/gone.docx", 1, op="delete")], 0)
    assert streams.index_word_stream(spark, f"{tmp_path}/in/*").count() == 0


def test_revisions_of_a_file(spark, tmp_path):
    uploads = [
        _upload(1, "a/x.docx", 1, "same", "old", "twice", "twice"),
        _upload(2, "a/x.docx", 30, op="delete"),
        _upload(3, "a/x.docx", 60, "twice", " same ", "new", ""),
        _upload(4, "a/x.docx", 61, "twice", "new", "same"),
        _upload(5, "a/x.docx", 59),
        _upload(6, "a/other.docx", 5, "alone"),
    ]
    spark.createDataFrame(uploads, UPLOAD_SCHEMA).write.parquet(f"{tmp_path}/file_uploads.parquet")
    got = {(r.upload_id, r.text): (r.previous_upload_id, r.before, r.after) for r in history.document_revisions(spark, str(tmp_path)).collect()}
    assert got == {
        (5, "same"): (1, 1, 0), (5, "old"): (1, 1, 0), (5, "twice"): (1, 2, 0),
        (3, "twice"): (5, 0, 1), (3, "same"): (5, 0, 1), (3, "new"): (5, 0, 1),
    }


def test_the_index_follows_the_log_without_a_rebuild(spark, tmp_path):
    log = f"{tmp_path}/file_uploads.parquet"
    spark.createDataFrame(BATCHES[0], UPLOAD_SCHEMA).write.parquet(log)
    _, _, meta = ensure_volume_index(spark, str(tmp_path), "t_follow")
    assert (meta["version"], meta["base_version"]) == (1, 1)
    spark.createDataFrame(BATCHES[1], UPLOAD_SCHEMA).write.mode("append").parquet(log)
    for _ in range(2):
        entries, _, meta = ensure_volume_index(spark, str(tmp_path), "t_follow")
        assert (meta["version"], meta["base_version"]) == (2, 1)
    want = corpus.volume_chunks(workspace.uploads(spark, str(tmp_path)))
    assert _rows(entries.select(*KEY, "text")) == _rows(want.select(*KEY, "text"))
