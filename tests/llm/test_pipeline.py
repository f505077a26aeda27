"""All stages of the corpus pipeline over small documents made up for the test."""

import random

import corpus_pipeline

SYLLABLES = ["ba", "do", "ki", "lu", "ne", "so", "ra", "mi"]


def prose(words, seed):
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(words))


def test_each_stage_takes_out_what_it_should(spark, tmp_path):
    item = prose(30, 9_999)
    texts = {i: prose(60, i) for i in range(200)}
    for i in range(0, 120, 4):
        texts[i] += " grumpf grumpf"
    texts |= {300: texts[1], 301: texts[1] + " end", 302: prose(20, 302) + " " + item + " " + prose(5, 303), 303: None, 304: ""}
    root = str(tmp_path)
    spark.createDataFrame([(i, t, "x", f"s{i % 3}", len(t or "")) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{root}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, root)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = set(texts) - set(range(0, 120, 4))
    assert left == [clean, clean - {300, 301}, clean - {300, 301, 302}]
    got = corpus_pipeline.run(spark, root)
    assert got.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    rows = got.orderBy("start").collect()
    assert {r.doc_id for r in rows} <= left[-1] and len({r.doc_id for r in rows}) > 0.8 * len(left[-1])
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
