"""Each operator on small rows made up here, against plain Python or the expected rows.

Texts, labels, links and pages are invented for the tests.
"""

import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from docweave.llm import contamination, language, mixing, near_copies, page_text, token_files, toxicity, url_filter, vector_groups
from docweave.llm.graph import connected_components
from docweave.llm.web_archive import arc_records, convert_archives, read_archives, sha1

DOCS = "doc_id long, text string, lang string, source string, score string, kept string"
SYLLABLES = {"x": ["ba", "do", "ki", "lu", "ne"], "y": ["ör", "schu", "zei", "pfa", "gro"]}


def prose(kind: str, words: int, seed: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES[kind], k=r.randint(1, 4))) for _ in range(words))


def rows_of(spark, rows):
    """Documents with two more columns named like results of the operators."""
    return spark.createDataFrame([(*r, "own", None) for r in rows], DOCS)


def odd_rows():
    return [(1, None, None, None), (2, "", "x", "a"), (3, " \n ", "x", "a"), (4, "12 !?", "x", None), (5, "word", None, "b"),
            (5, "word", None, "b"), (6, prose("x", 30_000, 6), "x", "a")]


def test_url_rules(spark):
    urls = ["http://A.Example.org/en/12?x", "http://example.org/es/", "https://b.com/de/1#t", "http://com/fr/x", "http://example.org",
            "http://notexample.org/es/1", None, "", "no url", "x://org/://com/de/"]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(1, urls[1])], "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, spark.sql(url_filter.RULES)).collect()}
    assert got[0] == ("a.example.org", "/en/12", "example.org/en/1", "block")
    assert got[1][2:] == ("example.org/es/", "block") and got[2][2:] == ("com/de/", "block") and got[3][2:] == ("com/fr/", "allow")
    assert got[4] == ("example.org", "", None, "allow") and got[5][2] == "org/" and got[9][:3] == ("org", "/://com/de/", "org/")
    assert got[6] == got[7] == got[8] == ("", "", None, "allow")


def test_mixing_meets_targets_and_bounds(spark):
    docs = rows_of(spark, odd_rows() + [(i, prose("x", 20 + i % 40, i), "x", "abc"[i % 3]) for i in range(10, 400)] + [(900, "one two three", "x", "tiny")])
    got = mixing.mix_report(docs).toPandas()
    again = mixing.mix_report(docs.repartition(7)).toPandas()
    assert len(got) == docs.count() and got.taken.sum() == again.taken.sum()
    assert math.isclose(got.groupby("source_size").target.first().sum(), got["size"].sum())
    assert (got.taken <= 3 * got["size"]).all() and (got.target <= 3 * got.source_size + 1e-6).all()
    assert got[got.doc_id == 900].taken.item() == 9
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == (got.taken / got["size"].clip(lower=1)).sum() + sum(
        mixed.where(f"doc_id = {i}").count() for i in (1, 2, 3))


def test_token_files_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(path)
    rows = odd_rows() + [(7, "It's Ünï-cödé, İstanbul's 12½ <|endoftext|> 日本語 x\x1cy", None, None)]
    got = token_files.token_summary(rows_of(spark, rows), path).orderBy("start").collect()
    start = 0
    for (doc_id, text, *_), row in zip(rows[:-1] + rows[-1:], got, strict=True):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_language_on_held_out_texts(spark):
    learned = rows_of(spark, odd_rows()[:5] + [(i, prose("xy"[i % 2], 60, i), "xy"[i % 2], None) for i in range(100, 200)])
    new = rows_of(spark, odd_rows() + [(i, prose("xy"[i % 2], 8, i), None, None) for i in range(300, 400)])
    got = language.predict_language(new, language.learn_filters(learned)).collect()
    assert len(got) == new.count() and all(0 <= r["score"] <= 1 for r in got)
    assert all(r["lang_pred"] == "xy"[r["doc_id"] % 2] for r in got if r["doc_id"] >= 300)
    assert {r["lang_pred"] for r in got if r["doc_id"] <= 4} == {"und"}
    assert {r["lang_pred"] for r in language.predict_language(new, language.learn_filters(learned.limit(0))).collect()} == {"und"}


def test_toxic_words_are_found(spark):
    def text(i):
        words = prose("x", 50, i).split()
        return " ".join(words[:20] + ["Grumpf,"] * (i % 4 == 0) + words[20:])
    docs = rows_of(spark, odd_rows() + [(i, text(i), None, None) for i in range(100, 500)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100, 300)] + [(5, None)], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()}
    assert all((got[i]["score"] >= 0.7) == (i % 4 == 0) for i in range(300, 500)) and got[1]["score"] < 0.5
    span = got[300]["spans"][0]
    assert text(300)[span["start"] : span["end"]] == "Grumpf,"
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.where("doc_id >= 300").count() == 150


def test_without_labelled_texts_all_score_alike_and_low(spark):
    docs = rows_of(spark, odd_rows())
    labels = spark.createDataFrame([(1, 1), (999, 1), (4, None)], "doc_id long, toxic int")
    for few in (labels, labels.limit(0)):
        got = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, few)).collect()
        assert len(got) == len(odd_rows()) and all(0 <= r["score"] < 0.5 and not r["spans"] for r in got)
        assert toxicity.without_toxic(docs, few).count() == len(got)


def test_benchmark_items_with_edits(spark):
    item = prose("x", 40, 1)
    changed = item[:50] + "#" + item[52:]
    docs = rows_of(spark, odd_rows()[:6] + [(10, "start " + item.upper() + " end", None, None), (11, "a " + changed, None, None), (12, item[:90], None, None)])
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "word")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in contamination.find_items(docs, items).collect()} == {(5, 4, 0), (10, 1, 0), (11, 1, 2)}
    assert {r["doc_id"] for r in contamination.without_items(docs, items).collect()} == {1, 2, 3, 4, 12}
    assert contamination.find_items(docs, items.limit(0)).count() == 0


def test_short_benchmark_items(spark):
    """Items under 20 characters are found word for word, not with edits and not within other words."""
    texts = ["Quiz: what is  7 x 8? Easy.", "what is 7 x 9?", "问题：中国的首都是哪个城市？答案", "中国的首都在哪个城市", "日本で一番高い山は富士山", "Name the red cat.", "Name the red cats.",
             "rename the red cat", "हिन्दी में", "हिन्द में"]
    items = ["What is 7 x 8?", "中国的首都是哪个城市", "一番高い山", "name the red cat", "हिन्द", " \n"]
    docs = rows_of(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {tuple(r) for r in contamination.find_items(docs, benchmark).select("doc_id", "item_id", "edits").collect()}
    assert found == {(0, 0, 0), (2, 1, 0), (4, 2, 0), (5, 3, 0), (9, 4, 0)}
    assert {r["doc_id"] for r in contamination.without_items(docs, benchmark).collect()} == {1, 3, 6, 7, 8}


def compare_copies(spark, rows):
    """Check shingle counts and components against a comparison of all pairs; return the components."""
    got = {x["doc_id"]: x for x in near_copies.group_copies(rows_of(spark, rows), words=4).collect()}
    sets = {i: {tuple(w[a : a + 4]) for a in range(max(1, len(w) - 3))} if (w := re.findall(r"\S+", t or "")) else set() for i, t, *_ in rows}
    component = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    before = None
    while before != component:
        before = dict(component)
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    assert {i: (x["n_shingles"], x["component_id"]) for i, x in got.items()} == {i: (len(sets[i]), component[i]) for i in sets}
    return component


def test_near_copies_match_brute_force(spark):
    r, rows = random.Random(3), [x for x in odd_rows()]
    for i in range(100, 130):
        rows.append((i, prose("x", 80, i), None, None))
    for i in range(200, 260):
        words = prose("x", 80, 100 + i % 5).split()
        words[r.randrange(80)] = "new"
        rows.append((i, " ".join(words), None, None))
    compare_copies(spark, rows)


def test_group_with_similarities_around_the_threshold(spark, monkeypatch):
    """Versions of one text, many of them too far from each other to link, compared in several blocks."""
    monkeypatch.setattr(near_copies, "BLOCK", 16)
    r, rows = random.Random(5), []
    for i in range(120):
        words = prose("x", 120, 1).split()
        for at in r.sample(range(120), r.randint(1, 7)):
            words[at] = f"new{r.randrange(3)}"
        rows.append((i, " ".join(words), None, None))
    component = compare_copies(spark, rows)
    assert 1 < len(set(component.values())) < 120


def test_components(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 2)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 140)}


def test_vector_links(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(300, 16))
    data = np.vstack([base, base[:100] + rng.normal(size=(100, 16)) * 0.1, base[:20]]).astype(np.float32)
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + odd
    got = {r["vec_id"]: r for r in vector_groups.group_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = data.astype(float) / np.linalg.norm(data.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    found = sum(got[i]["n_links"] for i in range(len(data)))
    assert 0.98 * links.sum() <= found <= links.sum() and all(got[i]["n_links"] <= n for i, n in enumerate(links))
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, _ in odd)


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("a < b", "a < b"),
    ("<nav>Home</nav><article><h1>T</h1><p>One &amp;\n two<br>three<p>Four.</article><div class='comments'>No!</div><footer>f", "T\n\nOne & two three\n\nFour."),
    ("<script>var a='</p>'</script><div id=main-text><p>Long, plain text here.</p><form>Name</form></div><div class='ad'>Buy, now.</div>", "Long, plain text here."),
])
def test_main_text(html, text):
    assert page_text.main_text(html) == text


@pytest.mark.parametrize("page", [
    "<div><h1>Title</h1><p>{long}</p><p>{short}</p><p>{short}</p></div>",
    "<div><h1>Title</h1><p>{long}</p></div>",
    "<div><p>{short}</p><blockquote><p>{long}</p><p>{long}</p></blockquote><p>{short}</p></div>",
    "<div>{short}<p>{long}</p></div>",
])
def test_plain_container_is_kept_whole(page):
    page = page.format(long="Long text, with words. " * 45, short="Short text, with words. " * 4)
    whole = [" ".join(t.split()) for t in re.split(r"<[^>]*>", page) if t.strip()]
    assert page_text.main_text(f"<body><div><a href=/>Home</a></div>{page}<div>Imprint</div></body>").split("\n\n") == whole


@pytest.mark.parametrize("page", [
    "<article class='post category-social'>{text}</article>",
    "<article class=widget>{text}</article>",
    "<div class='content has-sidebar'>{text}</div>",
    "<div class='post no-comments category-newsletter comments-open'>{text}</div>",
    "<div class='elementor-widget elementor-widget-text-editor'>{text}</div>",
    "<div class='widget'>{text}</div>",
    "<main><div id=widget-1>{text}</div><div id=widget-2>{text}</div><div id=widget-3>{text}</div></main>",
    "<div id='comments'>{text}</div>",
])
def test_names_do_not_drop_the_article(page):
    text = "<p>Long text, with words.</p>" * 9
    around = "<div class='site-footer'>Imprint</div><div class='ad'>Buy, now.</div>"
    assert page_text.main_text(page.format(text=text) + around).split("\n\n") == ["Long text, with words."] * (9 * page.count("{"))


@pytest.mark.parametrize("name", [
    "comments", "comment-list", "post-comments", "cookie-banner", "reader-comments", "user-comments", "newsletter-signup", "related-posts"])
def test_other_texts_longer_than_the_article(name):
    other = f"<div class='{name}'>" + "<p>Another text, with words.</p>" * 20 + "</div>"
    assert page_text.main_text(f"<div><h1>Title</h1><p>Some text, with words.</p>{other}</div>") == "Title\n\nSome text, with words."


def test_advert_longer_than_a_short_article():
    assert page_text.main_text("<div class='ad'>Buy this, now, and that, too.</div><article><h1>Hi</h1><p>Hi</p></article>") == "Hi\n\nHi"


def test_page_rows(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "u", "<p>é</p>"), (2, "u", "<p>é</p>")], "page_id long, url string, html string")
    assert sorted(map(tuple, page_text.extract_text(pages).collect()))[1:] == [(2, "u", "é", 1)] * 2


def arc(version, *bodies, first=1):
    more = b" 200 - - 0 f" if version == 2 else b""
    about = b"%d 0 Crawler\ncolumns\n" % version
    parts = [b"filedesc://x 0.0.0.0 20200101000000 text/plain%s %d\n%s\n" % (more, len(about), about)]
    for n, body in enumerate(bodies, first):
        block = b"HTTP/1.1 200 OK\r\nX-Record-Number: %d\r\n\r\n%s" % (n, body)
        parts.append(b"http://a/%d 1.2.3.4 20200101000000 text/html%s %d\n%s\n" % (n, more, len(block), block))
    return b"".join(parts)


def test_archives_round_trip(spark, tmp_path):
    bodies = [b"same\r\n\r\nWARC/1.1\r\n", b"", b"same\r\n\r\nWARC/1.1\r\n", b"\xff\x00 not text"]
    files = spark.createDataFrame([("a", bytearray(arc(1, *bodies))), ("b", bytearray(arc(2, b"", b"new", first=5))), ("c", None)], "name string, content binary")
    convert_archives(files, str(tmp_path / "warc"))
    got = {r["number"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in read_archives(spark, str(tmp_path / "warc")).collect()}
    every = dict(enumerate([*bodies, b"", b"new"], 1))
    first = {body: n for n, body in reversed(every.items())}
    assert got == {n: (len(b), sha1(b), "response" if first[b] == n else "revisit", None if first[b] == n else first[b]) for n, b in every.items()}


def test_damaged_archive_keeps_its_rest():
    whole = arc(1, b"one", b"two")
    records = list(arc_records(whole[:-3]))
    assert len(records) == 2 and records[1].url == "" and records[1].block.endswith(b"\r\n\r\n" + b"t")


def test_urls_with_spaces_are_whole():
    spaced = arc(1, b"one", b"two").replace(b"http://a/1 ", b"http://a/1 b c ")
    assert [(r.url, r.ip, r.block[-3:]) for r in arc_records(spaced)] == [("http://a/1%20b%20c", "1.2.3.4", b"one"), ("http://a/2", "1.2.3.4", b"two")]


@pytest.mark.parametrize("version", [1, 2])
def test_damage_costs_no_other_records(version):
    whole = arc(version, b"one", b"two", b"three")
    # Made-up damage: a header without its date, and a file that lacks its beginning.
    undated = list(arc_records(whole.replace(b"http://a/2 1.2.3.4 20200101000000", b"http://a/2 1.2.3.4 when")))
    assert [r.url for r in undated] == ["http://a/1", "", "http://a/3"] and undated[1].block.endswith(b"two\n")
    beheaded = list(arc_records(whole[20:]))
    assert [r.url for r in beheaded] == ["", "http://a/1", "http://a/2", "http://a/3"]
    assert beheaded[3].block.endswith(b"three")


def test_families_around_the_threshold_group_as_all_pairs_do(spark):
    random = np.random.default_rng(5)
    texts = {}
    for family in range(4):
        base = [f"w{family}x{i}" for i in range(120)]
        for member in range(40):
            words = list(base)
            for at in random.choice(120, int(random.integers(1, 7)), replace=False):
                words[at] = f"m{member}y{at}"
            texts[family * 100 + member] = " ".join(words)
    sets = {d: {tuple(t.split()[i : i + 5]) for i in range(116)} for d, t in texts.items()}
    component = {d: d for d in texts}
    links = [(a, b) for a in texts for b in texts if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    assert 4 < len(set(component.values())) < len(texts)
    rows = near_copies.group_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == component
