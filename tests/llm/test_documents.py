"""Document operators against brute force and exact round trips; all texts are made up."""

import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

import corpus_pipeline
from turnstile.llm import articles, languages, line_runs, mixing, sharding, simhash, subwords, url_rules

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string"


def documents(spark, texts, hot=0):
    rows = [(i, t, "en", "s0" if i < hot else f"s{i % 4}", len(t or ""), "own column") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def brute_runs(texts, enough):
    places, cut = {}, [set() for _ in texts]
    for i, text in enumerate(texts):
        lines = text.split("\n")
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                places.setdefault(tuple(lines[a:b]), []).append((i, a))
    for run, found in places.items():
        if sum(max(1, len(x.split())) for x in run) >= enough:
            for i, a in found[1:]:
                cut[i].update(range(a, a + len(run)))
    return ["\n".join(x for k, x in enumerate(t.split("\n")) if k not in c) for t, c in zip(texts, cut, strict=True)]


def test_line_runs_match_brute_force(spark):
    pick = random.Random(5)
    lines = ["a b c", "d", "e f", "g h i j", "k", "", "a b c d e f g"]
    texts = ["\n".join(pick.choice(lines) for _ in range(pick.randint(1, 12))) for _ in range(40)]
    got = line_runs.remove_repeated_lines(documents(spark, texts), 6).select("row.doc_id", "kept_text").collect()
    assert [r["kept_text"] for r in sorted(got, key=lambda r: r["doc_id"])] == brute_runs(texts, 6)


def test_line_runs_of_repeated_rows(spark):
    lines = [f"line {i} of a made-up text" for i in range(60)]
    rows = [(7, "\n".join(lines))] * 3 + [(None, "\n".join(lines[::-1]))] * 2 + [(8, "\n".join(["new", *lines[10:40]]))]
    got = line_runs.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((r["row"]["doc_id"] or 9, r["kept_text"]) for r in got)
    assert kept == [(7, rows[0][1])] * 3 + [(8, "new")] + [(9, rows[3][1])] * 2


def test_line_runs_keep_null_empty_and_columns(spark):
    docs = documents(spark, [None, "", "x " * 60, "x " * 60])
    got = {r["doc_id"]: r for r in line_runs.without_repeated_lines(docs).collect()}
    assert [got[i]["text"] for i in range(4)] == [None, "", "x " * 60, ""]
    assert got[3]["n_chars"] == 0 and got[3]["shard"] == "own column"
    assert line_runs.without_repeated_lines(docs.limit(0)).count() == 0


def slow_fingerprint(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_their_definition():
    for text in ["", None, " \t", "One", "One  TWO\nthree", "É a b c d é\x1f f g a b c d", "w " * 50]:
        assert simhash.fingerprint(text) == slow_fingerprint(text)


def test_near_fingerprints_always_meet():
    rng = np.random.default_rng(1)
    points = rng.integers(0, 2**63, 40).astype(np.uint64)
    near = points.copy()
    for i in range(len(near)):
        for b in rng.choice(64, 4, replace=False):
            near[i] ^= np.uint64(1) << np.uint64(b)
    def anchors(values):
        out = pd.concat(simhash.at_anchors(iter([pd.DataFrame({"fingerprint": values.view(np.int64)})]), 4))
        return {v: set(g["anchor"]) for v, g in out.groupby("fingerprint")}

    a, b = anchors(points), anchors(near)
    assert all(a[x] & b[y] for x, y in zip(points.view(np.int64), near.view(np.int64), strict=True))


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(400))
    texts = [text, text, text + " more", "quite another text here", None, "", "quite another text here"]
    docs = documents(spark, texts)
    docs = docs.union(docs.filter("doc_id = 3"))  # a row that is repeated as a whole
    kept = simhash.keep_one_of_each(docs).collect()
    assert sorted(r["doc_id"] for r in kept) == [0, 3, 4]
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_schedule_stays_within_a_block_of_exact_targets():
    for others in (3, 20, 256):
        weights = np.array([0.5, *np.arange(1, others + 1) / (others * (others + 1))])
        rows = np.ceil(weights * 1_000_000).astype(int)
        slots = pd.concat(mixing.pfair_slots(rows, weights, 16))
        slots = slots[: int(len(slots) * 0.99)]  # all sources still have rows
        places = np.arange(1, len(slots) + 1)
        for s, w in enumerate(weights):
            assert np.abs(np.cumsum(slots["source"] == s) - places * w).max() < 1


def test_mix_places_every_row_once(spark):
    docs = documents(spark, ["t"] * 500 + [None] * 3, hot=300)
    docs = docs.union(docs.selectExpr("null", "text", "lang", "null", "n_chars", "shard").limit(20))
    got = mixing.mix_sources(docs, mixing.tempered_weights(docs), 4).select("position").collect()
    assert len(got) == len({r["position"] for r in got}) == 523
    assert mixing.in_mixed_order(docs.limit(0)).count() == 0


def test_mix_gives_each_small_source_its_own_weight(spark):
    names = F.when(F.col("id") < 4000, "large").otherwise(F.concat(F.lit("small"), F.col("id") % 400))
    docs = spark.range(8000).select("id", names.alias("source"))  # 400 small sources of 10 rows each
    got = mixing.mix_sources(docs, mixing.tempered_weights(docs)).orderBy("position").select("row.source", "position").collect()
    assert [r["position"] for r in got] == list(range(8000))
    large = sum(r["source"] == "large" for r in got[:2000])
    assert abs(large - 2000 * 4000**0.5 / (4000**0.5 + 400 * 10**0.5)) < 16


def test_shards_are_exact_and_uniform(spark):
    got = sharding.shard_uniformly(documents(spark, ["same"] * 103), 8).select("shard", "slot").collect()
    sizes = {}
    for r in got:
        sizes.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(map(len, sizes.values())) == [12] + [13] * 7
    assert all(sorted(x) == list(range(len(x))) for x in sizes.values())
    rng = np.random.default_rng(0)
    draws = [sharding.draw_hypergeometric(rng, 30, 70, 20) for _ in range(4000)]
    assert abs(np.mean(draws) - 6) < 0.15 and abs(np.var(draws) - 20 * 0.3 * 0.7 * 80 / 99) < 0.3
    assert sharding.shard_uniformly(documents(spark, []), 4).count() == 0


def test_whole_documents_move_to_their_shards(spark, odd_dir, monkeypatch):
    dealt, deal = [], sharding.shard_uniformly
    monkeypatch.setattr(sharding, "shard_uniformly", lambda df, shards: dealt.append(df) or deal(df, shards))
    got = {r["doc_id"]: (r["size"], r["text_crc32"]) for r in sharding.documents_in_shards(spark, odd_dir).collect()}
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert dealt[0].columns == docs.columns
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect()}
    assert got == {i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()}


def test_url_rules_match_brute_force(spark):
    urls = [None, "", "no scheme", "http://ORG", "https://a.org/x?q#f", "http://Example.org/es/1", "http://example.org/en/12"]
    urls += ["http://b.example.org/en/2", "http://x.com/fr/", "http://com/de/a", "http://xcom/fr/", "http://a.b.c.com:80/de/", "http://x.com/fr/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")

    def judge(url):
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in url_rules.RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        return (host, path, *max(fits, default=(0, None, "allow"))[1:])

    got = url_rules.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in got] == [judge(u) for u in urls]


def test_subwords_equal_the_models_own(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], subwords.MODEL_FILE)
    own = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["", None, " ", "Hello  world\n x", "日本語 🎉", "aaaaaaaaaaaaaaa", "a\0b", "x" * 500 + " end.", "U.S. m². (it's) 3.14,"]
    got = subwords.encode_texts(documents(spark, texts), path).orderBy("row.doc_id").collect()
    assert [r["tokens"] for r in got] == [None if t is None else own.encode(t) for t in texts]
    assert all(r["round_trip"] for r in got if r["tokens"] is not None)


def test_article_without_its_surroundings():
    page = """<html><body><header><h2>Site</h2></header><nav><a href="/">home</a></nav><div class="cookie-notice">We use cookies</div>
    <div class="content"><h1>Head &amp; line</h1><p>First   part with words<br>in it.<p>Second part with <b>more</b> words.
    <div class="ad">Buy now</div><p>End.</div><div class="comments"><p>I liked this long text a lot, thank you all.</p></div>
    <footer>c 2020</footer><script>var x = "<p>no</p>";</script></body></html>"""
    text = articles.main_text(page, {articles.WORD: 1.0})
    assert text == "Head & line\n\nFirst part with words in it.\n\nSecond part with more words.\n\nEnd."
    assert articles.main_text(None, {}) == articles.main_text("<p> </p>", {}) == ""


def test_article_inside_an_element_named_like_a_site_part():
    menu, notes = '<div class="menu">Home News</div>', '<div class="comments"><article>I liked this text.</article></div>'
    part = "<p>The article has these words, and quite a few more of them.</p>"
    for name in ("wrap has-sidebar", "no-sidebar", "search-results", "layout-sidebar", "comments-open widget"):
        for article in (f"<article>{part}</article>", f"<main>{part}{notes}</main>", f"<article>{part}</article>{notes}"):
            page = f'<body>{menu}<div class="{name}">{article}<div class="sidebar">Other pages</div></div></body>'
            assert articles.main_text(page, {articles.WORD: 1.0}) == part[3:-4]
    page = f'<body>{menu}<div class="search-results">{part}</div></body>'
    assert articles.main_text(page, {articles.WORD: 1.0}) == part[3:-4]
    page = f"<body><main>{part}{notes * 9}</main></body>"
    assert articles.main_text(page, {articles.WORD: 1.0}) == part[3:-4]


def test_languages_of_held_out_texts(spark):
    voices = {"en": "the cat and that dog with this", "de": "der hund und die katze nicht ein", "fr": "le chat est dans une maison avec"}
    pick = random.Random(2)
    say = lambda lang: " ".join(pick.choice(voices[lang].split()) for _ in range(30))
    labelled = spark.createDataFrame([(say(x), x) for x in voices for _ in range(20)], "text string, language string")
    model = languages.fit_letters(labelled)
    rows = [(say(x), x, d, h) for x in voices for d, h in ((x, f"a.{x}"), (None, None), ("en", "x.example.com"))]
    rows += [(None, None, "en", "a.en"), ("123 !!", None, "en", "a.en"), ("", None, None, None)]
    asked = spark.createDataFrame(rows, "text string, truth string, declared string, host string")
    got = languages.identify_languages(asked, model).select("row.truth", "language").collect()
    assert all(r["truth"] == r["language"] for r in got)


def test_every_language_gets_a_model(spark):
    pick = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyz"
    codes = [a + b for a in letters for b in letters][:299] + ["zh"]
    words = {x: ["".join(pick.choice(letters) for _ in range(6)) for _ in range(8)] for x in codes}
    say = lambda x: " ".join(pick.choice(words[x]) for _ in range(30))
    labels = lambda x: (x, x.upper(), f"{x}-XX")
    docs = spark.createDataFrame([(say(x), y, "a") for x in codes for y in labels(x)], "text string, lang string, source string")
    model = languages.fit_letters(docs.select("text", F.col("lang").alias("language")))
    assert model.languages == tuple(sorted(codes))
    got = languages.in_documents(docs).select("document.lang", "language").collect()
    assert len(got) == 900 and all(r["language"] == r["lang"].lower()[:2] for r in got)


def test_copies_do_not_fill_a_language_sample(spark):
    texts = ["copied text of many pages"] * 40 + [f"another text {i}" for i in range(9)]
    key = lambda t: xxh64_intdigest(t.encode(), 42) ^ 1 << 63  # in the order of signed numbers
    texts = [min(texts, key=key)] * 40 + sorted(set(texts))
    labelled = spark.createDataFrame([(t, "en") for t in texts], "text string, language string")
    fitted = languages.fit_letters(labelled, 10)
    once = languages.fit_letters(labelled.distinct(), 10)
    assert np.array_equal(fitted.logs, once.logs) and fitted.logs.max() < 0


def test_mix_order_survives_many_files(spark, tmp_path):
    docs = documents(spark, [f"made-up text {i}" for i in range(600)], hot=300)
    expected = mixing.mix_sources(docs, mixing.tempered_weights(docs)).orderBy("position").select("row.doc_id").collect()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mixing.in_mixed_order(docs).write.parquet(str(tmp_path / "mix"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = spark.read.parquet(str(tmp_path / "mix"))
    assert len(stored.inputFiles()) > 4 and stored.columns == docs.columns
    tokens = corpus_pipeline.encode(spark, stored, "").orderBy("position")
    assert [r["doc_id"] for r in tokens.collect()] == [r["doc_id"] for r in expected]


def test_pipeline_on_odd_documents(spark, odd_dir):
    tokens = corpus_pipeline.run(spark, odd_dir)
    assert 0 < tokens.count() < spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    assert tokens.filter("not round_trip").isEmpty()
