"""Text operators against plain versions on small rows, and held-out accuracy on the sample tables."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlens.llm import language_id, mixing, packing, quality_classifier, quality_rules, queries, simhash, top_k, toxicity, url_templates
from fleetlens.llm.html_text import main_text
from fleetlens.llm.text import spread_passages, words


def test_repeated_windows(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abc", k=n)) for n in range(0, 60)] + ["a " * 9, "a b c d e f g h " * 2, "x\ny\n\nx\nx z"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality_rules.measured(rows).collect():
        text = texts[r["doc_id"]]
        w = text.split()
        windows = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
        twice = {x for x, n in Counter(windows).items() if n > 1}
        covered = {j for i, x in enumerate(windows) if x in twice for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if x.strip()]
        assert (r["n_words"], r["n_repeat_words"], r["n_dup_lines"]) == (len(w), len(covered), len(lines) - len(set(lines)))


def test_rules_find_a_planted_pattern():
    base = {name: 0 for name in quality_rules.GRID}
    cells = [{**base, "symbols_per_word": s, "capital_share": c, "grow": g, "low": s > 3 and c > 1, "count": 50}
             for s in range(7) for c in range(6) for g in (True, False)]
    rules = quality_rules.learn_rules(cells)
    caught = [any(all(t.covers(c) for t in rule) for rule in rules) for c in cells]
    assert caught == [c["low"] for c in cells]


@pytest.mark.parametrize("n, dims, k", [(3000, 16, 5), (40, 3, 60), (1, 2, 3)])
def test_top_k_of_a_block(n, dims, k):
    rng = np.random.default_rng(n)
    vectors, ids = rng.integers(-4, 5, (n, dims)), rng.permutation(n)
    asked = np.arange(min(n, 30))
    q, row, score, _ = top_k.block_top_k(vectors[asked], ids[asked], vectors, ids, k)
    for i in asked:
        scores = vectors @ vectors[i]
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:k]
        assert list(row[q == i]) == best and list(score[q == i]) == list(scores[best])


def test_reading_stops_early_on_skewed_vectors():
    rng = np.random.default_rng(2)
    flat = rng.integers(-40, 41, (2000, 64))
    skewed = (flat * 0.8 ** np.arange(64)).astype(int)
    shares = []
    for vectors in (flat, skewed):
        *_, read = top_k.block_top_k(vectors[:50], np.arange(50), vectors, np.arange(2000), 10)
        shares.append(read / (50 * vectors.size))
    assert shares[0] <= 1 and shares[1] < 0.4


def test_top_k_over_several_blocks(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-3, 4, (700, 6))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in top_k.top_k(rows, F.col("vec_id") % 10 == 0, 7, query_block=20, row_block=90).collect()}
    expected = {}
    for q in range(0, 700, 10):
        scores = vectors @ vectors[q]
        best = [j for j in np.lexsort((np.arange(700), -scores)) if j != q][:7]
        expected |= {(q, place): (j, scores[j]) for place, j in enumerate(best, 1)}
    assert got == expected


def test_fingerprints_and_groups(spark):
    rng = random.Random(3)
    centers = [rng.getrandbits(64) for _ in range(40)]
    prints = set(centers)
    for _ in range(900):  # chains of fingerprints that lie one to four bits apart
        prints.add(rng.choice(sorted(prints)) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    signed = sorted(int(np.uint64(p).astype(np.int64)) for p in prints)
    rows = spark.createDataFrame([(p,) for p in signed], "print long")
    got = {r["node"]: r["root"] for r in simhash.smallest_reachable(simhash.close_links(rows)).collect()}
    group = {p: p for p in signed}
    bits = np.array(signed).view(np.uint64)
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 3
    changed = True
    while changed:
        least = {p: min(group[signed[j]] for j in np.flatnonzero(near[i])) for i, p in enumerate(signed)}
        changed, group = least != group, least
    assert {p: got.get(p, p) for p in signed} == group


@pytest.mark.parametrize("text", ["", None, "One", "A b C d", "ä  B\tc\nd e f g A b C"])
def test_fingerprint_of_a_text(text):
    w = [x.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for x in (text or "").split()]
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]), seed=42) for i in range(max(1, len(w) - 2))] if w else []
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.text_fingerprint(text, 3) % 2**64 == expected


def test_mix_meets_its_targets(spark, sf001):
    rows = queries.source_mix(spark, sf001).collect()
    documents = {r["doc_id"]: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert len(rows) == len(documents) and all(r["taken"] <= 3 * r["size"] for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[documents[r["doc_id"]]["source"]] += r["taken"]
        target[documents[r["doc_id"]]["source"]] = r["target"]
    assert all(abs(taken[s] / t - 1) < 0.03 for s, t in target.items())
    assert sorted(map(tuple, rows)) == sorted(map(tuple, queries.source_mix(spark, sf001).collect()))


def test_targets_and_permutations():
    assert mixing.target_sizes([10, 100, 100], [5, 2, 1]).tolist() == [30, 120, 60]
    for size in (1, 2, 5, 64, 1000):
        n = np.full(size, size)
        assert sorted(mixing.permuted(np.arange(size), n, n)) == list(range(size))
    draws = mixing.shard_draws(np.array([500, 0, 37]), 100, 1)
    assert draws.sum(axis=0).tolist() == [500, 0, 37] and draws.sum(axis=1).tolist() == [100] * 5 + [37]


def test_taken_runs_keep_the_text():
    text = "a  b c\nd e f g"
    uses = [(0, [(0, 0, 2)]), (1, [(0, 0, 2)]), (2, [(0, 0, 2), (1, 1, 1)]), (3, [(0, 0, 2)])]
    assert mixing.taken_runs(text, 0, uses, 2) == [{"shard": 0, "text": text}, {"shard": 1, "text": "e"}]
    assert mixing.taken_runs("a b", 1, [(0, [(0, 0, 1)])], 4) == []


@pytest.mark.parametrize("sizes, width", [([100, 100, 100], 2048), ([100, 100, 100], 8), ([5, 4000, 900, 0, 1], 64), ([1, 1, 1], 1)])
def test_small_sources_and_shards_get_their_share(spark, sizes, width):
    rng = random.Random(len(sizes))
    docs, number = [], 0
    for source, size in enumerate(sizes):
        while size > 0:
            n = min(size, rng.randint(1, 50))
            docs.append((number, " ".join(f"{source}.{number}.{i}" for i in range(n)), f"s{source}"))
            number, size = number + 1, size - n
    mix = mixing.Mix(spark.createDataFrame(docs, "doc_id long, text string, source string"), block_words=width, shard_slots=8)
    rows, texts = mix.taken().collect(), mix.texts("shard").collect()
    given, per_shard = Counter(), Counter()
    for r in texts:
        given.update([r["doc_id"]] * len(r["text"].split()))
        per_shard[r["shard"], r["source"]] += len(r["text"].split())
    assert all(r["taken"] == given[r["doc_id"]] <= 3 * r["size"] for r in rows)
    repeats = Counter(w for r in texts for w in r["text"].split())
    assert max(repeats.values()) <= 3
    source_of, target, taken = {d: s for d, _, s in docs}, {}, Counter()
    for r in rows:
        target[source_of[r["doc_id"]]] = r["target"]
        taken[source_of[r["doc_id"]]] += r["taken"]
    assert all(0 <= t - taken[s] < 1.001 for s, t in target.items())
    # Every shard holds the slots it has drawn: full blocks, but for the rest of a source and its last slot.
    names = {r["source_no"]: r["source"] for r in mix.catalogue.collect()}
    drawn = {(r["shard"], names[r["source_no"]]): r["drawn"] for r in mix.draws.collect()}
    assert set(per_shard) <= set(drawn)
    assert all(per_shard[k] <= n * width for k, n in drawn.items())


def test_packing_takes_the_tightest_compatible_bin():
    rng = random.Random(5)
    sizes, sources, clusters = ([rng.randint(0, 60) for _ in range(300)], [rng.randint(0, 2) for _ in range(300)], [rng.randint(-1, 20) for _ in range(300)])
    placed = packing.pack(sizes, sources, clusters, 100, [3] * 3)
    bins: list[list[int]] = []
    for i in sorted(range(300), key=lambda i: (-sizes[i], i)):
        room = lambda b: 100 - sum(sizes[j] for j in bins[b])
        fits = [b for b in range(len(bins)) if room(b) >= sizes[i] and room(b) > 0
                and (clusters[i] < 0 or all(clusters[j] != clusters[i] for j in bins[b])) and sum(sources[j] == sources[i] for j in bins[b]) < 3]
        if not fits:
            bins.append([])
        b = min(fits, key=lambda b: (room(b), b), default=len(bins) - 1)
        assert placed[i] == (b, 100 - room(b))
        bins[b].append(i)


@pytest.mark.parametrize("sources, words", [(1, 100), (1, 7), (2, 60), (3, 30)])
def test_few_sources_fill_their_sequences(spark, sources, words):
    rows = [(i, words + i % 5, f"s{i % sources}", None) for i in range(3000)]
    placed = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, size long, source string, cluster long")).collect()
    assert sum(r["size"] for r in placed) >= 0.94 * 2048 * len({r["sequence"] for r in placed})


def test_scores_are_calibrated():
    rng = np.random.default_rng(3)
    logit = rng.normal(0, 2, 4000)
    y = (rng.random(4000) < 1 / (1 + np.exp(-logit))).astype(float)
    for factor in (0.2, 1.0, 6.0):
        assert quality_classifier.best_temperature(logit * factor, y) == pytest.approx(factor, rel=0.15)
    assert quality_classifier.best_temperature(np.zeros(0), np.zeros(0)) == 1.0


def test_near_copies_never_share_a_sequence(spark):
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(3000)]
    rows = []
    for group in range(60):  # texts that differ in one word or in case, and one copy
        base = rng.choices(vocabulary, k=rng.randint(20, 120))
        texts = [base, [w.upper() for w in base], *([*base[:i], "other", *base[i + 1 :]] for i in rng.sample(range(len(base)), 4))]
        rows += [(group * 10 + i, " ".join(t), f"s{i}") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    placed = packing.pack_documents(packing.sized_documents(docs)).collect()
    held = Counter((r["sequence"], r["doc_id"] // 10) for r in placed)
    assert len(placed) == len(rows) and set(held.values()) == {1}
    assert len({r["sequence"] for r in placed}) < 40


def test_passages_of_a_document_never_share_a_sequence(spark):
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(f"{i}{w}" for w in part), "s") for i in range(2) for part in (words[:100], words[200:300])]
    placed = corpus_pipeline.pack_sequences(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "").collect()
    assert len(placed) == len({(r["sequence"], r["doc_id"]) for r in placed}) == len(rows)


def test_main_text_of_a_page():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies, many of them, to make this page better for you.</div>
    <div id=main><h1>A  title</h1><p>First &amp; longest paragraph, with commas, and <b>bold</b> words that go on for a while.
    <p>Second<br>one.<script>var x = "<p>no</p>"</script><ul><li>item</ul></div>
    <div class="comments"><p>I am a reader, and this is my comment, which is long enough to count.</p></div><footer>(c)</footer></body>"""
    assert main_text(page) == (
        "A title\nFirst & longest paragraph, with commas, and bold words that go on for a while.\nSecond one.\nitem")


@pytest.mark.parametrize("page, text", [
    ("<![foo]><p>a", "a"), ("<p>a<![ x>b", "ab"), ("<![if !IE]><p>a<![endif]>", "a"), ("<!--[if IE]><p>no</p><![endif]--><p>a", "a"),
    ('<div class="layout has-sidebar"><p>a</p><div class="left-sidebar">no</div></div>', "a"),
    ("<form><nav>no</nav><main><p>a</main></form>", "a"), ("&#xFFFFFFFF;", "\ufffd"), ("<p hidden>no</p>", "")])
def test_main_text_of_odd_markup(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("part", [
    '<section id="side-effects">{}</section>', '<section id="search">{}</section>', '<h2 id="related-work">{}</h2>', '<h3 id="search">{}</h3>',
    '<div class="section" id="social">{}</div>', '<div id="ad-hoc-queries">{}</div>', '<div class="social-impact">{}</div>', '<p id="share">{}</p>'])
@pytest.mark.parametrize("holder", ["article", "main", "div"])
def test_parts_named_after_their_titles_stay(part, holder):
    assert main_text(f"<{holder}><p>a</p>{part.format('b')}<p>c</p></{holder}>") == "a\nb\nc"


@pytest.mark.parametrize("names", [
    'class="ad"', 'class="x ad-300x250"', 'id="comments"', 'id="left-sidebar"', 'class="social-share-buttons"', 'class="related-posts"', 'role="navigation"',
    'class="notice"', 'class="site-notice"', 'class="alert"', 'class="reader-comments"', 'id="user-comments"', 'class="adsbygoogle"', 'class="site-header"', 'class="nav__list"', 'class="cookie-notice"', 'class="related-content"', 'class="newsletter-signup"'])
def test_page_furniture_goes(names):
    assert main_text(f"<article><p>a</p><div {names}>no</div><p>c</p></article>") == "a\nc"


def test_articles_side_by_side_stay():
    page = f"<body><nav>no</nav><article><p>{LONG}</p></article><article><p>Short one.</p></article><article><a href=/>Another story</a></article></body>"
    assert main_text(page) == f"{LONG.strip()}\nShort one."


@pytest.mark.parametrize("names", ["has-comments", "no-sidebar", "comments-policy", "entry-header", "noticeable"])
def test_names_about_the_page_or_the_article_stay(names):
    assert main_text(f'<article><p>a</p><div class="{names}">b</div></article>') == "a\nb"


LONG = "A long paragraph, with commas, that goes on for quite a while, so that its section has most of the points. " * 3


@pytest.mark.parametrize("part", [
    "<section><p>The end.</p></section>", "<h3>The end.</h3>", "<h3><a href=#end>The end.</a></h3>", "<ul><li>The end.</li></ul>", "<pre>The end.</pre>",
    "<table><tr><td>The end.</table>", "<blockquote>The end.</blockquote>", "The <a href=/>end</a>."])
@pytest.mark.parametrize("page", ["<div id=content>{}{}</div>", "<div><div>{}</div>{}</div>", "{}{}", "<main><article>{}</article>{}</main>"])
def test_short_parts_beside_a_long_section_stay(part, page):
    links = "<div><a href=/1>One story</a> <a href=/2>Another story</a></div><a href=/3>Next</a>"
    page = page.format(f"<section>{f'<p>{LONG}</p>' * 5}</section>", part + "<div class=ad>no</div>" + "<hr><p></p>" + links)
    assert main_text(f"<html><body><nav>no</nav>{page}<footer>no</footer></body></html>") == "\n".join([LONG.strip()] * 5 + ["The end."])


def test_urls_by_rule_and_by_template(spark):
    urls = ["http://A.b.NET/x", "http://net", "http://x.example.net/en/1", "https://example.com/de/5?q", "ftp://notnet/en/", None, "a/b"]
    rows = url_templates.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), queries.URL_RULES).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["blocked"]) for r in rows] == [
        ("a.b.net", "/x", "net/", True), ("net", "", None, False), ("x.example.net", "/en/1", "example.net/en/", False),
        ("example.com", "/de/5", "example.com/de/", True), ("notnet", "/en/", None, False), ("", "", None, False), ("", "", None, False)]


def plain_templates(urls, z=2.0):
    """Template of each URL (host, path, bad) by walking each host's tree."""
    found = {}

    def walk(rows, level, template):
        if not any(bad for *_, bad in rows):
            found.update({i: "/".join([template, *shape[level:]]) for i, shape, _ in rows})
            return
        branches = {}
        for row in rows:
            if len(row[1]) == level:
                found[row[0]] = template
            else:
                branches.setdefault(row[1][level], []).append(row)
        labels = lambda part: [bad for *_, bad in part if bad is not None]
        merged = {}
        for name, part in branches.items():
            # Siblings are all rows of the parent outside the branch.
            own, others = labels(part), labels([r for r in rows if r not in part])
            if own and others:
                pooled = sum(own + others) / len(own + others)
                error = (pooled * (1 - pooled) * (1 / len(own) + 1 / len(others))) ** 0.5
                name = "*" if abs(sum(own) / len(own) - sum(others) / len(others)) <= z * error else name
            merged.setdefault(name, []).extend(part)
        for name, part in merged.items():
            walk(part, level + 1, f"{template}/{name}")

    for host in {h for h, *_ in urls}:
        shapes = [(i, ["*" if re.search(url_templates.VARIABLE, s) else s for s in path.split("/") if s], bad) for i, (h, path, bad) in enumerate(urls) if h == host]
        if any(bad for *_, bad in shapes):
            walk(shapes, 0, "")
    return found


def test_templates_equal_a_plain_version(spark):
    rng = random.Random(12)
    urls = []
    for i in range(600):
        path = "".join(f"/{rng.choice(['a', 'b', 'c', '7', 'd'])}" for _ in range(rng.randint(0, 7)))
        bad = rng.choice([True, True, None]) if "/a/b" in path else rng.choice([False, None, None, rng.random() < 0.1])
        urls.append((rng.choice("gh"), path, bad))
    urls += [("clean", "/a/b", False), ("clean", "/a", None)]
    found = {(r["host"], "/".join(["", *r["shape"]])): (r["template"], r["labelled"], r["bad"]) for r in
             url_templates.path_templates(spark.createDataFrame(urls, "host string, path string, bad boolean")).collect()}
    plain = plain_templates(urls)
    labels = Counter()
    for i, template in plain.items():
        labels.update({(urls[i][0], template, kind): 1 for kind, holds in (("labelled", urls[i][2] is not None), ("bad", urls[i][2])) if holds})
    expected = {(urls[i][0], urls[i][1].replace("7", "*") or ""): (t, labels[urls[i][0], t, "labelled"], labels[urls[i][0], t, "bad"]) for i, t in plain.items()}
    assert found == expected


def test_only_pages_that_labels_speak_against_are_blocked(spark):
    rules = [url_templates.UrlRule("h", "/de/", block=True), url_templates.UrlRule("d", "/a/b/c/d/e/bad/1", block=True), url_templates.UrlRule("d", "/a/b/c/d/e/good/1", block=False)]
    urls = [f"http://h/de/{i}" for i in range(12)] + [f"http://h/name{'xyz'[i % 3]}{'abcdefghij'[i % 10]}/page" for i in range(1500)]
    deep = [f"http://d/a/b/c/d/e/{part}/{i}" for part in ("bad", "good") for i in [*range(100, 200), *range(2, 10)]]
    blocked = {r["url"] for r in url_templates.judge_urls(spark.createDataFrame([(u,) for u in urls + deep], "url string"), rules).filter("blocked").collect()}
    assert blocked == set(urls[:12]) | {u for u in deep if "/bad/" in u}


def test_samples_come_from_all_over_a_text(spark):
    rows = spark.createDataFrame([("ab" * 5,), ("".join(map(chr, range(0x100, 0x100 + 1000))),), (None,)], "t string")
    short, long, none = [r[0] for r in rows.select(spread_passages(F.col("t"), 80)).collect()]
    parts = long.split("\n")
    assert short == "ab" * 5 and none is None and [len(p) for p in parts] == [10] * 8 and parts[0][0] == chr(0x100) and parts[-1][-1] == chr(0x100 + 999)


def toxic(text: str) -> float:
    grammar = toxicity.fit_grammar([])
    found = grammar.matches(text, {}, toxicity.Composition(toxicity.TRANSDUCERS))
    return float(grammar.bias + grammar.readings @ found)


# Made up to try each transducer with each other one.
@pytest.mark.parametrize("text, rejected", [
    ("you idiot", True), ("I will kill you", True), ("Ich werde dich töten", True), ("This is not good, you idiot", True), ("not you. Idiot!", True),
    ("He said hello. You idiot", True), ("I will not go, I will kill you", True), ("you idiot " + "clean word " * 2500, True), ("clean word " * 2500 + "we will kill you", True),
    ("You are not an idiot", False), ("He said you are an idiot", False), ("I will not kill you", False), ("she wrote that he will kill you", False),
    ("kill the process", False), ("you stop and then, much later today, kill it", False), ("", False)])
def test_matched_clauses_decide(text, rejected):
    assert (toxic(text) >= 0) == rejected


def test_texts_without_letters_have_no_language(spark):
    known = language_id.LanguageDictionaries({"en": b"the quick brown fox", "de": b"der schnelle braune fuchs"})
    rows = spark.createDataFrame([(None,), ("",), ("12 \u00bd \u2167 _!",), ("the quick brown fox",)], "t string")
    assert [r[0] for r in rows.select(known.predict(F.col("t"))["lang"]).collect()] == ["und", "und", "und", "en"]


def test_words_are_split_at_ascii_blanks_only(spark):
    text = " a\u00a0b\tc\x0b\x0cd e \n"
    assert spark.createDataFrame([(text,)], "t string").select(words(F.col("t"))).first()[0] == ["a\u00a0b", "c", "d e"]


@pytest.mark.parametrize("job, label, least", [
    (queries.document_toxicity, "toxic", 0.97), (queries.document_quality, "quality", 0.97), (queries.document_languages, "lang", 0.95)])
def test_held_out_accuracy(spark, sf001, job, label, least):
    truth = spark.read.parquet(f"{sf001}/{'documents' if label == 'lang' else 'labels'}.parquet").select("doc_id", label)
    rows = job(spark, sf001).filter("held_out").join(truth, "doc_id").collect()
    guess = "lang_pred" if label == "lang" else "predicted"
    assert len(rows) > 50 and np.mean([r[guess] == r[label] for r in rows]) >= least
    assert all(0 <= r["score"] <= 1 for r in rows)
