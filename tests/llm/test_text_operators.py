"""The text operators on small tables with odd rows, against brute force, round trips and
the tokenizer library. Insults, credentials and chat turns here are made up for the tests."""

import hashlib
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedwatch.llm import bpe, chat, components, decontaminate, exactdedup, language, pages, secrets, simhash, tokencount, toxicity

# Null, empty, repeated, tied, odd and very long texts; ``body`` and ``digest`` clash with
# names that operators use themselves.
TEXTS = [None, "", " ", "Same text", "same TEXT", "same text", "Ärger", "ärger", "a<|endoftext|> b", "aaaaaaa  \n\n x", "😀 ​ ½", "word " * 40_000, "x" * 20_000]
DOCS = [(i, t, "x", 0) for i, t in enumerate(TEXTS)] + [(None, "same text", None, 0), (3, "Same text", "x", 0)]
SCHEMA = "doc_id long, text string, body string, digest int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, SCHEMA)


def test_bpe_equals_the_library_and_decodes_back(docs):
    library = Tokenizer.from_file(bpe.default_tokenizer())
    rows = bpe.encode_documents(docs).collect()
    assert len(rows) == len(DOCS)
    assert sorted((r["decoded"], r["ids"]) for r in rows) == sorted((t or "", library.encode(t or "", add_special_tokens=False).ids) for _, t, *_ in DOCS)


def test_token_counts_with_an_empty_and_a_filled_cache(docs, tmp_path):
    want = sorted((len((t or "").encode()), n) for (_, t, *_), n in zip(DOCS, [len(Tokenizer.from_file(bpe.default_tokenizer()).encode(t or "", add_special_tokens=False).ids) for _, t, *_ in DOCS], strict=True))
    cache = str(tmp_path / "cache")
    for _ in range(2):
        got = tokencount.token_counts(docs, cache)
        assert sorted((r["n_bytes"], r["n_tokens"]) for r in got.collect()) == want
        stored = docs.sparkSession.read.parquet(cache)
        assert stored.count() == stored.select("content").distinct().count() == len({t or "" for _, t, *_ in DOCS})


def test_exact_duplicates(docs):
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "")
    rows = exactdedup.exact_duplicates(docs).collect()
    assert len(rows) == len(DOCS)
    by_digest = {}
    for i, t, *_ in DOCS:
        by_digest.setdefault(hashlib.sha256(lower(t).encode()).hexdigest(), []).append(i)
    for r in rows:
        own = by_digest[r["text_sha256"]]
        assert (r["keep_id"], r["group_size"]) == (max(i for i in own if i is not None), len(own))
    assert sum(r["kept"] for r in rows) == len(by_digest)
    kept = exactdedup.without_exact_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(r["doc_id"] for r in rows if r["kept"])


def test_nearby_code_words_find_all_pairs():
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(300)]
    near = [v ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5))) for v in values]
    for a, b in zip(values, near, strict=True):
        assert np.intersect1d(*(simhash.keys_of(np.array([x], np.uint64))[0] for x in (a, b))).size


def test_near_links_connect_as_all_pairs_do(spark):
    rng, values = random.Random(5), set()
    for _ in range(60):  # chains of close fingerprints, and one dense group
        value = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 6)):
            values.add(value)
            value ^= sum(1 << b for b in rng.sample(range(64), rng.randrange(3, 6)))
    base = rng.getrandbits(64)
    values |= {base ^ sum(1 << b for b in bits) for bits in combinations(range(12), 3)}
    roots = {v: v for v in values}

    def root(v):
        while roots[v] != v:
            v = roots[v]
        return v

    for a, b in combinations(values, 2):
        if (a ^ b).bit_count() <= 4:
            roots[root(a)] = root(b)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    frame = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    found = {r["node"]: r["root"] for r in components.connected_components(simhash.near_links(frame)).collect()}
    groups = lambda key: {frozenset(x) for x in _grouped(values, key).values()}
    assert groups(root) == groups(lambda v: found.get(signed(v), signed(v)))


def _grouped(values, key):
    out = {}
    for v in values:
        out.setdefault(key(v), []).append(v)
    return out


def test_near_duplicates_of_odd_rows(docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(DOCS)
    zero = [r for r in rows if r["fingerprint"] == "0" * 16]
    assert {r["doc_id"] for r in zero} == {0, 1, 2} and {r["component_id"] for r in zero} == {0}
    assert {r["component_id"] for r in rows if r["doc_id"] in (3, 4, 5, None)} == {3}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_edit_distance_against_the_plain_table():
    rng = random.Random(1)
    for _ in range(200):
        pattern, text = ("".join(rng.choice("abc") for _ in range(n)) for n in (rng.randrange(1, 12), rng.randrange(0, 20)))
        row = [0] * (len(text) + 1)
        for i, letter in enumerate(pattern, 1):
            new = [i]
            for j, other in enumerate(text, 1):
                new.append(min(row[j - 1] + (letter != other), row[j] + 1, new[-1] + 1))
            row = new
        assert decontaminate.edit_distance_within(decontaminate.letter_places(pattern), len(pattern), text)[0] == min(row)


def test_benchmark_passages_with_edits(spark):
    passage = "the quick brown fox jumps over the lazy dog while seven wizards brew strong potions in the old tower"
    edited = passage.replace("lazy", "laxy").replace("seven ", "sevn ")
    rows = [(1, f"Intro. {passage.upper()}!! More."), (2, f"a\n{edited}"), (3, passage[:50]), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(9, passage), (8, "yes"), (7, None)], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"], r["distance"]) for r in decontaminate.benchmark_matches(docs, items).collect()} == {(1, 9, 0), (2, 9, 2)}
    assert {r["doc_id"] for r in decontaminate.without_benchmark(docs, items).collect()} == {3, 4, 5}
    assert decontaminate.benchmark_matches(docs, items.limit(0)).count() == 0


def test_benchmark_matches_equal_a_search_of_all_pairs(spark):
    """Items of every length, those too short for an edit included."""
    rng, letters = random.Random(2), ["ab", "ba", "a", "bb", "abba", "c"]
    items = [(i, " ".join(rng.choices(letters, k=rng.choice([1, 2, 4, 9, 20])))) for i in range(40)] + [(90, "?!"), (91, ""), (92, None)]
    docs = [(900, None), (901, ""), (902, "ab " * 3000)]
    for i in range(60):
        passage = list(rng.choice(items[:40])[1])
        for _ in range(rng.randrange(4)):
            passage[rng.randrange(len(passage))] = rng.choice(["", "a", "b", " c"])
        docs.append((i, f"{' '.join(rng.choices(letters, k=rng.randrange(4)))} {''.join(passage)}.\n{' '.join(rng.choices(letters, k=3)).upper()}"))

    def distance(item, text):
        row = np.zeros(len(text) + 1, int)
        for i, letter in enumerate(item, 1):
            new = np.minimum(row[1:] + 1, row[:-1] + np.array([letter != other for other in text]))
            new = np.concatenate(([i], new))
            row = np.minimum.accumulate(new - np.arange(len(new))) + np.arange(len(new))
        return int(row.min())

    plain = decontaminate.plain
    want = {(d, i, found) for d, text in docs for i, item in items if plain(item or "") and plain(text or "")
            and (found := distance(f" {plain(item)} ", f" {plain(text)} ")) <= int(decontaminate.ERROR_RATE * len(plain(item)))}
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert {(r["doc_id"], r["item_id"], r["distance"]) for r in decontaminate.benchmark_matches(*tables).collect()} == want
    assert {r["doc_id"] for r in decontaminate.without_benchmark(*tables).collect()} == {d for d, _ in docs} - {d for d, _, _ in want}
    assert {d for _, _, d in want} >= {0, 1, 2}


def test_short_benchmark_items(spark):
    docs = spark.createDataFrame([(1, "what is\nthe capital of PERU"), (2, "So: is it so? Yes."), (3, "Is it some?")], "doc_id long, text string")
    items = spark.createDataFrame([(9, "What is the capital of Peru?"), (8, "Is it so?")], "item_id long, text string")
    assert {tuple(r) for r in decontaminate.benchmark_matches(docs, items).collect()} == {(1, 9, 0, 27), (2, 8, 0, 11)}
    assert [r["doc_id"] for r in decontaminate.without_benchmark(docs, items).collect()] == [3]
    assert decontaminate.without_benchmark(docs, items, least_chars=10).count() == 2


def test_languages(docs):
    samples = {"en": "the cat sat on the mat and the dog was in the house with that man", "de": "der hund ist in dem haus und die katze sitzt auf der matte mit dem mann"}
    parser = language.CrossParser(samples)

    def phrases(text, known):
        count, at = 0, 0
        while at < len(text):
            size = 1
            while at + size < len(text) and text[at : at + size + 1] in known:
                size += 1
            at, count = at + size, count + 1
        return count

    for text in ("the man sat", "die katze und der hund", "xyz the", "z"):
        assert parser.phrases([language.code_points(text)])[0].tolist() == [phrases(text, samples[x]) for x in ("de", "en")]
    assert parser.predict(["the dog was on the mat", "der mann ist auf dem haus", "12 !"])[0] == ["en", "de", "und"]
    rows = language.predict_languages(docs, samples).collect()
    assert len(rows) == len(DOCS) and {r["lang_pred"] for r in rows if r["doc_id"] in (0, 1, 2)} == {"und"}
    assert {r["lang_pred"] for r in language.predict_languages(docs, {}).collect()} == {"und"}


def test_languages_with_little_labelled_text():
    rng = random.Random(7)
    parts = ["ta", "re", "no", "li", "su", "at", "er", "on", "il", "us"]
    words = {x: ["".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(60)] for x in ("aa", "bb")}  # made-up languages
    text = lambda x, n: " ".join(rng.choices(words[x], k=n))
    texts = [(x, text(x, 40)) for x in words for _ in range(30)]
    for short in (text("bb", 30), "o"):
        parser = language.CrossParser({"aa": text("aa", 4000), "bb": short})
        found = parser.predict([t for _, t in texts])[0]
        assert found == [x if len(short) > 1 else "aa" for x, _ in texts]


def test_copies_of_a_text_are_learned_from_once(spark):
    texts = [f"text {i}" for i in range(30)]
    labelled = spark.createDataFrame([(t, "en") for t in texts + texts[:20] * 100], "text string, lang string")
    assert language.language_samples(labelled) == {"en": " ".join(sorted(texts))}


def test_chat_windows_read_back(spark):
    rng = random.Random(2)
    texts = ["</s>[INST] ok [/INST]", "<|end|>\n<\\|turn|>", None, "", "long " * 1200, "a b c"]
    turns = [(c, t, "system" if t == 0 and c % 2 else ("user", "assistant", None)[t % 3], rng.choice(texts)) for c in range(8) for t in range(12)]
    windows = chat.chat_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    for r in chat.conversation_digests(windows).collect():
        own = [(role or "", text or "") for c, _, role, text in turns if c == r["conv_id"]]
        loss = "".join(text for role, text in own if role == "assistant")
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r["n_turns"], r["loss_chars"], r["loss_sha256"]) == (12, len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert windows.filter(F.col("repeated") > 0).count() > 0
    assert windows.filter(F.col("n_tokens") > chat.BUDGET).count() > 0  # a turn over the budget stays whole


def test_chat_tokens_are_counted_before_turns_are_gathered(spark):
    windows = chat.chat_windows(spark.createDataFrame([(1, 0, "user", "Hi")], "conv_id long, turn long, role string, text string"))
    gathered = windows._jdf.queryExecution().analyzed().toString().split("RepartitionByExpression")[1]
    assert "MapInArrow" in gathered and "tokens" in gathered


def test_page_text():
    page = """<nav><a href=x>Home</a></nav><header>Site</header><div class="cookie-notice">We use cookies</div>
      <article><h1>Title</h1><p>One &amp; two<br>three</p><script>var t="</p>";</script><div class="ad">Buy</div><p>x</p></article>
      <section id="comments"><p>First!</p></section><footer>Us</footer>"""
    assert pages.main_text(page) == "Title\n\nOne & two three\n\nx"
    body = "This is the text of a page that has no article part and it was written with many of the words that are in any text."
    assert pages.main_text(f"<h2>Head</h2><p>{body}</p><p><a href=y>{'link ' * 30}</a></p>") == f"Head\n\n{body}"
    assert [pages.main_text(x) for x in ("", "<", "<p", "<!-- x", "<a title='x>y")] == [""] * 5


def test_page_text_inside_layout_with_telling_names():
    body = "This is the text of a page and it was written with many of the words that are in any text."
    beside = '<div class="sidebar"><p>Beside</p></div>'
    for start, end in (("<form>", "</form>"), ('<div class="layout no-sidebar">', "</div>"), ('<form><div id="share-page">', "</div></form>"), ("<main><div class=no-banner>", "</div></main>")):
        assert pages.main_text(f"{start}{beside}<article><p>{body}</p><form>Search</form></article>{end}<footer>Us</footer>") == body
    assert pages.main_text(f'<aside><article>Teaser</article></aside><form>{beside}<main class="no-sidebar"><p>One</p></main></form>') == "One"
    # Comments are articles, but not the page's own.
    assert pages.main_text(f'<div><p>{body}</p></div><section id="comments"><article>I like it</article></section>') == body
    assert pages.main_text(f'<main><p>{body}</p><section id="comments"><article>I like it</article></section></main>') == body


PROSE = "This is the text of a page and it was written with many of the words that are in any text."


@pytest.mark.parametrize(("html", "text"), [
    # Text after an element inside a skipped one is skipped too.
    (f"<article><p>{PROSE}</p><button><svg></svg> Subscribe now</button><noscript><iframe></iframe>No script</noscript></article>", PROSE),
    # An element that is never closed takes nothing with it.
    (f"<article><button>Save<p>{PROSE}</p><button>Send</button></article>", f"Save\n\n{PROSE}"),
    (f"<article><svg><p>{PROSE}</p></article>", PROSE),
    # Sections of the article whose names only contain words like "related" and "search".
    (f'<article><section id="related-work"><p>{PROSE}</p></section><div id="search-trees">Trees</div></article>', f"{PROSE}\n\nTrees"),
    (f'<article><p>{PROSE}</p><div class="post-comments-list">{PROSE}</div><div class="related-posts">{PROSE}</div></article>', PROSE),
    # Without an article part: other alphabets, and nothing but short lines.
    ("<nav><a href=x>Меню</a></nav><div><h1>Река</h1><p>" + "Вода течёт с гор в долину и дальше к морю. " * 3 + "</p></div><footer>Мы</footer>", "Река\n\n" + " ".join(["Вода течёт с гор в долину и дальше к морю."] * 3)),
    ("<nav><a href=x>目次</a></nav><div><h1>川</h1><p>" + "水は山から谷へ流れ、やがて海に着く。" * 5 + "</p></div><footer>私たち</footer>", "川\n\n" + "水は山から谷へ流れ、やがて海に着く。" * 5),
    ("<nav><a href=x>Home</a></nav><div>" + "<p>One short line of text.</p>" * 4 + "</div><footer>Us</footer>", "\n\n".join(["One short line of text."] * 4)),
])
def test_page_text_weighs_text_and_markup(html, text):
    assert pages.main_text(html) == text


def test_page_text_doesnt_hang_on_the_article_tag(spark):
    """Most of the text is kept when no tag or name tells where the article is."""
    import os

    given = [r["html"] for r in spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/pages.parquet").collect()]
    full = [pages.main_text(html) for html in given]
    bare = [pages.main_text(html.replace("<article", "<div").replace("</article", "</div")) for html in given]
    assert sum(len(b) for b in bare) > 0.95 * sum(map(len, full)) and all(set(b.split("\n\n")) <= {*f.split("\n\n"), ""} for b, f in zip(bare, full, strict=True))


def test_pages_keep_every_row(spark):
    long = f"<article>{'<p>word word</p>' * 50_000}</article>"
    rows = spark.createDataFrame([(1, "u", None, 0), (1, None, "", 0), (None, "v", long, 0)], "page_id long, url string, html string, text int")
    found = pages.extract_pages(rows)
    assert sorted((r["n_chars"], len(r["text"])) for r in found.collect()) == [(0, 0), (0, 0), (549_998, 549_998)]
    assert pages.extract_pages(rows.limit(0)).count() == 0


def test_toxicity_learns_insults_with_inserted_characters(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice(["ta", "re", "no", "li", "su"]) for _ in range(rng.randrange(1, 4))) for _ in range(300)]
    made = [(i, " ".join([*rng.choices(words, k=40), *(["grimbozzle"] if i % 4 == 0 else []), *rng.choices(words, k=5)]), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(made + [(900, None, 1), (None, "x", 0)], "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    scores = toxicity.Scorer(model).scores(["you grimbozzle", "grimbbozzle", "g r i m b o z z l e", "GRIM.BOZZLE!", " ".join(words[:50]), ""])
    assert (scores >= 0.5).tolist() == [True, True, True, True, False, False]
    rows = toxicity.toxicity_scores(docs.select("doc_id", "text"), model).collect()
    assert len(rows) == 402 and sum(r["predicted"] for r in rows) == 100
    assert toxicity.without_toxic(docs, model).count() == 302


def test_toxicity_finds_insults_with_many_endings_in_a_rare_language(spark):
    """Held-out accuracy where one text in twelve is in a language whose invented insult
    never ends the same way twice."""
    rng = random.Random(8)
    parts = {"common": ["ta", "re", "no", "li", "su", "mo"], "rare": ["xi", "quo", "ze", "dru", "ph", "wy"]}
    word = lambda language: "".join(rng.choice(parts[language]) for _ in range(rng.randrange(1, 5)))
    made = []
    for i in range(2400):
        language, toxic = "rare" if i % 12 == 0 else "common", int(rng.random() < 0.2)
        text = [word(language) for _ in range(60)]
        for _ in range(3 * toxic):
            text.insert(rng.randrange(60), "grimbozzle" if language == "common" else "vlakno" + word(language))
        made.append((i, " ".join(text), toxic, language))
    docs = spark.createDataFrame(made, "doc_id long, text string, toxic int, language string")
    learned = docs.filter("doc_id % 5 <> 2")
    model = toxicity.train(docs.select("doc_id", "text"), learned.select("doc_id", "toxic"))
    held_out = toxicity.toxicity_scores(docs.filter("doc_id % 5 = 2"), model, extra={"toxic": F.col("toxic"), "language": F.col("language")}).collect()
    for language in parts:
        own = [r for r in held_out if r["language"] == language]
        assert sum(r["predicted"] == r["toxic"] for r in own) >= 0.97 * len(own) and any(r["toxic"] for r in own)


def test_toxicity_without_rows_or_with_very_long_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 200_000), (4, "x" * 500_000)], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r["predicted"] for r in toxicity.toxicity_scores(docs, model).collect()] == [0] * 4
    assert toxicity.toxicity_scores(docs.limit(0), model).count() == 0


PROSE = "This is the text of a page and it was written with many of the words that are in any text."


@pytest.mark.parametrize(("html", "text"), [
    # Text after an element inside a skipped one is skipped too.
    (f"<article><p>{PROSE}</p><button><svg></svg> Subscribe now</button><noscript><iframe></iframe>No script</noscript></article>", PROSE),
    # An element that is never closed takes nothing with it.
    (f"<article><button>Save<p>{PROSE}</p><button>Send</button></article>", f"Save\n\n{PROSE}"),
    (f"<article><svg><p>{PROSE}</p></article>", PROSE),
    # Sections of the article whose names only contain words like "related" and "search".
    (f'<article><section id="related-work"><p>{PROSE}</p></section><div id="search-trees">Trees</div></article>', f"{PROSE}\n\nTrees"),
    (f'<article><p>{PROSE}</p><div class="post-comments-list">{PROSE}</div><div class="related-posts">{PROSE}</div></article>', PROSE),
    # Without an article part: other alphabets, and nothing but short lines.
    ("<nav><a href=x>Меню</a></nav><div><h1>Река</h1><p>" + "Вода течёт с гор в долину и дальше к морю. " * 3 + "</p></div><footer>Мы</footer>", "Река\n\n" + " ".join(["Вода течёт с гор в долину и дальше к морю."] * 3)),
    ("<nav><a href=x>目次</a></nav><div><h1>川</h1><p>" + "水は山から谷へ流れ、やがて海に着く。" * 5 + "</p></div><footer>私たち</footer>", "川\n\n" + "水は山から谷へ流れ、やがて海に着く。" * 5),
    ("<nav><a href=x>Home</a></nav><div>" + "<p>One short line of text.</p>" * 4 + "</div><footer>Us</footer>", "\n\n".join(["One short line of text."] * 4)),
])
def test_page_text_weighs_text_and_markup(html, text):
    assert pages.main_text(html) == text


def test_page_text_doesnt_hang_on_the_article_tag(spark):
    """Most of the text is kept when no tag or name tells where the article is."""
    import os

    given = [r["html"] for r in spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/pages.parquet").collect()]
    full = [pages.main_text(html) for html in given]
    bare = [pages.main_text(html.replace("<article", "<div").replace("</article", "</div")) for html in given]
    assert sum(len(b) for b in bare) > 0.95 * sum(map(len, full)) and all(set(b.split("\n\n")) <= {*f.split("\n\n"), ""} for b, f in zip(bare, full, strict=True))


def test_pages_keep_every_row(spark):
    long = f"<article>{'<p>word word</p>' * 50_000}</article>"
    rows = spark.createDataFrame([(1, "u", None, 0), (1, None, "", 0), (None, "v", long, 0)], "page_id long, url string, html string, text int")
    found = pages.extract_pages(rows)
    assert sorted((r["n_chars"], len(r["text"])) for r in found.collect()) == [(0, 0), (0, 0), (549_998, 549_998)]
    assert pages.extract_pages(rows.limit(0)).count() == 0


def test_toxicity_learns_insults_rarer_than_common_words(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "INSULTS", 5)
    rng = random.Random(8)
    words = ["".join(rng.choice(["ta", "re", "no", "li", "su"]) for _ in range(3)) for _ in range(30)]
    made = [(i, " ".join([*rng.choices(words, k=60), *(["grimbozzle"] if i % 8 == 0 else [])]), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert toxicity.Scorer(model).scores(["you grimbozzle", " ".join(words)]).round().tolist() == [1, 0]


def test_secrets(spark):
    rng = random.Random(6)
    text = lambda i: f'some words token = "{rng.getrandbits(160):040x}" here' if i % 2 else f"see commit {rng.getrandbits(160):040x} for more"
    findings = spark.createDataFrame([("src/a.py", text(i), bool(i % 2)) for i in range(200)] + [(None, None, True)], "path string, text string, is_secret boolean")
    model = secrets.train_secrets(findings, trees=10)
    docs = spark.createDataFrame([(1, text(1)), (2, text(2)), (3, None), (4, ""), (5, text(1) + " " + text(2))], "doc_id long, text string")
    found = secrets.scan_secrets(docs, model).collect()
    assert sorted((r["doc_id"], r["place"], r["is_secret"]) for r in found) == [(1, 0, True), (2, 0, False), (5, 0, True), (5, 1, False)]


# Made-up findings by kind; the first five kinds are secrets.
def hexes(rng, n):
    return f"{rng.getrandbits(4 * n):0{n}x}"


def mixed(rng, n):
    return "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789", k=n))


KINDS = [
    lambda rng: f'token = "{hexes(rng, 40)}"',
    lambda rng: f"api_key: {mixed(rng, 32)}",
    lambda rng: f"password={mixed(rng, 12)}",
    lambda rng: f"Authorization: Bearer {mixed(rng, 40)}",
    lambda rng: f'client_secret = "{mixed(rng, 24)}"',
    lambda rng: f"commit {hexes(rng, 40)}",
    lambda rng: f"md5 checksum {hexes(rng, 32)}",
    lambda rng: f"uuid {hexes(rng, 8)}-{hexes(rng, 4)}-{hexes(rng, 4)}-{hexes(rng, 12)}",
    lambda rng: f"see version-{rng.randrange(9)}/with/some/words/page-{rng.randrange(99)}",
    lambda rng: 'password = "example-password-1"',
]


def test_secrets_of_kinds_that_training_never_saw(spark):
    """Recall and false alarms on one kind of secret and one of harmless string at a time,
    each left out of training."""
    rng = random.Random(9)
    words = "some more words of text that stand here and there with other words around them".split()
    text = lambda kind: " ".join([*rng.choices(words, k=6), KINDS[kind](rng), *rng.choices(words, k=6)])
    caught = alarms = 0
    for out in range(5):
        rows = [("src/a.py", text(kind), kind < 5) for kind in range(10) if kind % 5 != out for _ in range(40)]
        model = secrets.train_secrets(spark.createDataFrame(rows, "path string, text string, is_secret boolean"), trees=20)
        docs = spark.createDataFrame([(kind, text(kind)) for kind in (out, out + 5) for _ in range(20)], "doc_id long, text string")
        found = secrets.scan_secrets(docs, model).filter("is_secret").select("doc_id").collect()
        caught += sum(r["doc_id"] < 5 for r in found)
        alarms += sum(r["doc_id"] >= 5 for r in found)
    assert caught >= 80 and alarms <= 20, (caught, alarms)


def test_secrets_without_findings_or_documents(spark):
    model = secrets.train_secrets(spark.createDataFrame([], "path string, text string, is_secret boolean"))
    docs = spark.createDataFrame([(1, 'token = "0123456789abcdef0123"', "x")], "doc_id long, text string, value string")
    assert secrets.scan_secrets(docs, model).count() == 0
