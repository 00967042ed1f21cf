"""Near duplicates, repeated passages, leaks, tokens, languages, pages and vectors against plain versions."""

import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest

from slabstack.llm import benchmarks, bpe, html, language, substrings, vectors
from slabstack.llm.words import WordHashes

WORDS = [f"w{i}" for i in range(400)]


def _texts(seed):
    """Random texts with near copies, a shared passage, repeated words and odd rows."""
    rng = random.Random(seed)
    shared = rng.choices(WORDS, k=70)
    texts = []
    for _ in range(40):
        base = rng.choices(WORDS, k=rng.choice([3, 12, 60, 200]))
        texts.append(base)
        for _ in range(rng.randint(0, 4)):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(copy + (shared if rng.random() < 0.3 else []))
    texts += [["spam"] * 120, ["spam"] * 70, []]
    return [(i, " ".join(t)) for i, t in enumerate(texts)] + [(900, None), (3, " ".join(texts[3]))]


def test_a_frequent_word_gives_its_part_one_entry_a_batch():
    # made up: 500 texts that all use one word between words of their own
    texts = [" ".join(f"own{i}_{k} the" for k in range(40)) for i in range(500)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(500), pa.int64()), pa.array(texts)], ["node", "text"])
    rows = pa.Table.from_batches(substrings._name(8)([batch]))
    low = np.uint64(WordHashes().of([b"the"])[0]).astype("u4")
    sent = [b for part, b in zip(rows.column("part").to_pylist(), rows.column("low").to_pylist()) if part < 8]
    assert sum(int((np.frombuffer(b, "u4") == low).sum()) for b in sent) <= 1


def test_no_documents_have_no_repeats(spark):
    assert substrings.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("batch", ["10000", "7"])
def test_repeated_windows_match_a_plain_search(documents, spark, batch):
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    rows = _texts(2)
    first = {}
    for i, text in rows:
        words = (text or "").split()
        for k in range(len(words) - 49):
            window = tuple(words[k:k + 50])
            first[window] = min(i, first.get(window, i))
    want = []
    for i, text in rows:
        words = (text or "").split()
        gone = {k + j for k in range(len(words) - 49) if first[tuple(words[k:k + 50])] < i for j in range(50)}
        want.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    spark.conf.set(size, batch)
    try:
        got = substrings.remove_repeats(documents(*rows)).collect()
    finally:
        spark.conf.set(size, before)
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept) for r in got) == sorted(want)


def test_search_finds_every_item_above_the_threshold():
    rng = random.Random(3)
    items = [(i, " ".join(rng.choices(WORDS[:150], k=rng.randint(3, 30)))) for i in range(300)]
    index = benchmarks.Index(items)
    for _ in range(200):
        words = set(rng.choices(WORDS[:150], k=60)) | set(rng.choice(items)[1].split())
        scores = np.zeros(len(items))
        for word in words & index.postings.keys():
            for item, share in index.postings[word]:
                scores[item] += share
        assert sorted(i for i, _ in index.search(words)) == np.flatnonzero(scores >= benchmarks.THRESHOLD - 1e-9).tolist()


def test_leaks_are_found_whole_and_clean_texts_left_alone(spark, documents):
    item = "Which card of the old set sold best in May? The golden dragon."
    filler = " ".join(WORDS)
    docs = documents((1, f"{filler} {item.upper()} {filler}"), (2, filler), (3, None), (4, "Which card of the old set sold best in May?"))
    items = spark.createDataFrame([(5, item), (6, None), (7, "")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in benchmarks.find_leaks(docs, items).collect()] == [(1, 5)]
    assert benchmarks.find_leaks(docs, items.limit(0)).count() == 0


def test_scores_do_not_depend_on_the_number_of_indexes(spark, documents, monkeypatch):
    rng = random.Random(8)
    items = [(i, " ".join(rng.choices(WORDS[:60], k=rng.randint(8, 30)))) for i in range(50)]
    docs = documents(*((i, text.rsplit(" ", 2)[0]) for i, text in items))
    table = spark.createDataFrame(items, "item_id long, text string").coalesce(1)
    whole = {(r.doc_id, r.item_id): r.score for r in benchmarks.find_leaks(docs, table).collect()}
    monkeypatch.setattr(benchmarks, "INDEX_ITEMS", 20)
    parts = {(r.doc_id, r.item_id): r.score for r in benchmarks.find_leaks(docs, table).collect()}
    assert whole and parts == pytest.approx(whole)


def test_leaks_equal_a_plain_search_however_items_are_split(spark, documents, monkeypatch):
    rng = random.Random(9)
    items = [(i, " ".join(rng.choices(WORDS, k=rng.choice([4, 20, 60])))) for i in range(12)] + [(50, " ".join(rng.choices(WORDS, k=300)))]
    texts = [(i, " ".join(rng.choices(WORDS, k=90) + text.split()[:rng.randint(2, 300)] + rng.choices(WORDS, k=150) + text.split()[-9:]))
             for i, text in items for _ in range(2)] + [(99, items[3][1]), (99, items[3][1]), (100, "")]
    index = benchmarks.Index(items)
    want = set()
    for doc, text in texts:
        words = text.split()
        for number, (item, item_text) in enumerate(items):
            step = benchmarks.passage_step(len(item_text.split()))
            for at in range(0, len(words), step):
                passage = words[at:at + 2 * step]
                score = sum(share for word in set(passage) for n, share in index.postings.get(word, ()) if n == number)
                parts = benchmarks.question_and_answer(item_text)
                if score >= benchmarks.THRESHOLD - 1e-9 and min(benchmarks.overlap(p, passage) for p in parts) >= benchmarks.OVERLAP:
                    want.add((doc, item))
    table = spark.createDataFrame(items, "item_id long, text string").coalesce(1)
    for most in (100, 5):
        monkeypatch.setattr(benchmarks, "INDEX_ITEMS", most)
        got = [(r.doc_id, r.item_id) for r in benchmarks.find_leaks(documents(*texts), table).collect()]
        assert len(want) > 5 and set(got) == want and got.count((99, 3)) == 2
    assert benchmarks.find_leaks(documents((1, "")).limit(0), table).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_tokens_equal_the_library_and_decode_back(documents):
    from tokenizers import Tokenizer
    path = bpe.vocabulary_path()
    library, own = Tokenizer.from_file(path), bpe.codec(path)
    rng = random.Random(4)
    parts = ["a", " ", "  ", "\n", "\t", "\x1c", " ", "é", "\U0001f600", "don't", "12", "½", "<|endoftext|>", "the", "_", "\x00"]
    for _ in range(500):
        text = "".join(rng.choices(parts, k=rng.randint(0, 30)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert list(own.encode(text)) == ids
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)
    rows = documents((1, "The end.\n"), (2, None))
    back = bpe.decode_ids(bpe.encode_texts(rows, path).drop("text"), path)
    assert {r.doc_id: r.text for r in back.collect()} == {1: "The end.\n", 2: ""}


def test_language_of_held_out_texts(spark):
    rng = random.Random(5)
    sounds = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "er", "lich"], "cc": ["eau", "tion", "é", "oi"]}
    def text(lang):
        return " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(30))
    labelled = [(i, text(lang), lang) for i, lang in enumerate(list(sounds) * 40)] + [(998, None, "aa"), (999, "x", None)]
    model = language.train(spark.createDataFrame(labelled, "doc_id long, text string, lang string"))
    for lang in sounds:
        for _ in range(20):
            guess, score = model.predict(text(lang))
            assert guess == lang and 0.5 < score <= 1
    assert model.predict(None) == model.predict("12 !?") == ("und", 0.0)
    assert (model.weights == 0).any()


def test_main_text_leaves_everything_else_out(spark):
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href='/'>Home</a></nav>"
            "<div class='ad'>Buy many things here today for less money</div><article><h1>A &amp; B</h1><p>First <b>wo</b>rd\n here.<br>Yes."
            "<p>Second.</p><div class='comments'>Nice text</div></article><aside>More</aside><footer>&copy; us all</footer></body></html>")
    rows = [(i, f"u{i}", page) for i in range(20)] + [(90, "n", None), (91, "e", ""), (92, "b", "<p>Only <"), (93, "c", "<!-- open <p>x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html.extract_main_text(pages, html.learn_weights(pages)).collect()}
    assert got[0] == "A & B\nFirst word here. Yes.\nSecond."
    assert (got[90], got[91], got[92], got[93]) == ("", "", "Only <", "")


WEIGHTS = {"article": -6.0, "/article": -6.0, "aside!": -6.0, "/aside": -6.0, "#p": 2.0}


def test_end_tags_close_elements_at_any_depth():
    options = "".join(f"<option>Country {i}" for i in range(1000))
    page = html.Page(f"<form><select>{options}</select></form><article><p>The whole story.</p></article>")
    assert page.main_text(WEIGHTS) == "The whole story."


@pytest.mark.parametrize("wrapper", ["div class='layout has-sidebar'", "form id=page",
                                     "div class='elementor-widget elementor-widget-theme-post-content'"])
@pytest.mark.parametrize("name", ["article", "main"])
def test_wrappers_of_the_article_are_no_asides(wrapper, name):
    comment = "<div class=comments><article class=comment><p>" + "I disagree. " * 30 + "</p></article></div>"
    page = f"<{wrapper}><{name}><p>The whole story.</p></{name}><div class=sidebar><p>Read more</p></div>{comment}</{wrapper.split()[0]}>"
    assert html.Page(page).main_text(WEIGHTS) == "The whole story."


@pytest.mark.parametrize("name", ["article", "main"])
def test_asides_inside_the_article_do_not_split_it(name):
    asides = "<aside>" + "Subscribe now. " * 60 + "</aside><img class=ad><div class=newsletter><p>" + "Your address. " * 60 + "</p></div>"
    page = f"<{name}><h1>A story</h1><p>Short lead.</p>{asides}<p>{'Long text. ' * 20}</p>{asides}<p>The end.</p></{name}>{asides}<p>Imprint</p>"
    assert html.Page(page).main_text(WEIGHTS | {"img!": -6.0, "div!": -6.0}).split("\n") == [
        "A story", "Short lead.", ("Long text. " * 20).strip(), "The end."]


def test_nothing_after_the_article_counts():
    page = ("<main><article><p>The whole story.</p></article><p>Copyright by our company, all rights reserved everywhere.</p>"
            "<div><h2>More stories</h2><p>Another story that you may like to read.</p><article><p>A teaser.</p></article></div></main>")
    assert html.Page(page).main_text(WEIGHTS) == "The whole story."
    assert html.Page("<article></article><p>All of the text.</p>").main_text(WEIGHTS) == "All of the text."


@pytest.mark.parametrize("broken", ["<a ", "<a '>", "<a b=\"", "<", "<p", "<div>"])
def test_long_broken_pages_take_seconds(broken):
    start = time.process_time()
    html.Page(broken * (1_000_000 // len(broken))).main_text(WEIGHTS)
    assert time.process_time() - start < 30


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    rows = []
    for c in range(30):
        centre = rng.normal(size=16)
        for _ in range(rng.integers(1, 12)):
            rows.append((len(rows), int(c % 3), (centre + rng.normal(size=16) * rng.choice([0.02, 0.12, 0.3])).astype("f4").tolist()))
    rows += [(1000 + i, 1, rows[5][2]) for i in range(5)]
    rows += [(2000, None, rows[5][2]), (2001, 1, None), (2002, 1, [0.0] * 16), (2003, 1, [float("nan")] * 16), (2004, 1, []), (2005, 1, [1.0])]
    valid = {i: (label, np.array(v, float) / np.linalg.norm(v)) for i, label, v in rows if i < 2000}
    near = {i: {j for j, (m, w) in valid.items() if j != i and m == label and v @ w >= 0.98} for i, (label, v) in valid.items()}
    root = {i: i for i, *_ in rows}
    for _ in rows:
        for i, others in near.items():
            root[i] = min([root[i], *(root[j] for j in others)])
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_vectors(table).collect()}
    assert got == {i: (len(near.get(i, ())), root[i], root[i] == i) for i, *_ in rows}
    assert vectors.near_vectors(table.limit(0)).count() == 0
