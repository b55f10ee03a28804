"""Passages, quality, main text, pieces, benchmark overlap and the pipeline."""

import math
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from wareflow.llm import benchmark_overlap, main_text, piece_encoding, quality_rules, repeated_passages
from tests.llm.texts import ODD_TEXTS, odd_documents


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghinorstu") for _ in range(rng.randrange(2, 10))) for _ in range(n))


def test_repeated_passages_are_cut_and_the_rest_stays(spark):
    rng = random.Random(4)
    passages = [prose(rng, 60) for _ in range(4)]
    texts = {}
    for i in range(80):
        own = [prose(rng, 80), prose(rng, 80)]
        texts[i] = (own[0] + " é " + passages[i % 4] + " " + own[1], own, i % 2 == 0)
        if i % 2:
            texts[i] = (" ".join(own), own, False)
    df = spark.createDataFrame([(i, t[0]) for i, t in texts.items()], "doc_id long, text string")
    for r in repeated_passages.drop_repeated_passages(df).collect():
        text, own, shares = texts[r.doc_id]
        later = shares and r.doc_id >= 4
        assert own[0][:300] in r.text and own[1][-300:] in r.text
        assert (r.n_removed >= 150) == later and (r.n_shared > 0) == shares
        assert len(r.text) == len(text) - r.n_removed
        assert r.first_docs[:1] == ([r.doc_id % 4] if later else [])


def test_no_passage_of_51_words_is_missed(spark):
    rng = random.Random(51)
    passages = [prose(rng, 51) for _ in range(400)]
    own = [(prose(rng, 30), prose(rng, 30)) for _ in range(800)]
    rows = [(i, f"{a} {passages[i % 400]} {b}") for i, (a, b) in enumerate(own)]
    found = repeated_passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    for r in found.collect():
        a, b = own[r.doc_id]
        assert " ".join(r.text.split()) == (f"{a} {b}" if r.doc_id >= 400 else rows[r.doc_id][1])
        assert r.n_shared >= len(passages[r.doc_id % 400])
        assert r.first_docs == ([r.doc_id - 400] if r.doc_id >= 400 else [])


def test_a_text_that_repeats_itself_keeps_its_beginning(spark):
    rng = random.Random(6)
    once = prose(rng, 60) + "\n"
    rows = [(0, once * 5), (1, "漢字仮名交文" * 100), (2, "x" * 5000), (3, prose(rng, 20) + " " + "é漢🙂" * 60)]
    texts = {r.doc_id: r.text for r in repeated_passages.drop_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert texts[0] == once and all(texts[i] and rows[i][1].startswith(texts[i][:20]) for i in texts)


def test_passages_of_odd_rows(spark):
    rows = {r.doc_id: r.text for r in repeated_passages.drop_repeated_passages(odd_documents(spark)).collect()}
    assert len(rows) == len(ODD_TEXTS) and rows[0] is None and rows[3] == rows[4] == "one"
    assert repeated_passages.drop_repeated_passages(odd_documents(spark).limit(0)).count() == 0


def test_quality_of_held_out_documents(spark, sf001):
    scored = quality_rules.document_quality(spark, sf001).join(spark.read.parquet(os.path.join(sf001, "labels.parquet")), "doc_id")
    rows = scored.where("held_out").collect()
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.9
    assert quality_rules.document_quality(spark, sf001).where("score BETWEEN 0 AND 1").count() == 1000


def test_filter_on_quality_leaves_the_statistics_alone(spark):
    docs = odd_documents(spark)
    rules = [quality_rules.Rule((("words", True, k / 10), ("stops", False, 0.1)), 1.0) for k in range(20)]
    scored = quality_rules.with_score(docs, 0.0, rules)
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert plan(scored.where("score >= 0.3")).count("split(") == plan(scored).count("split(")


def test_quality_without_labels_and_of_odd_rows(spark):
    docs = odd_documents(spark)
    none = quality_rules.fit(docs.select("text", F.lit(1).alias("label")).limit(0))
    assert {r.score for r in quality_rules.with_score(docs, *none).collect()} == {0.5}
    rule = quality_rules.Rule((("words", True, 1.0), ("stops", False, 0.1)), 2.0)
    assert quality_rules.with_score(docs, 0.0, [rule]).where("score IS NULL").count() == 0


PAGE = """<!doctype html><html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head><body>
<nav><ul><li><a href=/x>Menu {0}</a></ul></nav><div class="ad big">Buy {0}</div><article><header>Top {0}</header>
<h1>Title&nbsp;{0} &amp; more</h1><p><b>First {0}.<br>Line<p>Second &#233; {0}</p><div class=note>Same on every page</div>
<form><input>Send</form><section id="comments"><p>I think {0}</p></section></article><footer>&copy; {0}</footer></body></html>"""


def test_main_text_drops_template_and_marked_branches(spark):
    rows = [(i, f"http://site.example/{i}", PAGE.format(f"w{i}")) for i in range(12)]
    rows += [(90, None, None), (91, "http://x.example/", ""), (92, "bad url", "plain  text\n<p>and <i>more</i>"), (93, "http://x.example/", "<" * 5000)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r.page_id: r.main_text for r in main_text.extract_main_text(df).collect()}
    assert texts[3] == "Title w3 & more\n\nFirst w3. Line\n\nSecond é w3"
    assert texts[90] == texts[91] == "" and texts[92] == "plain text\n\nand more" and len(texts) == 16
    assert main_text.extract_main_text(df.limit(0)).count() == 0


def test_a_menu_full_of_unclosed_tags_ends_at_its_end_tag(spark):
    html = "<body><nav>" + "<font><b>menu " * 3000 + "</nav><p>The article.</p></body>"
    df = spark.createDataFrame([("http://old.example/", html)], "url string, html string")
    assert main_text.extract_main_text(df).first().main_text == "The article."


def test_names_alone_do_not_decide_about_main_text(spark):
    prices = "<p>Intro.</p><div class='share-price-table'><p>Prices rose by a tenth.</p></div><div class='comment-list'>I agree</div>"
    teaser = "<article>Read more</article><div><p>The story itself, which is longer.</p></div>"
    df = spark.createDataFrame([("http://a.example/", prices), ("http://b.example/", teaser)], "url string, html string")
    texts = {r.url: r.main_text for r in main_text.extract_main_text(df).collect()}
    assert texts == {"http://a.example/": "Intro.\n\nPrices rose by a tenth.",
                     "http://b.example/": "Read more\n\nThe story itself, which is longer."}


def test_template_of_a_large_site_by_plain_entropy(spark, monkeypatch):
    # One host has most pages. The names of its boxes only tell which text varies how much.
    html = "<body><div class=same>Same</div><div class=few>Kind {}</div><div class=own>Story {}</div></body>"
    rows = [("http://big.example/", html.format(i % 2, i), i, "s") for i in range(64)] * 2
    rows += [(f"http://small{i}.example/", html.format(1, i), i, "s") for i in range(8)]
    df = spark.createDataFrame(rows, "url string, html string, nodes int, _site string")

    def entropy(values):
        shares = [values.count(v) / len(values) for v in set(values)]
        return -sum(p * math.log(p) for p in shares) / math.log(len(values))

    boxes = [["Same"] * 64, [f"Kind {i % 2}" for i in range(64)], [f"Story {i}" for i in range(64)]]
    kept = [b for b in boxes if (1 - main_text.LAYOUT_SHARE) * entropy(b) >= main_text.LOW]
    expected = sorted([("\n\n".join(b[i] for b in kept), i) for i in range(64)] * 2
                      + [(f"Same\n\nKind 1\n\nStory {i}", i) for i in range(8)])
    for sent in (main_text.SENT_NODES, -1):
        monkeypatch.setattr(main_text, "SENT_NODES", sent)
        found = main_text.extract_main_text(df)
        assert found.columns == [*df.columns, "main_text"]
        assert sorted((r.main_text, r.nodes) for r in found.collect()) == expected


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_dictionary_of_odd_words_that_forgets(model_file, monkeypatch):
    monkeypatch.setattr(piece_encoding, "KEPT_WORDS", 5)
    pieces = piece_encoding.Pieces.load(model_file)
    words = piece_encoding.Dictionary(pieces, {"▁the": pieces.segment("▁the")})
    for text in ["the theme of\n\n  the  the", "\U0001f600 x\U0001f600y " + "long" * 20, " ", "\n", "the a b c d e f g h"] * 2:
        found, bounds = piece_encoding.cut_words(pa.array([text, None, "", text]))
        ids, ends = words.encode(found.dictionary_encode())
        want = [pieces.segment(w.replace(" ", "▁")) for w in found.to_pylist()]
        assert "".join(found.to_pylist()) == f" {text} {text}"
        assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == want
        texts = piece_encoding.decoded(ids, ends[bounds], pieces.spellings())
        assert texts == [text, "", "", text]
        assert len(words.words) <= 5 + len(found)


def test_pieces_equal_those_of_the_model(spark, sf001, model_file, monkeypatch):
    monkeypatch.setattr(piece_encoding, "FREQUENT", 3000)
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text")
    docs = docs.unionByName(odd_documents(spark).select("doc_id", "text"))
    model = SentencePieceProcessor(model_file=model_file)
    for r in piece_encoding.encode(docs, model_file).collect():
        assert r.decoded == r.text
        assert r.pieces == (None if r.text is None else model.encode(r.text))


def test_folded_lattices_equal_single_words(spark, model_file):
    pieces = piece_encoding.Pieces.load(model_file)
    docs = spark.createDataFrame([("the international theories, aaaaaaa ▁ é漢🙂 mississippi  two",)], "text string")
    for word, ids in piece_encoding.frequent_words(docs, pieces).items():
        assert ids == pieces.segment(word) == pieces.segment_long(word)


def test_benchmark_passages_with_changed_words(spark):
    rng = random.Random(8)
    items = [(i, prose(rng, 40)) for i in range(10)] + [(90, None), (91, "two words")]
    docs = []
    for i in range(60):
        passage = items[i % 10][1].split()
        for _ in range(i // 20 * 3):
            passage[rng.randrange(40)] = "changed"
        docs.append((i, prose(rng, 100) + " " + " ".join(passage).upper() + " " + prose(rng, 50)))
    docs += [(100 + i, prose(rng, 200)) for i in range(30)] + [(200, None), (201, "two words"), (202, "")]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_overlap.overlaps(docs, items).collect()}
    assert found == {(i, i % 10) for i in range(60)}
    assert benchmark_overlap.without_benchmark(docs.limit(0), items).count() == 0
    assert benchmark_overlap.overlaps(docs, items.limit(0)).count() == 0


def test_only_agreement_around_a_hit_counts(spark):
    rng = random.Random(10)
    long_item = prose(rng, 700) + " " + "one common phrase that many other texts hold" + " " + prose(rng, 700)
    # Every third word is the same everywhere, as articles and prepositions are.
    often = lambda text: " ".join("the" if k % 3 == 0 else w for k, w in enumerate(text.split()))
    items = [(0, long_item), (1, "which river flows through seven countries"), (2, often(prose(rng, 300)))]
    docs = [(i, prose(rng, 90) + " one common phrase that many other texts hold " + prose(rng, 900)) for i in range(20)]
    docs += [(30, prose(rng, 9) + " Which river flows\nthrough seven countries " + prose(rng, 9)), (31, "which river flows through seven countries"),
             (32, "which river flows through six countries"), (33, items[2][1][600:900]), (34, often(prose(rng, 300)))]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_overlap.overlaps(docs, items).collect()} == {(30, 1), (31, 1), (33, 2)}


def test_overlaps_equal_a_plain_comparison(spark, monkeypatch):
    rng = random.Random(11)
    words = "a b c d e f g h i j k l".split()
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(i, text(rng.choice([3, 5, 7, 8, 20, 40]))) for i in range(12)]
    docs = [(i, text(rng.randrange(60)) + " " + " ".join(rng.choice(items)[1].split()[:rng.randrange(5, 40)])) for i in range(60)]

    def best(doc, item):
        """The best stretch at each distance at which a seed or the whole item agrees."""
        most = 0
        for shift in range(-len(item), len(doc)):
            pairs = [(doc[k + shift], item[k]) for k in range(len(item)) if 0 <= k + shift < len(doc)]
            same = [x == y for x, y in pairs]
            if len(item) < 8:
                hit = len(item) >= 4 and len(same) == len(item) and all(same)
            else:
                hit = any(all(same[k + m] for m in mask) for k in range(len(same) - 7) for mask in benchmark_overlap.MASKS)
            score = agree = 0
            for x in same if hit else ():
                score = max(0, score + (1 if x else -1))
                agree = agree + x if score else 0
                most = max(most, agree)
        return most

    found = {(d, i): best(t.split(), x.split()) for d, t in docs for i, x in items}
    size = {i: len(x.split()) for i, x in items}
    expected = {k: n for k, n in found.items() if n and (n >= 13 or n >= 0.6 * size[k[1]])}
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for sent in (benchmark_overlap.SENT_SEEDS, -1):
        monkeypatch.setattr(benchmark_overlap, "SENT_SEEDS", sent)
        assert {(r.doc_id, r.item_id): r.matches for r in benchmark_overlap.overlaps(docs, items).collect()} == expected


def test_pipeline_keeps_distinct_good_documents(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    out = corpus_pipeline.run(spark, sf0001)
    assert 0 < out.count() < docs.count()
    assert out.where("decoded <> text").count() == 0
    assert out.columns == [*docs.columns, "pieces", "decoded"]
