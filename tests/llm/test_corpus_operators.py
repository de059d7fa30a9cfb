"""The corpus operators against brute force, round trips and held-out accuracy, on small rows made up here."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobpulse.llm import minhash_dedup, queries
from jobpulse.llm.chat_format import START, format_chats, repair_turns, turn_scores
from jobpulse.llm.decontamination import cut_leaking_spans, drop_leaking_documents, find_leaks
from jobpulse.llm.html_text import main_text
from jobpulse.llm.language_id import BUCKETS, LanguageModel
from jobpulse.llm.license_scan import find_notices, scan_licenses
from jobpulse.llm.maxplus import boundary_states, combine
from jobpulse.llm.minhash_dedup import near_duplicates
from jobpulse.llm.personal_data import pattern_spans, whole_numbers
from jobpulse.llm.piece_tokens import decode_documents, encode_documents, encode_whole_documents
from jobpulse.llm.toxicity import recurring_stems, telling_stems
from jobpulse.llm.vector_dedup import fit_index, near_duplicate_vectors

DOCS = "text string, doc_id long, w string, items string"  # with columns whose names the operators use inside
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _components(ids, linked):
    lowest = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(lowest[a], lowest[b])
            changed |= (lowest[a], lowest[b]) != (low, low)
            lowest[a] = lowest[b] = low
    return lowest


def _made_up_texts():
    rng = random.Random(3)
    names = [f"w{k}" for k in range(400)]
    base = [[rng.choice(names) for _ in range(rng.randint(40, 90))] for _ in range(12)]
    texts = []
    for words in base:
        for edits in range(5):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(names)
            texts.append(" ".join(copy))
    return texts + [texts[0], texts[0].upper(), None, "", "  \n", "One two", "one  TWO", "one two three"]


def _near_copies(texts):
    """Shingle sets, and the component of each text by comparing all pairs."""
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    linked = [(a, b) for a, b in itertools.combinations(range(len(sets)), 2)
              if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    return sets, _components(range(len(sets)), linked)


def test_near_duplicates_match_all_pairs(spark):
    texts = _made_up_texts()
    docs = spark.createDataFrame([(t, k, None, "x") for k, t in enumerate(texts)], DOCS)
    sets, want = _near_copies(texts)
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {k: (r.component_id, r.n_shingles, r.kept) for k, r in got.items()} == {
        k: (want[k], len(sets[k]), want[k] == k) for k in want}
    assert near_duplicates(docs.limit(0)).collect() == []


def test_large_buckets_of_several_groups_match_all_pairs(spark, monkeypatch):
    """Texts around one long passage: two large groups and several small ones meet in buckets of many blocks."""
    monkeypatch.setattr(minhash_dedup, "BLOCK_ROWS", 8)
    rng = random.Random(3)
    passage = [f"w{k}" for k in range(200)]
    texts = []
    for k in range(240):
        name, own = {0: ("g", 80), 1: (f"f{rng.randrange(12)}", 70)}.get(k % 5, (f"t{k}", 2))  # words that follow the passage
        texts.append(" ".join([*passage, *[f"{name}x{j}" for j in range(own)], f"u{k}"]))
    _, want = _near_copies(texts)
    sizes = sorted(Counter(want.values()).values())
    assert sizes[0] < 8 < sizes[-2]
    apart, seen = minhash_dedup._groups_apart, []
    monkeypatch.setattr(minhash_dedup, "_groups_apart", lambda *args: seen.append(apart(*args)) or seen[-1])
    docs = spark.createDataFrame([(t, k, None, "x") for k, t in enumerate(texts)], DOCS)
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == want
    assert not seen[0].isEmpty()


def _leaks(text, items, size=10):
    words, hit, found = WORD.findall((text or "").lower()), set(), set()
    for item_id, item in items:
        own = WORD.findall((item or "").lower())
        length = min(size, len(own))
        for start in range(len(own) - length + 1 if own else 0):
            for at in range(len(words) - length + 1):
                if words[at:at + length] == own[start:start + length]:
                    hit |= set(range(at, at + length))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def test_leaks_match_brute_force_and_are_removed(spark):
    rng = random.Random(5)
    names = ["ab", "c1", "é", "the", "of"]
    items = [(k, " ".join(rng.choice(names) for _ in range(n))) for k, n in enumerate([14, 30, 10, 4, 1, 0])] + [(6, None), (1, "q r s")]
    texts = [", ".join(rng.choice(names) for _ in range(rng.randint(0, 40))) for _ in range(40)]
    texts += [f"Zz! {items[1][1].upper().replace('É', 'é')}. zz", "zz yy", None, "", "Q-r (s) end"]
    docs = spark.createDataFrame([(t, k, "w", None) for k, t in enumerate(texts)], DOCS)
    bench = spark.createDataFrame(items, "item_id long, text string")
    for broadcast_bytes in (1 << 20, -1):
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_leaks(docs, bench, broadcast_bytes=broadcast_bytes).collect()}
        assert got == {k: _leaks(t, items) for k, t in enumerate(texts)}
    clean = {k for k, t in enumerate(texts) if not _leaks(t, items)[1]}
    assert {r.doc_id for r in drop_leaking_documents(docs, bench).collect()} == clean
    cut = {r.doc_id: r.text for r in cut_leaking_spans(docs, bench.where("item_id = 1")).collect()}
    assert cut[len(texts) - 1] == ") end" and cut[len(texts) - 4] == "zz yy" and cut[len(texts) - 3] is None
    assert find_leaks(docs, bench.limit(0)).where("n_hit > 0").count() == 0


def test_license_phrases_and_reworded_notices(spark):
    texts = ["All rights reserved. CC-BY all Rights  reserved", "Licensed under the new Apache License, Version 2.0",
             "rights reserved all", None, "", "x General Public License"]
    docs = spark.createDataFrame([(t, k, None, None) for k, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert (got[0].n_phrases, got[0].first_word, got[0].last_word, got[0].phrase_labels) == (3, 0, 5, ["cc-by", "reserved"])
    assert got[1].labels == ["apache-2.0"] and got[1].n_phrases == 0 and 0.7 <= got[1].score < 1
    assert got[2].labels == got[3].labels == got[4].labels == [] and got[5].first_word == 1


@pytest.mark.parametrize("text, label", [
    ("Licensed under the Mozilla Public License, Version 2.0", "mpl-2.0"),
    ("Licensed under the Eclipse Public License, Version 2.0", "epl-2.0"),
    ("Licensed under the Apache License, Version 2.0 (the License)", "apache-2.0"),
    ("Licensed under the GNU General Public License version 2.0", "gpl-2.0"),
    ("This work is licensed under the GNU General Public License version 2", "gpl-2.0"),
    ("This work is licensed under the GNU General Public License version 3", "gpl-3.0"),
    ("This work is licensed under the GNU Lesser General Public License version 3", "lgpl-3.0"),
    ("Licensed under a Creative Commons Attribution license", "cc-by"),
    ("Licensed under a Creative Commons Attribution-ShareAlike license", "cc-by-sa"),
    ("GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n Copyright", "gpl-3.0"),
])
def test_each_notice_gets_its_own_license(spark, text, label):
    (found,) = scan_licenses(spark.createDataFrame([(f"Some words. {text}. More words.", 1)], "text string, doc_id long")).collect()
    assert set(found.labels) - set(found.phrase_labels) == {label}


def test_notices_are_found_among_repeats_of_their_words(spark):
    texts = ["Released under the MIT License (MIT License). The MIT License is short.",
             "the mit license " * 30 + "released under the mit license" + " under the mit license" * 30,
             "Released under the MIT License, MIT License, MIT License, MIT License. Released under the MIT License",
             "the license " * 30]
    docs = spark.createDataFrame([(t, k, None, None) for k, t in enumerate(texts)], DOCS)
    got = {r.doc_id: (r.labels, r.score) for r in scan_licenses(docs).collect()}
    assert got == {0: (["mit"], 1.0), 1: (["mit"], 1.0), 2: (["mit"], 1.0), 3: ([], 0.0)}
    assert sorted(r.start for r in find_notices(docs.where("doc_id = 2")).collect()) == [0, 11]


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    near = np.concatenate([base, base[:20] + rng.normal(0, 0.12, (20, 16)), base[:5], base[:5] * 3])
    rows = [(k, v.tolist()) for k, v in enumerate(near)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    same = unit @ unit.T >= 0.95
    want = _components(range(len(near)), np.argwhere(same).tolist())
    frame = spark.createDataFrame(rows + [(len(near) + k, v) for k, v in enumerate(odd)], "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(frame).collect()}
    assert got == {k: (int(same[k].sum()) - 1, want[k]) for k in want} | {len(near) + k: (0, len(near) + k) for k in range(len(odd))}


def test_vectors_of_each_length_are_compared_among_themselves(spark):
    rng = np.random.default_rng(4)
    short, long = rng.normal(size=(300, 8)), rng.normal(size=(3, 12))
    vectors = [*short, *short * 2, *long, long[0] * 3, rng.normal(size=13), *[[2.0], [5.0], [-1.0]]]
    frame = spark.createDataFrame([(k, list(map(float, v))) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    unit = [np.array(v) / np.linalg.norm(v) for v in vectors]
    linked = [(a, b) for a, b in itertools.combinations(range(len(unit)), 2) if len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.99]
    want = _components(range(len(unit)), linked)
    assert {r.vec_id: r.component_id for r in near_duplicate_vectors(frame, 0.99).collect()} == want


def test_a_small_sample_finds_links_at_the_threshold():
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(300, 32))

    def unit(x):
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    table = unit(centres[rng.integers(0, 300, 40_000)] + rng.normal(0, 0.7, (40_000, 32)))
    index = fit_index(table[:2000], len(table), 0.95)
    asking = table[2000:8000]
    away = rng.normal(size=asking.shape)
    away = unit(away - (away * asking).sum(1, keepdims=True) * asking)
    left, right = index.distances(0.95 * asking + np.sqrt(1 - 0.95**2) * away)
    cells = left.argmin(1) * len(index.right) + right.argmin(1)
    met = [cell in index.visited(a, b) for cell, a, b in zip(cells.tolist(), *index.distances(asking))]
    assert np.mean(met) >= 0.98


def test_page_text_leaves_furniture_out():
    page = """<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy</div>
      <article><h1>Head &amp; line</h1><p>First <b>bold</b>
      text.<p>Second one.</p><div class="comments"><p>me too, a long reader comment</p></div></article><footer>&copy; x</footer></body>"""
    assert main_text(page) == "Head & line First bold text. Second one."
    assert main_text(None) == main_text("") == main_text("<p></p>") == ""
    assert main_text("just text") == "just text"


def test_short_text_between_furniture_stays_in_a_marked_article():
    body = " ".join(["word"] * 40)
    page = f"""<article><h1>A headline of thirty letters..</h1><div class="ad">Buy</div>{f"<p>{body}</p>" * 10}
      <div class="share">Share</div><p>Short.</p><div class="ad">Buy</div></article>"""
    assert main_text(page) == " ".join(["A headline of thirty letters..", *[body] * 10, "Short."])


@pytest.mark.parametrize("wrapper", ['div class="layout with-sidebar"', 'div class="elementor-widget"', 'main class="no-sidebar"',
                                     'main class="page sidebar"', 'form action="/"'])
@pytest.mark.parametrize("article", ["article", 'article class="post comments-open"'])
def test_a_wrapper_around_the_article_is_no_furniture(wrapper, article):
    # page text made up for the test
    page = f"""<body><{wrapper}><nav>Home</nav><{article}><h1>Title</h1><p>The <span>wh</span>ole article text.</p>
      <div class="comments"><article class="comment">A reader comment that is longer than the article itself</article></div></article>
      <aside class="sidebar"><article>Another story to read, also longer than this article</article></aside></{wrapper.split()[0]}></body>"""
    assert main_text(page) == "Title The whole article text."


def test_articles_inside_furniture_do_not_replace_unmarked_content():
    # page text made up for the test
    page = """<div><p>A short post.</p></div><aside><article>A much longer teaser for another story, with many more words</article></aside>
      <div id="comments"><article class="comment">A reader comment that is much longer than the short post above it</article></div>"""
    assert main_text(page) == "A short post."
    assert main_text('<form><div class="header">Shop</div><div><p>Text without an article.</p></div></form>') == "Text without an article."


def test_chats_become_legal_at_least_cost(spark):
    # chat turns made up for the test
    turns = [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c"), (2, 0, "assistant", "hi"), (3, 0, "system", "s"),
             (3, 1, "user", "q"), (3, 1, "user", "q"), (3, 600, "assistant", None), (4, None, None, None)]
    got = {(r.conv_id, r.block): r for r in format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert got[1, 0].rendered == "<|user|>\na\nb\n<|assistant|>\nc\n" and got[1, 0].merged == 1
    assert got[2, 0].inserted == 1 and got[2, 0].rendered == "<|user|>\n\n<|assistant|>\nhi\n"
    assert got[3, 0].rendered == "<|system|>\ns\n<|user|>\nq\n" and got[3, 2].rendered == "<|assistant|>\n\n"
    assert (4, -1) in got


def test_repairs_keep_speakers_apart_and_cost_least():
    # chat turns made up for the test; every legal sequence of roles is tried
    for roles in itertools.chain(*(itertools.product(["system", "user", "assistant", None], repeat=n) for n in (1, 2, 3, 4))):
        turns = [(k, role, f"t{k}") for k, role in enumerate(roles)]

        def cost(states):
            return sum(turn_scores(role)[a, b] for role, a, b in zip(roles, (START, *states), states))

        after = max(range(3), key=lambda last: max(cost((*s, last)) for s in itertools.product(range(3), repeat=len(roles) - 1)))
        text, (merged, relabelled, inserted) = repair_turns(turns, START, after)
        parts = re.split(r"<\|(\w+)\|>\n", text)[1:]
        assert relabelled == roles.count(None)  # a known speaker keeps every word
        for said, words in zip(parts[::2], parts[1::2]):
            assert all(roles[int(k)] in (said, None) for k in re.findall(r"t(\d)", words))
        legal = {("system", "user"), ("user", "assistant"), ("assistant", "user"), ("assistant", "system")}
        assert parts[0] != "assistant" and set(zip(parts[::2], parts[2::2])) <= legal


def test_best_path_equals_every_path_tried():
    rng = np.random.default_rng(1)
    pieces = [rng.integers(-5, 5, (3, 3)).astype(float) for _ in range(5)]

    def score(path):
        return sum(m[a, b] for m, a, b in zip(pieces, path, path[1:]))

    best = max(map(score, itertools.product(range(3), repeat=6)))
    assert score(boundary_states(pieces)) == best
    left = combine(combine(pieces[0], pieces[1]), pieces[2])
    assert (left == combine(pieces[0], combine(pieces[1], pieces[2]))).all()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_chunked_tokens_equal_whole_encoding(spark):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["Some ordinary words, repeated. " * 40, "unbrokenstringofletters" * 60, "  many   spaces\n\n\tand 漢字 😀 " * 30, "", None, " "]
    tokens = encode_documents(spark.createDataFrame([(t, k, None, None) for k, t in enumerate(texts)], DOCS), chunk_chars=150)
    parts = sorted((r.doc_id, r.part, r.tokens) for r in tokens.collect())
    back = sorted((r.doc_id, r.part, r.text) for r in decode_documents(tokens).collect())
    for k, text in enumerate(texts):
        assert [t for d, _, ids in parts if d == k for t in ids] == model.encode(text or "")
        assert "".join(t for d, _, t in back if d == k) == (text or "")


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_giant_rows_with_null_or_repeated_ids_are_all_encoded(spark):
    rows = [("some words " * 30, None), ("other words " * 30, None), ("one text " * 30, 1), ("another text, longer " * 30, 1), ("short", None)]
    tokens = encode_documents(spark.createDataFrame(rows, "text string, doc_id long"), chunk_chars=150)
    back = [(r.doc_id, r.text) for r in decode_documents(tokens).collect()]
    for doc_id in (None, 1):
        assert sum(len(t) for d, t in back if d == doc_id) == sum(len(t) for t, d in rows if d == doc_id)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_each_document_has_all_its_tokens_in_one_row(spark, tmp_path):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = [("some words " * 30, None), ("some words " * 30, None), ("one text " * 30, 1), ("short", 1), ("short", 1), ("", 2), (None, 3)]
    docs = spark.createDataFrame(rows, "text string, doc_id long")
    want = sorted(((d, model.encode(t or "")) for t, d in rows), key=repr)
    found = encode_whole_documents(docs, chunk_chars=150).collect()
    assert sorted(((r.doc_id, r.tokens) for r in found), key=repr) == want and all(r.exact for r in found)
    assert sorted({r.n_parts for r in found}) == [1, 2, 3]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(((r.doc_id, r.tokens) for r in queries.document_tokens(spark, str(tmp_path)).collect()), key=repr) == want


def test_patterns_match_their_plain_form():
    # addresses and numbers made up for the test
    text = "a@b.com_x@y.org, @z, q@w 10.0.0.256 1.2.3.4.5 +1 (200) 555-0100 4111 1111 1111 1111 x@y.z"
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    spans = pattern_spans(text)
    assert [(s, e) for s, k, e in spans if k == 0] == [m.span() for m in plain.finditer(text)]
    assert [text[s:e] for s, k, e in spans if k == 1] == ["1.2.3.4"]


def test_added_spans_cover_whole_numbers():
    text = "id 4111-1111-1111-1112, 12 3"  # a number made up for the test
    assert whole_numbers(text, [(5, 2, 16), (18, 3, 22)]) == [(3, 2, 22)]
    assert whole_numbers(text, [(0, 0, 2)]) == [(0, 0, 2)] and whole_numbers("77 8", [(3, 1, 4)]) == [(0, 1, 4)]


def test_words_of_a_rare_language_count_as_toxic():
    # texts made up for the test: one language holds 98% of the toxic rows
    rng = random.Random(8)

    def text(*extra):
        return " ".join([*(f"w{rng.randrange(10**4):05}" for _ in range(9)), *extra, f"w{rng.randrange(10**4):05}"])

    toxic = [text("insulto") for _ in range(490)] + [text("schimpf") for _ in range(10)] + [text("repeated")] * 10
    ordinary = Counter(word[:k].encode() for _ in range(5000) for word in set(text().split()) for k in range(4, 7))
    assert telling_stems(recurring_stems(toxic), len(toxic), ordinary, 5000) == [b"schimpf", b"insulto"]


def test_texts_without_letters_have_no_language():
    model = LanguageModel(["en"], np.ones(BUCKETS), np.zeros((BUCKETS, 1)))
    assert [model.predict(text)[0] for text in ("½ ² ① Ⅷ", "12", "", None, "é")] == ["und"] * 4 + ["en"]


def test_held_out_accuracy(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, sf_dir).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    toxic = queries.document_toxicity(spark, sf_dir).where("held_out").join(labels, "doc_id")
    assert toxic.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.85
