"""Each operator against a plain computation, on small invented rows with odd ones among them."""

from __future__ import annotations

import base64
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from bidlens.llm import benchmark_leaks, byte_pairs, language, near_duplicates, page_text, perspectives, quality_rules, repeated_passages, similar_texts, token_files, url_lists
from bidlens.llm.queries import ENGLISH_TOKENIZER, MULTILINGUAL_RANKS, tokenizer_file
from bidlens.session import share_package

WORD = re.compile("[^\x20\x09-\x0d]+")


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=4)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: copies, edited copies, shared passages, and odd ones."""
    base, passage = prose(1, 300).split(), prose(2, 60)
    out = {1: " ".join(base), 2: " ".join(base), 3: " ".join(base).upper(), 4: None, 5: "", 6: " \n\t", 7: "one", 8: "One"}
    for k in range(10, 60):
        edited, pick = list(base), random.Random(k)
        for at in pick.sample(range(300), pick.choice([3, 10, 20, 40])):
            edited[at] = f"w{k}x{at}"
        out[k] = " ".join(edited)
    for k in range(60, 70):
        out[k] = f"{prose(k, 80)}\n{passage}\t{prose(k + 100, 50)}"
    out[70] = "la " * 400
    out[71] = "it's 12  spaces   \n é漢字!? <|endoftext|> " + "x" * 3000
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    share_package(spark)
    rows = [(k, text, 1, "clash") for k, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, n long, id string").repartition(3)


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for k, text in texts.items():
        words = WORD.findall((text or "").lower())
        sets[k] = {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set()
    group = {k: k for k in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if group[a] < group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[b], changed = group[a], True
    found = near_duplicates.near_duplicate_groups(docs, words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {k: (len(sets[k]), group[k], group[k] == k) for k in texts}


def test_large_groups_are_compared_across_blocks(docs, texts, monkeypatch):
    whole = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs, words=2).collect()}
    monkeypatch.setattr(similar_texts, "BLOCK", 8)
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs, words=2).collect()} == whole


def test_many_small_blocks_are_returned_together():
    texts = [None, "", "one", "One", *(f"{prose(k // 2, 60)}{' more' * (k % 2)}" for k in range(96))]
    n = len(texts)
    rows = pa.RecordBatch.from_arrays([pa.array(range(n)), pa.array(texts, pa.string()), pa.array(range(n))], ["id", "text", "doc"])
    sketches = pa.Table.from_batches(near_duplicates._sketch([rows], words=2))
    words = [WORD.findall((text or "").lower()) for text in texts]
    assert sketches["n"].to_pylist() == [len({*zip(w, w[1:])}) or len(w) for w in words]
    leaders = pa.array([k - k % 2 for k in range(n)])
    blocks = pa.table({"leader": leaders, "block": [0] * n, "blocks": [1] * n, "id": range(n), "sketch": sketches["sketch"]}).slice(2).to_batches()
    plausible = list(near_duplicates._plausible(blocks, percent=80))
    assert [b.column("id").to_pylist() for b in plausible] == [[*range(2, n - 2)], [n - 2, n - 1]]
    candidates = pa.table({"leader": leaders, "block": [0] * n, "id": range(n), "text": rows["text"]}).slice(2).to_batches()
    assert [b.to_pydict() for b in similar_texts._links(candidates, 2, 80)] == [{"a": [*range(2, n, 2)], "b": [*range(3, n, 2)]}]


def test_rarest_values_are_picked_without_gathering_them(docs, monkeypatch, capsys):
    plans, write = {}, near_duplicates.materialize

    def explained(df, name):
        capsys.readouterr()
        df.explain()
        plans[name] = capsys.readouterr().out
        return write(df, name)

    monkeypatch.setattr(near_duplicates, "materialize", explained)
    near_duplicates.near_duplicate_groups(docs, words=2)
    assert "collect_list" not in plans["lists"] and "candidates" in plans


def test_texts_with_a_shared_or_null_id_are_compared(spark):
    share_package(spark)
    one, two, three, alone = (prose(k, 200) for k in range(520, 524))
    rows = [(5, one), (5, two), (6, f"{one} more"), (7, f"{two} more"), (None, three), (8, f"{three} more"), (9, f"more {three}"), (None, alone)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(5, 5, True), (5, 5, True), (6, 5, False), (7, 5, False), (None, 8, False), (8, 8, True), (9, 8, False), (None, None, False)]
    assert Counter((r.doc_id, r.component_id, r.kept) for r in found) == Counter(expected)


def test_repeated_passages_match_a_count_of_all_windows(docs, texts):
    words = {k: WORD.findall(text or "") for k, text in texts.items()}
    seen = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    for row in repeated_passages.remove_repeated_passages(docs).collect():
        w, gone = words[row.doc_id], set()
        for i in range(len(w) - 34):
            if seen[tuple(w[i : i + 35])] > 1:
                gone.update(range(i, i + 35))
        assert (row.n_words, row.n_removed) == (len(w), len(gone))
        assert WORD.findall(row.text or "") == [x for i, x in enumerate(w) if i not in gone]
    cut = repeated_passages.cut_repeated_passages(docs)
    assert cut.columns == docs.columns and cut.count() == len(texts)


def test_quality_measures_and_policies(docs, texts):
    ledger = quality_rules.quality_ledger(docs)
    rows = {r.doc_id: r for r in ledger.collect()}
    for k, text in texts.items():
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        assert (rows[k].n_words, rows[k].word_chars, rows[k].n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    kept = {r.doc_id for r in quality_rules.apply_policy(ledger, "v1").where("kept").collect()}
    assert kept == {r.doc_id for r in quality_rules.passing_documents(docs, "v1").collect()}
    assert 1 in kept and not kept & {4, 5, 6, 7, 70}
    assert {r["rule"]: r.failed for r in quality_rules.rule_ablation(ledger, "v1").collect()}["few_words"] == sum(r.n_words < 50 for r in rows.values())


def test_byte_pairs_equal_tiktoken_and_decode(spark, docs, texts):
    path = tokenizer_file(MULTILINGUAL_RANKS)
    shared = byte_pairs.shared_ranks(spark, path)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    plain = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_pairs.decode_ids(byte_pairs.encode_texts(docs, shared), shared).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text


def test_edits_reuse_the_prefix():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)) as lines:
        encoder = byte_pairs.PrefixEncoder(byte_pairs.parse_ranks(lines))
    last = encoder.extend(b"internationalisation", [])
    assert encoder.edit(b"internationalisation", last, b"internationalizing") == encoder.extend(b"internationalizing", [])


def test_token_files_give_back_every_id(spark, docs, texts, scratch_dir):
    ids = np.random.default_rng(1).integers(0, 1 << 20, 5000)
    packed = token_files.PackedIds(token_files.pack(ids))
    assert [packed[i] for i in range(0, 5000, 7)] == ids[::7].tolist() and packed.slice(513, 4001).tolist() == ids[513:4001].tolist()
    token_files.write_token_files(docs, f"{scratch_dir}/tokens", tokenizer_file(ENGLISH_TOKENIZER))
    rows = sorted(token_files.read_token_files(spark, f"{scratch_dir}/tokens").collect(), key=lambda r: r.doc_id)
    tokenizer = token_files.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], ENGLISH_TOKENIZER))
    tokenizer.encode_special_tokens = True
    start = 0
    for row in rows:
        expected = [*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, expected)
        start += len(expected)
    assert len(rows) == len(texts)


def test_edited_benchmark_copies_are_found(spark, docs):
    item = prose(500, 25).split()
    edited = [*item[:6], "new", *item[7:15], "more", "words", *item[15:]]
    rows = [(1, f"{prose(501, 90)} {' '.join(item).upper()}. {prose(502, 40)}"), (2, f"{prose(503, 30)} {' '.join(edited)}"), (3, prose(504, 200)), (4, None), (5, "")]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "two words")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in benchmark_leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()}
    assert set(found) == {(1, 7), (2, 7)} and (found[1, 7].score, found[1, 7].start_word, found[1, 7].end_word) == (1.0, 90, 115)
    assert benchmark_leaks.find_leaks(docs, items.limit(0)).count() == 0


def test_every_copy_of_an_item_has_a_row(spark, monkeypatch):
    item = prose(510, 25)
    edited = " ".join([*item.split()[:12], "new", *item.split()[13:]])
    text = f"{item} {item} {prose(511, 10)} {edited} {prose(512, 400)} {item}"
    docs, items = spark.createDataFrame([(1, text)], "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string")
    spans = lambda: sorted((r.start_word, r.end_word, r.score) for r in benchmark_leaks.find_leaks(docs, items).collect())
    expected = [(0, 25, 1.0), (25, 50, 1.0), (60, 85, 0.94), (485, 510, 1.0)]
    assert spans() == expected
    monkeypatch.setattr(benchmark_leaks, "FILTERED_GRAMS", 0)
    assert spans() == expected


def test_languages_are_told_apart(spark):
    share_package(spark)
    words = {"aa": "the of and house water", "bb": "der und haus wasser nicht"}
    rows = [(f"{' '.join(random.Random(k).choices(w.split(), k=30))}", lang) for lang, w in words.items() for k in range(20)]
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    asked = spark.createDataFrame([(1, "the waters"), (2, "und häuser"), (3, None), (4, "12 !"), (5, "")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.predict_languages(asked, model).collect()} == {1: "aa", 2: "bb", 3: "und", 4: "und", 5: "und"}


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    share_package(spark)
    page = (
        '<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=x>Menu</a></nav><div class="cookie-notice">Accept</div>'
        "<div class='post-12'><h1>Big &amp; new</h1><p>First  <b>bold</b>\n text<p>Second &eacute;<br>line</div>"
        '<section id="comments"><p>Reader says a lot of things here</p></section><footer>&copy; us</footer></body></html>'
    )
    rows = [(1, "https://a.example/1", page), (2, "https://a.example/2", None), (3, None, ""), (4, "https://b.example/", "<p>plain")]
    found = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "Big & new First bold text Second é line", 2: "", 3: "", 4: "plain"}


def test_only_whole_names_make_an_aside():
    text = lambda page: page_text.main_text(page, None)
    assert text('<div class="site-content has-sidebar"><article><p>All of it</article></div>') == "All of it"
    assert text('<div class="sidebar"><article><p>All of it</article></div><div class="site-footer">Made by us</div>') == "All of it"
    assert text('<form class="search"><div><p>Text without an article element</div></form><div class="ad">Buy</div>') == "Text without an article element"
    assert text('<article><h2 id="related-work">Related work</h2><p class="share-price">It rose</p><p class="notice">Note</p></article>') == "Related work It rose Note"
    assert text('<article><p>Short</article><div class="cookie-notice">A notice that is longer than the article</div>') == "Short"


def test_main_text_has_all_parts_of_the_article(spark):
    share_package(spark)
    body, more = prose(700, 100), prose(701, 40)
    tags = "".join(f"<li><a href=/{k}>topic {k}</a>" for k in range(30))
    inner = f'<body><article><h1><a href="/1">Title</a></h1><p>Lead</p><div class="entry"><p>{body}</div><ul>{tags}</ul></article><div class="links"><a href=/>Other pages</a></div>'
    split = f'<body><section class="first w-1/2"><p>{body}</section><section class="second"><p>{more}</section>'
    rows = [(1, "https://a.example/1", inner), (2, "https://b.example/1", split)]
    found = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: f"Title Lead {body}", 2: f"{body} {more}"}


def test_the_pages_of_a_host_decide_what_belongs_to_the_article(spark):
    """Made-up pages of two templates; the same boxes are part of the article on one host only."""
    share_package(spark)
    rows, expected = [], {}
    for k in range(6):
        body, more, weather = prose(720 + k, 120), prose(740 + k, 60), f"{k} degrees"
        boxes = f'<div class="legal">All rights reserved by the owners of this site</div><div class="weather">{weather}</div>'
        rows.append((k, "https://a.example/1", f'<body><div class="post"><h1>Title {k}</h1><p>{body}</div><div class="more">{more}</div>{boxes}'))
        expected[k] = f"Title {k} {body} {more}"
        rows.append((10 + k, "https://b.example/1", f'<article><header><h1>Title {k}</h1></header><div class="post">{body}<div class="bio">By the staff</div></div><div class="weather">{weather}</div></article>'))
        expected[10 + k] = f"Title {k} {body} {weather}"
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in page_text.extract_main_text(table).collect()} == expected
    # without the votes of the other pages, the boxes stay
    assert page_text.main_text(rows[0][2], None).endswith("0 degrees")
    assert page_text.extract_main_text(table.limit(0)).collect() == []
    empty = table.withColumn("html", F.lit(None).cast("string"))
    assert {r.text for r in page_text.extract_main_text(empty).collect()} == {""}


def test_every_participant_is_the_assistant_once(spark):
    # made-up turns
    rows = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi"), (1, 2, "bob", None), (1, 3, None, "?"), (None, 0, "ann", "alone")]
    views = perspectives.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert Counter((r.conv_id, r.view) for r in views) == {(1, "ann"): 4, (1, "bob"): 4, (1, "unknown"): 4, (None, "ann"): 1}
    assert all(r.learned == (r.role == "assistant") for r in views)
    assert {r.rendered for r in views if r.view == "bob" and r.turn == 1} == {"<|user|>ann: hi<|end|>\n"}


def test_captures_meet_the_entries_of_their_day(spark):
    log = [("bad.example", "add", 10), ("bad.example", "remove", 20), ("ok.example/x", "add", 5), ("bad.example", "add", 30), (None, "add", 1)]
    captures = [(1, "http://www.bad.example/a", 9), (2, "http://www.bad.example/a", 10), (3, "http://bad.example", 20), (4, "http://bad.example", 31), (5, "https://ok.example/x/y", 7), (6, "https://ok.example/z", 7), (7, None, 7), (8, "http://bad.example", None)]
    intervals = url_lists.validity_intervals(spark.createDataFrame(log, "entry string, action string, listed_at int"))
    judged = url_lists.judge_captures(spark.createDataFrame(captures, "page_id int, url string, fetched_at int"), intervals)
    assert {r.page_id for r in judged.collect() if r.blocked} == {2, 4, 5} and judged.count() == len(captures)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert quality_rules.quality_ledger(none).count() == 0
