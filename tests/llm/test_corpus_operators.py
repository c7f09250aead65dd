"""Corpus operators against plain statements of what they return, on small rows made up for the test."""

from __future__ import annotations

import os
import random
import re
import textwrap

import pytest
from pyspark.sql import functions as F

from haulstream.llm import fixity, fluency, licences, page_templates, phrase_index, piece_bpe, similar_sets
from haulstream.llm import term_match, token_lengths, toxic_spans

LOWER = {c: c + 32 for c in range(65, 91)}
# Null, empty, blank and odd texts, and a very long word.
ODD = [None, "", "  \n", "one two", "ONE two", "é ▁ \U0001F600\t日本語 x", "a" * 5000, "...", "x" + " " * 40 + "y"]


def words_of(draw: random.Random, n: int) -> list[str]:
    return ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Families of edited copies beside single texts, so that links run directly and by steps."""
    draw = random.Random(3)
    made = []
    for _ in range(12):
        words = words_of(draw, draw.randint(4, 120))
        for _ in range(draw.choice([1, 1, 6])):
            made.append(" ".join(words))
            words = list(words)
            words[draw.randrange(len(words))] = "edited"
    return made + made[:5] + ODD


def frame(spark, texts):
    # An unrelated column bears the name of a result.
    return spark.createDataFrame([(k, t, "kept") for k, t in enumerate(texts)], "doc_id long, text string, items string")


def test_near_duplicates_equal_all_pairs(spark, texts):
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    found = similar_sets.near_duplicate_classes(frame(spark, texts)).collect()
    assert sorted(map(tuple, found)) == [(k, len(s), root[k]) for k, s in enumerate(sets)]
    assert similar_sets.near_duplicate_classes(frame(spark, texts).limit(0)).count() == 0


def test_ids_equal_the_library_and_decode(spark, texts, model_file):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=model_file)
    coded = piece_bpe.decode(piece_bpe.encode(frame(spark, texts), model_file), model_file)
    for row in coded.collect():
        ids = library.encode(row["text"] or "", add_eos=True)
        assert (row["ids"], row["decoded"]) == (ids, library.decode(ids))
    lengths = token_lengths.token_lengths(frame(spark, texts), model_file, keep=[])
    sizes = sorted(r[0] for r in lengths.collect())
    for row in token_lengths.limit_table(lengths).collect():
        limit = row["context_limit"]
        assert row["kept_tokens"] == sum(min(n, limit) for n in sizes)
        assert row["longer"] == sum(n > limit for n in sizes)


def test_passages_equal_a_plain_search(spark, monkeypatch):
    draw = random.Random(4)
    items = [" ".join(words_of(draw, n)) for n in (30, 12, 10, 3)] + ["", None]
    texts = [*ODD, f"before {items[0]} after", items[1].upper() + ". tail", f"x {items[3]}", " ".join(items[0].split()[4:15]), "clean text"]
    table = spark.createDataFrame([(k, t) for k, t in enumerate(items)], "item_id long, text string")

    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))

    for chars in (32_000_000, 40):
        # The second time the items take several passes.
        monkeypatch.setattr(phrase_index, "PASS_CHARS", chars)
        found = phrase_index.find_passages(frame(spark, texts), table, keep=["doc_id", "n_words"][:1]).collect()
        for row in found:
            words = split(texts[row["doc_id"]])
            hit, names = set(), set()
            for k, item in enumerate(map(split, items)):
                size = min(10, len(item))
                for a in range(len(item) - size + 1 if size else 0):
                    for b in range(len(words) - size + 1):
                        if words[b : b + size] == item[a : a + size]:
                            hit |= set(range(b, b + size))
                            names.add(str(k))
            assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(names))
    clean = {r["doc_id"]: r["text"] for r in phrase_index.remove_passages(frame(spark, texts), table).collect()}
    assert clean[len(ODD)] == "before  after" and clean[len(ODD) + 4] == "clean text" and clean[0] is None


def test_toxic_words_are_found_in_held_out_texts(spark, monkeypatch):
    # Texts have more different words than a task remembers.
    monkeypatch.setattr(toxic_spans, "REMEMBERED_WORDS", 7)
    draw = random.Random(5)

    def text(toxic):
        words = words_of(draw, 40)
        for _ in range(3 * toxic):
            words[draw.randrange(40)] = "vile" + draw.choice(["st", "ness", "ly", ""])
        return " ".join(words)

    rows = [(text(k % 4 == 0), int(k % 4 == 0)) for k in range(400)]
    field = toxic_spans.train(spark.createDataFrame(rows[:300] + [(None, 1), ("", None)], "text string, toxic int"))
    held_out = [t for t, _ in rows[300:]] + ODD
    scored = {r["doc_id"]: r for r in toxic_spans.score(frame(spark, held_out), field).collect()}
    assert all((scored[k]["score"] >= 0.7) == (k < 100 and rows[300 + k][1] == 1) for k in scored)
    spans = scored[0]["toxic_spans"]
    assert spans and all(held_out[0][s["start"] : s["end"]].startswith("vile") for s in spans)


def test_every_toxic_word_is_learnt_however_many(spark):
    # Made-up words stand for the toxic ones.
    draw = random.Random(9)
    harmless = words_of(draw, 300)
    vile = sorted({"".join(draw.choices("klmnopqrstuvwxyz", k=8)) for _ in range(9000)})
    rows = [(" ".join(draw.choices(harmless, k=60)), 0) for _ in range(200)]
    for _ in range(6):
        draw.shuffle(vile)
        rows.append((" ".join(f"{draw.choice(harmless)} {word}" for word in vile), 1))
    field = toxic_spans.train(spark.createDataFrame(rows, "text string, toxic int"))
    weights = [field.emission(word) for word in vile]
    assert min(weights) > max(map(field.emission, harmless))


def test_fingerprints_tell_edits_from_other_texts(spark):
    draw = random.Random(6)
    texts = [" ".join(words_of(draw, 150)) for _ in range(60)]
    docs = frame(spark, texts + texts[:3] + ODD)
    marks = [r["fingerprint"] for r in term_match.fingerprint(docs, term_match.lexicon(docs)).orderBy("doc_id").collect()]
    assert marks[:3] == marks[60:63] and len(set(marks[:60])) == 60
    edited = frame(spark, [t[:-100] + " quite other words" for t in texts])
    near = [r["fingerprint"] for r in term_match.fingerprint(edited, term_match.lexicon(docs)).orderBy("doc_id").collect()]
    assert min(map(term_match.likeness, marks, near)) > max(map(term_match.likeness, marks[:60], marks[1:60])) + 0.1


def test_fluent_texts_stay_and_noise_goes(spark):
    draw = random.Random(7)
    words = words_of(draw, 60)
    rows = [(k, " ".join(draw.choices(words, k=80)), "en", k % 2 == 0) for k in range(80)]
    rows += [(None, "".join(draw.choices("!#%&XYZ", k=300)), "en", None), (7, None, None, None), (7, "", "xx", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, trusted boolean")
    judged = fluency.classify(docs, "trusted").collect()
    assert [r["text"][:0] for r in judged if not r["good"]] == [""] and len(judged) == len(rows)
    assert all(r["good"] for r in fluency.classify(docs.withColumn("trusted", F.lit(False)), "trusted").collect())


def test_blocks_take_keys_of_any_kind(spark, monkeypatch):
    monkeypatch.setattr(fluency, "BLOCK_CHARS", 1000)
    draw = random.Random(6)
    words = words_of(draw, 60)
    rows = [(" ".join(draw.choices(words, k=60)), "en", True) for _ in range(40)]
    docs = spark.createDataFrame(rows, "text string, lang string, trusted boolean")
    found = []
    for key in ("null", "7", "concat('x', text)", "cast(length(text) as int)"):
        judged = fluency.classify(docs.selectExpr(f"{key} as doc_id", "*"), "trusted", keep=["text"]).collect()
        found.append(sorted((r["text"], round(r["perplexity"], 5)) for r in judged))
    assert found[0] == found[1] == found[2] == found[3] and len(found[0]) == 40


def test_repeated_rare_words_are_not_fluent(spark):
    draw = random.Random(8)
    words = words_of(draw, 60)
    shares = [1 / (k + 3) for k in range(60)]
    rows = [(k, " ".join(draw.choices(words, shares, k=300)), "en", k < 150) for k in range(200)]
    rows += [(1000 + k, " ".join([word] * 300), "en", None) for k, word in enumerate(words)]
    judged = fluency.classify(spark.createDataFrame(rows, "doc_id long, text string, lang string, trusted boolean"), "trusted")
    kept = [r["doc_id"] for r in judged.where("good").collect()]
    assert sum(150 <= k < 200 for k in kept) == 50 and sum(k >= 1000 for k in kept) < 30


def test_page_text_is_the_article(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><ul><li>Menu</ul></nav>"
        "<div class='cookie-notice'>Accept</div><article><h1>Title &amp; more</h1><p>First <b>bold</b>\n line<br>on<p>Second {}</p>"
        "<div class=\"comments\"><p>Reader</p></div></article><aside>Side</aside><footer>&copy;</footer>"
    )
    rows = [(k, f"http://h{k % 3}.example.org/{k}", page.format(k)) for k in range(7)]
    rows += [(8, None, None), (9, "no url", ""), (9, "http://h1.example.org", "<p>bare <!-- x --> text")]
    found = page_templates.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = [r["text"] for r in sorted(found, key=lambda r: (r["page_id"], r["html"] or ""))]
    assert texts == [f"Title & more\n\nFirst bold line on\n\nSecond {k}" for k in range(7)] + ["", "", "bare text"]


def test_names_on_wrappers_hide_no_page(spark):
    # Made-up pages whose wrappers bear words that otherwise name asides.
    inner = "<h1>Title {0}</h1><p>First text of page {0}</p><div class='related'>More</div><p>Last text</p>"
    thread = "<div id='comments'>" + "<p>A reader's long answer</p>" * 9 + "</div>"
    pages = [
        f"<body class='single right-sidebar'>{inner}</body>",
        f"<body><div id=page class='site header-fixed'><nav>Menu</nav>{inner}</div></body>",
        f"<body><main class='has-sidebar'><article class='post share'>{inner}</article></main></body>",
        f"<body><form id=search>{inner}</form></body>",
        f"<body><div class='content sidebar-left'>{inner}</div>{thread}</body>",
    ]
    rows = [(k, f"http://h{k // 3}.example.org/{k}", pages[k // 3].format(k)) for k in range(15)]
    found = page_templates.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    for row in found:
        k = row["page_id"]
        assert row["text"].startswith(f"Title {k}\n\nFirst text of page {k}\n\nLast text")
        assert k >= 12 or row["text"].endswith("Last text")


def test_articles_are_whole_around_their_largest_part(spark):
    # Made-up pages whose articles have text before and after their largest container.
    body = "<div class=entry-content><p>" + "Long text. " * 20 + "{0}</p></div>"
    pages = [
        f"<body><article><header class=entry-header><h1>Title {{0}}</h1></header><p>Lead</p>{body}<p>End</p></article><div>Imprint</div>",
        f"<body><div class=top>Site</div><div class=story><h1>Title {{0}}</h1><p>Lead</p>{body}<p>End</p></div><div>Imprint</div>",
        "<body><main><h1>Title {0}</h1><p>Lead</p><ul>" + "<li>Long text." * 20 + "<li>{0}</ul><p>End</p></main><div>Imprint</div>",
    ]
    rows = [(k, f"http://h{k // 3}.example.org/{k}", pages[k // 3].format(k)) for k in range(9)]
    found = page_templates.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    for row in found:
        parts = row["text"].split("\n\n")
        assert parts[:2] == [f"Title {row['page_id']}", "Lead"] and parts[-1] == "End" and "Long text." in parts[2]


def test_licence_sentences_in_order(spark):
    notice = "Some code.\nLicensed under the Apache License, Version 2.0.\nMore"
    mit = licences.SENTENCES["mit-grant"][0].replace(" without", "\nwithout") + "\n\n" + licences.SENTENCES["mit-condition"][0]
    bsd = "\n".join(licences.SENTENCES[k][0] for k in ("bsd-grant", "bsd-source", "bsd-endorse"))
    found = licences.scan_licences(frame(spark, [notice, mit, bsd, *ODD])).orderBy("doc_id").collect()
    assert [r["licences"] for r in found] == [["Apache-2.0"], ["MIT"], ["BSD-3-Clause"]] + [[]] * len(ODD)


def test_standard_notices_and_wrapped_comments(spark):
    gpl = (
        "This program is free software{} you can redistribute it and/or modify\nit under the terms of the GNU {}General Public License as published by\n"
        "the Free Software Foundation{} either version {} of the License, or\n(at your option) any later version.\n\nThis program is distributed"
    )
    mit = textwrap.wrap(licences.SENTENCES["mit-grant"][0], 60) + ["", *textwrap.wrap(licences.SENTENCES["mit-condition"][0], 60)]
    zlib = textwrap.fill(licences.SENTENCES["zlib-grant"][0], 70)
    epl = (
        "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\n"
        "which is available at https://www.eclipse.org/legal/epl-2.0/\n\nSPDX"
    )
    texts = {
        gpl.format(":", "", ",", 3): ["GPL-3.0"],
        "/*\n" + textwrap.indent(gpl.format(";", "", ";", 2), " * ", lambda _: True) + "\n */\nint x;": ["GPL-2.0"],
        gpl.format(";", "Lesser ", ";", "2.1"): ["LGPL-2.1"],
        textwrap.indent(gpl.format(":", "Affero ", ",", 3), "# ", lambda _: True): ["AGPL-3.0"],
        gpl.format(";", "", ";", 2) + "\n" + gpl.format(";", "Lesser ", ";", 3): ["GPL-2.0", "LGPL-3.0"],
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n": ["GPL-3.0"],
        epl: ["EPL-2.0"],
        "CC0 1.0 Universal\n": ["CC0-1.0"],
        "MIT License\n(c) Some One": ["MIT"],
        zlib: ["Zlib"],
    } | {"\n".join(f"{mark} {line}" for line in mit): ["MIT"] for mark in (" *", "#", "//")}
    found = licences.scan_licences(frame(spark, list(texts))).orderBy("doc_id").collect()
    assert [r["licences"] for r in found] == list(texts.values())


def test_audit_finds_each_damaged_record(spark):
    rows = [(a, k * 7000, f"record {a} {k}") for a in range(3) for k in range(200)]
    other = [r for r in rows if r != rows[5]] + [(9, 0, "new")]
    other[100] = (*other[100][:2], "damaged")
    tables = [spark.createDataFrame(x, "archive long, offset long, payload string") for x in (rows, other)]
    found = {tuple(r) for r in fixity.audit(*tables).collect()}
    assert found == {(*rows[5][:2], "missing"), (9, 0, "extra"), (*other[100][:2], "differs")}
    assert fixity.audit(tables[0], tables[0]).count() == 0
