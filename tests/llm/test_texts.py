"""Classifiers, page text, contamination, licences and pseudonyms on small made-up texts."""

from __future__ import annotations

import hashlib
import re
import time

import numpy as np

from lodestone.llm.decontaminate import drop_contaminated, find_contamination
from lodestone.llm.language import identify_language
from lodestone.llm.licenses import NOTICES, find_licenses, notice_table
from lodestone.llm.page_text import DEFAULT_WEIGHTS, best_stretch, extract_page_text, main_text
from lodestone.llm.pseudonyms import pseudonymise
from lodestone.llm.quality import keep_good, score_quality
from lodestone.llm.subwords import train

# Made-up vocabularies that stand for languages.
WORDS = {"en": "the of and walking thing that house with".split(), "de": "der und nicht schön straße gehen ich".split()}


def texts(n: int, seed: int) -> list[tuple[int, str, str]]:
    random = np.random.default_rng(seed)
    return [(i, " ".join(random.choice(WORDS[lang], 30)), lang) for i, lang in enumerate(["en", "de"] * (n // 2))]


def test_model_scores_do_not_depend_on_neighbours_or_blocks(monkeypatch):
    rows = [(t.encode(), y) for _, t, y in texts(60, 1)]
    model = train([t for t, _ in rows], [y for _, y in rows])
    alone = np.concatenate([model.scores([t]) for t, _ in rows])
    assert np.allclose(model.scores([t for t, _ in rows]), alone)
    assert np.allclose(model.scores([b""]), model.bias)
    monkeypatch.setattr("lodestone.llm.subwords._BLOCK", 400)
    assert np.allclose(model.scores([t for t, _ in rows]), alone)
    assert model.probabilities([rows[0][0] * 20]).argmax() == model.classes.index(rows[0][1])


def test_language_of_held_out_texts_and_odd_rows(spark):
    rows = texts(300, 2) + [(1_000, None, "en"), (1_001, "12 -- 3", "en"), (1_002, "", None), (None, "the house", None)]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, lang string, score double")
    found = identify_language(docs).collect()
    assert len(found) == len(rows)
    truth = {i: lang for i, _, lang in rows[:300]}
    held = [r for r in found if r["held_out"] and r["doc_id"] in truth]
    assert len(held) > 40 and np.mean([truth[r["doc_id"]] == r["lang_pred"] for r in held]) > 0.98
    odd = {r["doc_id"]: r["lang_pred"] for r in found if r["doc_id"] is None or r["doc_id"] >= 1_000}
    assert odd == {1_000: "und", 1_001: "und", 1_002: "und", None: "en"}
    unlabelled = identify_language(docs.selectExpr("doc_id", "text", "cast(null as string) lang")).collect()
    assert {r["lang_pred"] for r in unlabelled} == {"und"}


def test_quality_of_held_out_texts_and_odd_rows(spark):
    rows = [(i, t if i % 3 else t.upper().replace(" ", "!! ")) for i, t, _ in texts(300, 3)] + [(1_000, None), (None, "")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (3, None), (3, 0)], "doc_id long, quality int")
    found = score_quality(docs, labels).collect()
    held = [r for r in found if r["held_out"] and r["doc_id"] < 300]
    assert len(found) == len(rows) and len(held) > 60
    assert np.mean([r["predicted"] == (r["doc_id"] % 3 > 0) for r in held]) > 0.98
    assert all(0 <= r["score"] <= 1 for r in found)
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns and 190 <= kept.count() <= 202
    assert {r["score"] for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}


PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header><h1>Site</h1></header>
<div class="cookie-notice">We use cookies, accept them all now</div><nav><ul><li><a href="/">Home</a></ul></nav>
<article><h1>A &amp; B</h1><p>First  words<br>and <b>mo</b>re.<p>Second.<div class="ad">Buy this</div><ul><li>one<li>two</ul></article>
<section id="comments"><p>A reader says a lot of things here, more than the article does</p></section>
<footer>&copy; 2020 all of us</footer></body>"""


def test_page_text(spark):
    want = "A & B\n\nFirst words and more.\n\nSecond.\n\none\n\ntwo"
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (3, "u", ""), (4, "u", PAGE.replace("article", "div"))]
    found = extract_page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r["text"] for r in found] == [want, "", "", "", want]
    assert [r["n_chars"] for r in found] == [len(want), 0, 0, 0, len(want)]
    assert main_text("plain < 5 words <b", DEFAULT_WEIGHTS) == "plain < 5 words"


STORY = "<h1>Of old towns</h1><p>The first words of the story.</p><p>And a few more of them.</p>"
TOLD = "Of old towns\n\nThe first words of the story.\n\nAnd a few more of them."


def test_wrappers_that_look_like_side_parts_keep_the_text():
    menu = "<nav><a href=/>Home</a> <a href=/b>Books</a></nav>"
    for page in [f"<div class='content has-sidebar'>{STORY}</div>", f"<div class='noSidebar'>{STORY}</div>",
                 f"<div class='sidebar-right'><article>{STORY}</article></div>", f"<div class='elementor-widget'>{STORY}</div>",
                 f"<form id=aspnetForm>{menu}<div>{STORY}</div></form>", f"<form>{menu}<main>{STORY}</main></form>",
                 f"<div class='share-page'><div itemprop=articleBody>{STORY}</div></div>",
                 f"<article>{STORY}</article><div id=comments><article class=comment><p>I like the towns</article></div>",
                 f"<div>{STORY}</div><aside><article><p>Another story of towns</p></article></aside>"]:
        assert main_text(f"<body>{menu}{page}<footer>All of us</footer></body>", DEFAULT_WEIGHTS) == TOLD, page


def test_side_parts_within_the_text_do_not_cut_it():
    links = "<ul class=related>" + "<li><a href=/x>Some other story</a></li>" * 10 + "</ul>"
    for tag in ("article", "div"):
        page = f"<body><nav>Home</nav><{tag}><h1>A title</h1>{links}{STORY}{links}<p>The last words.</p></{tag}></body>"
        assert main_text(page, DEFAULT_WEIGHTS) == f"A title\n\n{TOLD}\n\nThe last words."


def test_class_names_that_tell_the_topic_keep_the_text():
    text = ("<h2 class=banner-title>Bread and flags</h2><p class=share-prices>The prices of shares rose.</p>"
            "<div class=social-policy><p>Schools <a href=/x>were</a> built.</p></div><p class=notice-period>It takes three months.</p>")
    side = ("<div class=share-buttons>Send it to all your friends</div><p class=notice>The shop is closed on Sunday</p>"
            "<div class=related-reading><a href=/a>Ten more towns</a> <a href=/b>Old bridges</a></div>"
            "<div class=site-banner>Buy two books</div><div class=comment-card>I like this town</div>")
    for tag in ("article", "div"):
        page = f"<body><nav>Home</nav><{tag}>{STORY}{text}{side}<p>The last words.</p></{tag}></body>"
        assert main_text(page, DEFAULT_WEIGHTS) == "\n\n".join([
            TOLD, "Bread and flags", "The prices of shares rose.", "Schools were built.", "It takes three months.", "The last words."])


def test_tables_of_short_cells_do_not_cut_the_text():
    table = "<table>" + "<tr><td>Oslo</td><td>7</td><td></td></tr>" * 30 + "</table>"
    page = f"<body><nav>Home</nav><div>{STORY}{table}<p>So it was.</p></div></body>"
    assert main_text(page, DEFAULT_WEIGHTS) == "\n\n".join([TOLD, *["Oslo", "7"] * 30, "So it was."])


def test_unclosed_tags_keep_the_text_after_them():
    for page, want in [(f"<p class=ad>Buy now{STORY}", TOLD), ("<p class=ad><i>Buy now<p>One two three<p>Four five", "One two three\n\nFour five"),
                       ("<ul><li class=ad>Buy now<li>One two three<li>Four five</ul>", "One two three\n\nFour five"),
                       (f"<video src=a>{STORY}", TOLD), (f"<button><div>{STORY}</div><button>Go</button>", TOLD),
                       (f"<div>{STORY}</div><script>var a = 'b c d e f g';", TOLD)]:
        assert main_text(page, DEFAULT_WEIGHTS) == want, page


def test_best_stretch_matches_brute_force():
    random = np.random.default_rng(0)
    for _ in range(200):
        scores = random.integers(-4, 4, 12).tolist()
        start, end = best_stretch(scores)
        assert sum(scores[start:end]) == max(sum(scores[a:b]) for a in range(13) for b in range(a, 13))


def plain_contamination(text: str | None, items: list[tuple]) -> tuple:
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        n = min(10, len(item))
        for k in range(len(item) - n + 1 if n else 0):
            for s in range(len(doc) - n + 1):
                if doc[s:s + n] == item[k:k + n]:
                    hit.update(range(s, s + n))
                    found.add(item_id)
    ids = sorted(str(i) for i in found if i is not None)
    return len(doc), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit)


def test_contamination_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("lodestone.llm.decontaminate._SEGMENT", 7)
    random = np.random.default_rng(8)
    vocabulary = ["a", "b", "É", "é", "X1"]
    items = [(i, " ".join(random.choice(vocabulary, n))) for i, n in enumerate([30, 12, 10, 9, 4, 11])] + [(6, None), (7, "."), (2, "q r s")]
    docs = [(i, " ".join(random.choice(vocabulary, 40)) + "; " + (items[i % 6][1] or "")[: 8 * (i % 5)] + " b a") for i in range(40)]
    docs += [(90, None), (91, ""), (92, "q R-s"), (93, "word")]
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, n_words int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: tuple(r)[1:] for r in find_contamination(frame, bench).collect()}
    want = {i: plain_contamination(t, items) for i, t in docs}
    assert found == want and 0 < sum(w[4] for w in want.values()) < len(docs)
    clean = drop_contaminated(frame, bench)
    assert clean.columns == frame.columns and {r["doc_id"] for r in clean.collect()} == {i for i, w in want.items() if not w[4]}
    assert not any(r["contaminated"] for r in find_contamination(frame, bench.limit(0)).collect())
    assert find_contamination(frame.limit(0), bench).count() == 0


def test_license_notices(spark):
    rows = [(1, "Some words. Released under the MIT licence. More of them.\nOther line"), (2, "LICENSED under the Apache License, Version 2.0!!"),
            (3, "The MIT was released under other terms"), (4, None), (5, ""), (6, NOTICES[3][1] + "\nSecond line"), (1, "Released under the MIT license")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, license string")
    found = {(r["doc_id"], r["license"]): r["dice"] for r in find_licenses(docs, notice_table(spark, NOTICES)).collect()}
    assert found == {(1, "MIT"): 1.0, (2, "Apache-2.0"): 1.0, (6, "MIT"): 1.0}
    assert find_licenses(docs, notice_table(spark, NOTICES).limit(0)).count() == 0


def test_license_notices_across_line_breaks(spark):
    program = dict(NOTICES)["GPL-3.0-or-later"].replace("modify it", "modify\n * it").replace("published by", "published by\n * ")
    rows = [(1, "This file is part of the tools. This work is licensed under the GNU General\nPublic License, version 3. Ask us for other terms of use."),
            (2, f"/*\n * Tools for towns\n *\n * {program}\n *\n * It comes without any warranty, to the extent the law permits.\n */\nint a;")]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), notice_table(spark, NOTICES)).collect()
    assert {(r["doc_id"], r["license"], r["dice"]) for r in found} == {(1, "GPL-3.0-only", 1.0), (2, "GPL-3.0-or-later", 1.0)}


def test_similar_licenses_are_told_apart(spark):
    header = ("This {0} is free software{3} you can redistribute it and/or modify it under the terms of the GNU {1}General Public "
              "License as published by the Free Software Foundation{4} either version {2} of the License, or (at your option) any later version.")
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    cases = {
        header.format("program", "Affero ", "3", ":", ","): "AGPL-3.0-or-later", header.format("program", "", "3", ":", ","): "GPL-3.0-or-later",
        header.format("library", "Lesser ", "2.1", ";", ";"): "LGPL-2.1-or-later", header.format("program", "", "2", ";", ";"): "GPL-2.0-or-later",
        bsd: "BSD-2-Clause", "Licensed under the MIT License.": "MIT",
        "This library is licensed under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1-only",
        "This work is not licensed under the GNU General Public License, version 3.": None,
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only"}
    for terms in ("NonCommercial-ShareAlike", "NonCommercial-NoDerivatives", "ShareAlike", "NonCommercial"):
        short = {"NonCommercial": "NC", "ShareAlike": "SA", "NoDerivatives": "ND"}
        cases[f"This work is licensed under a Creative Commons Attribution-{terms} 4.0 International License."] = (
            "CC-BY-" + "-".join(short[t] for t in terms.split("-")) + "-4.0")
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = {r["doc_id"]: r["license"] for r in find_licenses(docs, notice_table(spark, NOTICES)).collect()}
    assert {t: found.get(i) for i, t in enumerate(cases)} == cases


def test_repeated_license_notices(spark):
    rows = [(n, " | ".join(["Licensed under CC BY 4.0"] * n)) for n in (1, 2, 3, 500)]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), notice_table(spark, NOTICES)).collect()
    assert {(r["doc_id"], r["license"], round(r["dice"], 2)) for r in found} == {
        (1, "CC-BY-4.0", 1.0), (2, "CC-BY-4.0", 0.91), (3, "CC-BY-4.0", 0.91), (500, "CC-BY-4.0", 0.91)}


def test_pseudonyms_keep_formats_and_can_be_undone(spark):
    # All personal data here is made up for the test.
    rows = ["Mail ann.34@mail7.example.com### or É.a_9@x.org.", "at 152.143.123.131, not 999.1.1.1", "born 1980-02-29, 03/04/1999, 25.12.2001; not 2016-13-45",
            "4111111111111111 4845168114407329", "+1 (826) 555-4081 or 123-45-6789", 'token = "24BE64439E3E49CF46B2D7C90F3602A3D0B907FF"',
            "again 4111111111111111, ann.34@mail7.example.com", "nothing: v2.0, 12 of 100", "", None]
    docs = spark.createDataFrame([(i, t, None if t is None else len(t)) for i, t in enumerate(rows)], "doc_id long, text string, n_chars int")
    new = pseudonymise(docs, "key")
    found = [r["text"] for r in new.orderBy("doc_id").collect()]
    assert found[7:] == rows[7:] and all(a != b for a, b in zip(found[:7], rows[:7]))
    assert [re.sub(r"[a-z]", "a", re.sub(r"[0-9]", "9", f)) for f in found[3:5]] == [re.sub(r"[a-z]", "a", re.sub(r"[0-9]", "9", t)) for t in rows[3:5]]
    card = found[3][:16]
    assert sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(card)) % 10 == 0
    assert card in found[6] and found[0].split()[1].rstrip("#") in found[6]
    assert "999.1.1.1" in found[1] and "2016-13-45" in found[2]
    assert new.dtypes == docs.dtypes
    back = pseudonymise(new, "key", undo=True).orderBy("doc_id").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in docs.orderBy("doc_id").collect()]
    assert pseudonymise(docs, "other").orderBy("doc_id").first()["text"] != found[0]


def test_pseudonyms_of_european_phone_and_account_numbers(spark):
    # All numbers here are made up for the test or taken from public examples.
    numbers = ["06 12 34 56 78", "06.12.34.56.78", "0612345678", "+33 6 12 34 56 78", "0033 6 12 34 56 78",
               "030 1234567", "030/1234567", "(030) 1234567", "089 123 45 67", "0171 1234567", "+49 (0)30 1234567", "+49 30 1234567",
               "612 345 678", "612 34 56 78", "91 123 45 67", "+34 612 345 678",
               "020 7946 0958", "(020) 7946 0958", "01632 960983", "07700 900123", "+44 20 7946 0958", "555.123.4567"]
    accounts = ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "FR1420041010050500013M02606", "GB82 WEST 1234 5698 7654 32",
                "ES9121000418450200051332", "BE68 5390 0754 7034"]
    others = ["on 09-10-2020 11:30", "0.123456789", "12 345 678 people", "version 01.02.03", "AB12CDEFGHIJKLMNOP"]
    wrong = "DE88370400440532013000"
    rows = [f"Call {n} EUR." for n in numbers + accounts + [wrong]] + others
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    new = pseudonymise(docs, "key")
    found = [r["text"] for r in new.orderBy("doc_id").collect()]
    assert found[-len(others):] == others

    def valid(account: str) -> bool:
        plain = account.replace(" ", "")
        return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1

    for old, text in zip(numbers + accounts + [wrong], found):
        got = text.removeprefix("Call ").removesuffix(" EUR.")
        assert re.sub(r"\d", "9", re.sub("[A-Z]", "A", got)) == re.sub(r"\d", "9", re.sub("[A-Z]", "A", old))
        assert sum(a != b for a, b in zip(got, old)) >= 4, (old, got)
        assert old not in accounts + [wrong] or valid(got) == valid(old), (old, got)
    assert found[len(numbers)].replace(" ", "") == found[len(numbers) + 1].replace(" ", "")
    for key in ("key", "other", "third"):
        back = pseudonymise(pseudonymise(docs, key), key, undo=True).orderBy("doc_id").collect()
        assert [r["text"] for r in back] == rows


def test_month_first_dates_and_checked_card_numbers(spark):
    # All dates and numbers here are made up for the test.
    dates = [f"{m:02}/{d:02}/{y}" for y in (1801, 1999, 2001) for m in range(1, 13) for d in (12, 13, 28, 30, 31)
             if d < 30 or m != 2 and (d < 31 or m in (1, 3, 5, 7, 8, 10, 12))] + ["02/29/2000", "02/29/1904", "2/29/2000", "1/13/2001", "2/3/2001"]
    cards = ["4111111111111111", "5555 5555 5555 4444", "378282246310005"]
    numbers = ["9780306406157", "1700000000000", "4111111111111112"]  # a book, a time in milliseconds, a wrong check digit
    docs = spark.createDataFrame([(i, f"on {t}.") for i, t in enumerate(dates + cards + numbers)], "doc_id long, text string")
    new = pseudonymise(docs, "key")
    found = [r["text"] for r in new.orderBy("doc_id").collect()]
    plain = [r["text"] for r in docs.orderBy("doc_id").collect()]
    assert found[-3:] == plain[-3:] and all(a != b for a, b in zip(found[len(dates):-3], plain[len(dates):]))
    assert len(set(found)) == len(set(plain)) and sum(a == b for a, b in zip(found, plain[:len(dates)])) <= 1
    assert [r["text"] for r in pseudonymise(new, "key", undo=True).orderBy("doc_id").collect()] == plain


def test_malformed_pages_take_time_in_proportion():
    for part in ("<a ", "<a href=\"x>", "<a b='", "<div>", "</b>", "<p><b>", "<select ", "<li><i>", "<!", "<a \"' ", "<table><td>"):
        begun = time.process_time()
        main_text("<p>First words.</p>" + part * (1_000_000 // len(part)), DEFAULT_WEIGHTS)
        assert time.process_time() - begun < 30, part  # a megabyte of open tags took hours
