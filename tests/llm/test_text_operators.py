"""Text operators against plain Python versions of what they promise."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import bpe, language, licences, packing, pages, privacy, simhash

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
PARTS = ["a", "The", " ", "  ", "\n", "é", "漢字", "\U0001f600", "'s", "12", "½", "_", "...", "\x1c", "\x85", "̀", "<|endoftext|>"]


def mixtures(parts: list[str], count: int, seed: int = 1) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(count)]


def test_byte_pair_ids_and_round_trip():
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    library, encoder = Tokenizer.from_file(path), bpe.byte_level_encoder(path)
    texts = ["", "aaaaaaa" * 300, *mixtures(PARTS, 2000)]
    ids = [np.frombuffer(x, dtype="<u4").tolist() for x in encoder.encode(texts)]
    assert ids == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [encoder.vocabulary.decode(x) for x in ids] == texts


def test_word_ids_from_chunks():
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    library, texts = Tokenizer.from_file(path), mixtures(PARTS, 2000)
    ids = [np.frombuffer(x, dtype="<u4").tolist() for x in packing.lower_word_encoder(path).encode(texts)]
    assert ids == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def fewest_sequences(lengths: list[int], capacity: int) -> int:
    """Search all packings, longest pieces first."""
    best = len(lengths)

    def place(i: int, free: list[int]) -> None:
        nonlocal best
        if i == len(lengths):
            best = min(best, len(free))
        elif len(free) < best:
            for room in {f for f in free if f >= lengths[i]}:
                rest = free.copy()
                rest.remove(room)
                place(i + 1, [*rest, room - lengths[i]])
            place(i + 1, [*free, capacity - lengths[i]])

    lengths.sort(reverse=True)
    place(0, [])
    return best


def test_fixed_sets_keep_a_best_packing():
    draw = random.Random(3)
    for _ in range(300):
        capacity = draw.choice([10, 20, 37])
        lengths = [draw.randint(1, capacity) for _ in range(draw.randint(0, 8))]
        counts = dict(Counter(lengths))
        fixed = sum(times for times, _ in packing.dominating_pairs(counts, capacity))
        rest = [length for length, n in counts.items() for _ in range(n)]
        assert fixed + fewest_sequences(rest, capacity) == fewest_sequences(lengths, capacity)


def test_packing_is_gapless_and_tight(spark):
    rows = [(i, 0, 1 + i * 37 % 64) for i in range(500)]
    placed = packing.pack(spark.createDataFrame(rows, "id long, piece long, length long"), 64).toPandas()
    sequences = placed.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert len(placed) == 500
    assert (placed.sort_values(["sequence_id", "offset"]).offset
            == sequences.length.cumsum() - placed.sort_values(["sequence_id", "offset"]).length).all()
    assert sequences.length.sum().max() <= 64
    # No packing can need fewer than the volume asks for.
    assert len(sequences) <= -(-placed.length.sum() // 64) + 1


def luhn(number: str) -> bool:
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(number))) % 10 == 0


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def identifier_spans(text: str) -> str:
    found = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            number = re.sub("[^0-9]", "", match[0])
            if (kind == "email" or kind == "ip" and max(map(int, match[0].split("."))) <= 255
                    or kind == "card" and 13 <= len(number) <= 19 and luhn(number) or kind == "phone" and 9 <= len(number) <= 15):
                found.append(f"{kind}:{match.start()}:{match.end()}")
    return ",".join(found)


def test_identifiers_equal_plain_patterns(spark):
    # Made-up addresses and the card industry's test numbers.
    parts = ["a", "b.c", "@", "x.com", ".", "-", "_", "+4", "12", "256", "0.0.0.1", " ", "(", "4111 1111 1111 1111",
             "5500000000000004", "\U0001f600", "\n", "+49 (30) 123-4567", "9", "a@b.c", "_d@e.f"]
    texts = [*mixtures(parts, 3000), "a@" + "b." * 3000 + "c", "9" * 5000]
    rows = privacy.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.base for r in sorted(rows)] == [identifier_spans(t) for t in texts]


def test_revealing_words_go(spark):
    # Made-up: "zaphod" appears only beside one address, in different surroundings; "writes" appears everywhere.
    texts = [f"{'abcdefghij'[i] * 3} zaphod writes zaphod@galaxy.example {'klmnopqrst'[i] * 3}" for i in range(10)]
    docs = spark.createDataFrame(list(enumerate([*texts, *["she writes"] * 200])), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in privacy.sanitise(docs).collect()}
    assert clean[0] == "aaa  writes [EMAIL] kkk"
    assert clean[11] == "she writes"


def test_revealing_words_go_wherever_they_stand(spark):
    # Made-up letters: the name stands far from the address, and once without it.
    between = "we write about the weather and the harvest of this year " * 4
    texts = [f"Zaphod greets {between}{'abcdefghij'[i] * 3} zaphod@galaxy.example" for i in range(10)]
    others = ["zaphod greets us", *[f"she greets {between}"] * 200]
    docs = spark.createDataFrame(list(enumerate([*texts, *others])), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in privacy.sanitise(docs).collect()}
    assert clean[0] == f" greets {between}aaa [EMAIL]"
    assert clean[10] == " greets us" and clean[11] == others[1]


def test_words_of_clean_documents_stay(spark):
    # Made-up: one document repeats an address in many surroundings; its words also stand in documents without it.
    one = " ".join(f"eshend {w * 3} me@a.example {w * 5}" for w in "abcdefghijklmnop")
    texts = [one, one, *[f"{w} eshend tells" for w in "abcdefghij"], *["she tells"] * 200]
    # And an address in five documents, beside a word that mostly stands without it.
    texts += [f"{w * 9} common it@b.example {w * 7}" for w in "abcde"] + [f"common {w}" for w in "abcdefghij"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("spots", F.lit(7))
    clean = {r.doc_id: r for r in privacy.sanitise(docs).collect()}
    assert [clean[i].text for i in range(len(texts))] == [t.replace("me@a.example", "[EMAIL]").replace("it@b.example", "[EMAIL]") for t in texts]
    assert clean[0].spots == 7


def test_long_texts_are_searched_whole(spark):
    # Made-up addresses and numbers; the time must not grow with the square of their number.
    text = "".join(f"name{i}@mail.example and +49 30 {1000000 + i}\n" for i in range(8000)) + "1 " * 3000 + "x@y.example"
    docs = spark.createDataFrame([(1, text), (2, text[:5000])], "doc_id long, text string")
    rows = {r.id: r for r in privacy.personal_data(docs).collect()}
    assert rows[1].n_email == 8001 and rows[1].n_phone == 8000
    assert rows[1].base == identifier_spans(text) and rows[2].base == identifier_spans(text[:5000])
    clean = privacy.sanitise(docs).where("doc_id = 1").first().text
    assert clean == "[EMAIL] and [PHONE]\n" * 8000 + "1 " * 3000 + "[EMAIL]"


def test_language_field_separates_and_follows_switches():
    # Made-up sentences.
    english = "the house and the garden are in the old town with this other thing\nthat was then the winter"
    german = "das haus und der garten sind in der alten stadt mit diesem anderen ding\ndas war dann der winter"
    model = language.train([(english, "en"), (german, "de")] * 3)
    names, shares = language.label_documents([english[:40], german[:40], f"{english} {german}", None, "12 !"], model, {},
                                             [np.zeros((0, 2))])
    assert names[:2] == ["en", "de"] and names[3:] == ["und", "und"]
    assert shares[2] < 0.8 < min(shares[:2]) and shares[3] == 0


def test_language_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    found = language.identify_languages(docs).where("held_out").join(docs.where("lang is not null and text is not null"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count()


PAGE = """<html><head><title>No</title><script>var a = "</p>";</script></head><body><div id="cookie-notice">We use cookies</div>
<header><h1>Site</h1></header><div class="menu"><a href=a>One</a> <a href=b>Two</a></div><div class="content"><h1>Title</h1>
<p>First &amp; only\n  text<p>Short.<ul><li>One item<li>Two</ul><form><label>Mail</label></form></div>
<div id="comments"><p>Great article, I read it twice.</p></div><footer>(c)</footer>"""


def test_page_text():
    assert pages.main_text(PAGE) == "Title\nFirst & only text\nShort.\nOne item\nTwo"
    assert [pages.main_text(x) for x in (None, "", "<p>Hi", "<nav><a>x</a></nav>", "a &lt;b&gt;")] == ["", "", "Hi", "", "a <b>"]


def test_names_do_not_decide_alone():
    text = "The river rose by a metre in the night, and the lower fields stood under water until noon. " * 3
    text = text.strip()
    for page in (f"<div class='layout has-sidebar'><p>{text}</p></div>", f"<article class='post category-privacy'><p>{text}</p></article>",
                 f"<div class='sidebar'><article><p>{text}</p></article></div>", f"<div class='widget'><p>{text} {text} {text}</p></div>"):
        assert pages.main_text(page).startswith(text)
    page = f"<article><h2 id='search'>Search</h2><p>{text}</p><div class='ad'>Buy two boats and get one free today</div></article>"
    assert pages.main_text(page) == f"Search\n{text}"


def test_long_comments_and_adverts_go_and_page_wide_forms_stay():
    text = ("The river rose by a metre in the night, and the lower fields stood under water until noon. " * 3).strip()
    other = " ".join(["I read this twice and it reminds me of the floods that we had when I was young."] * 9)
    article = f"<article><h1>Flood</h1><p>{text}</p></article>"
    for name in ("id='comments'", "class='sidebar'", "id='cookie-notice'", "class='ad'"):
        assert pages.main_text(f"<body>{article}<div {name}><p>{other}</p></div></body>") == f"Flood\n{text}", name
        assert pages.main_text(f"<article><h1>Flood</h1><p>{text}</p><div {name}><p>{other}</p></div></article>") == f"Flood\n{text}", name
    menu = "<nav><a href=a>One</a></nav><form class='search'><label>Find</label></form>"
    assert pages.main_text(f"<form id='aspnetForm'>{menu}{article}</form>") == f"Flood\n{text}"
    assert pages.main_text(f"<form id='aspnetForm'>{menu}<div><p>{text}</p></div></form>") == text


def test_pages_table_keeps_every_row(spark):
    rows = [(1, "u", None, 0), (2, None, "", 0), (3, "v", "<p>Hi", 0), (3, "v", "<p>Hi", 0), (4, "w", "<b>" * 8000 + "x</i>" * 8000, 0)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    found = sorted(((r.id, r.url, r.text[:2]) for r in pages.extract_pages(table).collect()), key=repr)
    assert found == [(1, "u", ""), (2, None, ""), (3, "v", "Hi"), (3, "v", "Hi"), (4, "w", "xx")]
    assert pages.extract_pages(table.limit(0)).count() == 0


def test_minimum_cut_equals_search():
    draw = random.Random(5)
    for _ in range(200):
        n = draw.randint(1, 7)
        scores = [draw.randint(-9, 9) for _ in range(n)]
        links = [(a, a + 1, float(draw.randint(0, 5))) for a in range(n - 1)] + [(0, n - 1, 2.0)] * (n > 2)

        def cost(side: list[bool]) -> float:
            return (sum(abs(s) for s, content in zip(scores, side) if (s > 0) != content and s)
                    + sum(c for a, b, c in links if side[a] != side[b]))

        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(2 ** n))
        assert abs(cost(pages.minimum_cut([float(s) for s in scores], links)) - best) < 1e-6


def test_near_copies_equal_brute_force(spark):
    draw = random.Random(2)
    base = draw.choices(range(500), k=300)
    texts = [" ".join(map(str, base[:i % 7] + base[i % 7 + i % 3:])) for i in range(60)] + mixtures(["a ", "b ", "c "], 60)
    rows = simhash.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    prints = [simhash.fingerprint(t) & (1 << 64) - 1 for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    assert [r.component for r in sorted(rows)] == group


def test_licences_are_stated_or_inherited(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "x"), ("a/b/COPYING", "This work is licensed "
             "under the GNU General Public License, version 2."), ("a/y.py", "Text.\nLicensed under CC BY-SA 4.0."), ("z.py", None)]
    found = {r.path: (r.licence, r.licence_path) for r in
             licences.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c/x.py": ("GPL-2.0", "a/b/COPYING"), "z.py": (None, None),
                     "a/b/COPYING": ("GPL-2.0", "a/b/COPYING"), "a/y.py": ("CC-BY-SA-4.0", "a/y.py")}


GNU_HEADER = """# Draws a map.
#
# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public
# License as published by the Free Software Foundation; either
# version {} of the License, or (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details.

import os

def draw(points):
    return [os.path.join(str(x), str(y)) for x, y in points]
"""


def test_licence_texts_and_wrapped_headers_are_recognised(spark):
    # Made-up files around standard licence wording.
    bsd = (licences.TEXTS / "BSD-3-Clause.txt").read_text().replace("the copyright holder nor", "Example Company Ltd nor")
    files = {"BSD-3-Clause": bsd, "GPL-2.0": GNU_HEADER.format(2), "GPL-3.0": GNU_HEADER.format(3),
             "BSD-2-Clause": "\n".join(f" * {line}" for line in (licences.TEXTS / "BSD-2-Clause.txt").read_text().split("\n")),
             "ISC": (licences.TEXTS / "ISC.txt").read_text().split("\n", 1)[1],
             "LGPL-3.0": (licences.TEXTS / "LGPL-3.0.txt").read_text(),
             "none": "The software was released with its documentation. Ask for permission to drive: a license is needed."}
    rows = licences.scan_licences(spark.createDataFrame(list(files.items()), "path string, text string")).collect()
    assert {r.path: r.licence for r in rows} == {name: None if name == "none" else name for name in files}


def test_short_licence_notes_are_recognised(spark):
    # Made-up notes; the licence names are real.
    notes = [("SPDX-License-Identifier: MIT", "MIT"), ("// SPDX-License-Identifier: GPL-3.0-or-later\nint main", "GPL-3.0"),
             ("# SPDX-License-Identifier: CC-BY-4.0", "CC-BY-4.0"), ("# SPDX-License-Identifier: CC-BY-SA-4.0 *", "CC-BY-SA-4.0"),
             ("Licensed under Apache 2.0", "Apache-2.0"), ("Some tool. License: GPLv3. Have fun", "GPL-3.0"),
             ("The data are available under CC BY 4.0 from our office.", "CC-BY-4.0"), ("License: BSD 2-Clause", "BSD-2-Clause"),
             ("SPDX-License-Identifier: Example-1.0", None), ("The rooms are available under the roof.", None),
             ("A driving license with 2.0 points is available under certain terms", None), ("Licensed under seal", None)]
    files = spark.createDataFrame([(str(n), text) for n, (text, _) in enumerate(notes)], "path string, text string")
    found = {int(r.path): r.licence for r in licences.scan_licences(files).collect()}
    assert [(text, found[n]) for n, (text, _) in enumerate(notes)] == notes
