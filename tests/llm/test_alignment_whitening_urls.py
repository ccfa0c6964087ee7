"""Token alignment, whitening and the URL filter against plain versions."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict
from urllib.parse import urlsplit

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import alignment, urls, whitening


@pytest.fixture(scope="module")
def tokenizers():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def groups_of(text, a, b):
    """Groups of token ids, found by walking along both sides."""
    ids_a, ids_b = a.encode([" " + text])[0], b.encode([text])[0]
    joined = [b"".join(s.bytes[i] for i in ids) for s, ids in ((a, ids_a), (b, ids_b))]
    if not text or set(joined) != {(" " + text).encode()}:
        return []
    groups, end_a, end_b, left, right = [], 0, 0, [], []
    ids_a, ids_b = ids_a[::-1], ids_b[::-1]
    while ids_a or ids_b:
        if end_a <= end_b and ids_a:
            left.append(ids_a.pop())
            end_a += len(a.bytes[left[-1]])
        else:
            right.append(ids_b.pop())
            end_b += len(b.bytes[right[-1]])
        if end_a == end_b:
            groups.append((left, right))
            left, right = [], []
    return groups


def test_alignment_equals_a_walk_along_both_sides(spark, odd_documents, tokenizers, monkeypatch):
    monkeypatch.setattr(alignment, "CHARS_AT_ONCE", 100)
    odd = odd_documents.unionByName(spark.createDataFrame(
        [(20, "<|endoftext|> and <s>", None, 0), (21, "ﬁne　 wide\t\ttabs \n", None, 0), (22, "a" * 999 + "ab" * 50, None, 0)], odd_documents.schema))
    a, b = map(alignment.side, tokenizers)
    groups = [(r.doc_id, groups_of(r.text or "", a, b)) for r in odd.collect()]
    links = [Counter((x, y) for left, right in g for x in left for y in right) for _, g in groups]
    documents, highest = Counter(p for link in links for p in link), defaultdict(int)
    for (x, _), n in documents.items():
        highest[x] = max(highest[x], n)
    expected = []
    for (doc, g), link in zip(groups, links):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
        expected.append((doc, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), sum(link.values()),
                         sum(n for p, n in link.items() if documents[p] == highest[p[0]]),
                         sum(n * documents[p] for p, n in link.items()), hashlib.sha256(text.encode()).hexdigest() if g else ""))
    got = alignment.aligned_documents(odd, *tokenizers).select(
        "id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)
    assert alignment.aligned_documents(odd.limit(0), *tokenizers).count() == 0


def test_rank_one_updates_give_the_eigenpairs_of_the_scatter():
    rng = np.random.default_rng(5)
    rows = rng.integers(-9, 9, (300, 12)).astype(float)
    rows[:, 3], rows[:, 7] = rows[:, 2], 0  # a repeated and an empty dimension
    rows[100:160] = rows[0]
    spectrum = whitening.Spectrum(12)
    for at in range(0, 300, 11):
        spectrum.add_rows(rows[at:at + 11])
    centred = rows - rows.mean(axis=0)
    assert np.allclose(spectrum.values, np.linalg.eigvalsh(centred.T @ centred), atol=1e-9)
    assert np.allclose(spectrum.vectors * spectrum.values @ spectrum.vectors.T, centred.T @ centred, atol=1e-9)


def test_whitened_vectors_equal_a_direct_solution(spark):
    rng = np.random.default_rng(6)
    vectors = (rng.normal(size=(400, 20)) * np.linspace(1, 9, 20)).round(2)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(0, vectors[0].tolist()), (None, vectors[1].tolist())]
    odd = [(900, None), (901, []), (902, [float("nan")] * 20), (903, [None] * 20), (904, [float("inf")] * 20)]
    df = spark.createDataFrame(rows + odd, "id long, vector array<double>").repartition(7)
    got = whitening.whiten(df).collect()
    x = np.unique(np.floor(64 * vectors), axis=0)
    centred = x - x.mean(axis=0)
    values, basis = np.linalg.eigh(centred.T @ centred / len(x))
    assert len(got) == 16 * len(rows) and {r.n for r in got} == {len(x)}
    for r in got:
        if r.id is not None:
            own = np.floor(64 * vectors[r.id])
            direct = (own - x.mean(axis=0)) @ basis[:, -r.component] / np.sqrt(values[-r.component])
            assert abs(abs(direct) - abs(r.whitened)) < 1e-9
            assert r.deviation == int(((len(x) * own - x.sum(axis=0)) ** 2).sum())
            assert abs(r.explained - values[-r.component] / values.sum()) < 1e-9 and r.identity_error < 1e-9
    assert whitening.whiten(df.limit(0)).count() == 0 and whitening.whiten(df.where("id = 3")).count() == 0


def test_rules_fit_hosts_subdomains_and_path_starts(spark):
    addresses = ["http://a.net/x", "https://B.Example.NET/en/1?x=1", "http://example.net/en", "http://x.example.com/de/5#top",
                 "http://notexample.com/de/5", "http://x.org/fr/", "http://net", "http://net/", "a.net/x", None, "", "://", "x://y.net?/",
                 "http://a.net/x", "http://u.com/a\nb://c.net/"]
    rows = [(i // 2, u, "clash") for i, u in enumerate(addresses)]
    got = urls.judge_urls(spark.createDataFrame(rows, "id long, url string, host string")).collect()

    def judge(url):
        parts = urlsplit("x" + url[url.index("://"):].replace("\n", "%0A")) if url and "://" in url else urlsplit("")
        host, path = parts.netloc.lower(), parts.path.replace("%0A", "\n")
        fits = [(r, v) for r, v in urls.RULES if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
        return (host, path, *max(fits, key=lambda r: len(r[0]), default=(None, "allow")))

    assert Counter((r.id, r.host, r.path, r.rule, r.verdict) for r in got) == Counter((i, *judge(u)) for i, u, _ in rows)
    assert urls.judge_urls(spark.createDataFrame([], "id long, url string")).count() == 0


def test_templates_learn_from_labelled_pages(spark):
    # Made-up site: articles by name and by number, and a folder of spam of which half is labelled.
    rows = [(i, f"http://s.com/{folder}/{name}{i}/{i}", known) for i, (folder, name, known) in enumerate(
        [("news", "w" * (k % 40), False if k % 2 else None) for k in range(80)]
        + [("promo", "buy-" + "abcdefghij"[k % 10] * (k // 10 + 1), True if k % 2 else None) for k in range(100)]
        + [("few", "x", True)])]
    pages = spark.createDataFrame(rows, "id long, url string, known boolean")
    got = urls.judge_urls(pages, rules=(), label=F.col("known")).collect()
    assert {r.id for r in got if r.verdict == "block"} == {i for i, u, _ in rows if "/promo/" in u}
