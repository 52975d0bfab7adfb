"""Copied lines, spelling variants and whitening against brute force, over made-up rows and the sample tables."""

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from callmart.llm import line_copies, spelling, whitening

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# made-up texts: shared lines of several spellings, short lines, blanks at the ends, no text
MENU = "Home | News | Contact"
TEXTS = [None, "", "\n", MENU, f" {MENU.upper()}\t\nown line of this text\n", f"{MENU}\n{MENU}\n{MENU}", "short\nshort", "short", "ÉCOLE primaire\n",
         "école primaire", "École PRIMAIRE\x0b", "a line\r\nwith returns\r\n", "with returns\r", "with returns\x85"]


def documents(spark, texts):
    """Rows with ids, and with extra columns named like those that operators make."""
    rows = [(i, t, "x", "x", "x", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, _id string, keep string, n string, h1 string")


def without_copies(texts, least):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    owner = {}
    for i in sorted(texts):
        for line in (texts[i] or "").split("\n"):
            owner.setdefault(key(line), i)
    kept = {i: [x for x in (t or "").split("\n") if len(key(x)) < least or owner[key(x)] == i] for i, t in texts.items()}
    return {i: ((t or "").count("\n") + 1, (t or "").count("\n") + 1 - len(kept[i]), "\n".join(kept[i])) for i, t in texts.items()}


def line_results(docs):
    maps = {r["doc_id"]: (r["n_lines"], r["n_dropped"]) for r in line_copies.line_keep_maps(docs).collect()}
    cleaned = line_copies.without_copied_lines(docs)
    assert cleaned.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    return {i: (*maps[i], texts[i] or "") for i in maps}


@pytest.mark.parametrize("slices", [256, 2])
def test_copied_lines_go(spark, monkeypatch, slices):
    monkeypatch.setattr(line_copies, "SLICES", slices)
    long = "\n".join(f"{i % 7000} of a very long text" for i in range(40_000))
    texts = dict(enumerate([*TEXTS, *[f"{MENU}\npage {i} of many pages\n{MENU}" for i in range(400)], long, "6999 of a very long text"]))
    assert line_results(documents(spark, texts.values())) == without_copies(texts, 10)


def test_copied_lines_of_the_sample(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert line_results(docs) == without_copies(texts, 10)


def test_repeated_and_missing_ids_are_documents_of_their_own(spark):
    docs = spark.createDataFrame([(None, MENU), (1, MENU), (1, MENU), (2, None)], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["n_dropped"]) for r in line_copies.line_keep_maps(docs).collect()) == [(0, 0), (1, 1), (1, 1), (2, 0)]


def test_line_plan_has_no_python(spark, sf0001):
    plan = line_copies.deduplicated_lines(spark, sf0001)._jdf.queryExecution().toString()
    assert "Python" not in plan and "InArrow" not in plan
    assert line_copies.line_keep_maps(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def variants(texts, least, often, ratio):
    counts = collections.Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)) if len(w) >= least)
    known = {w: n for w, n in counts.items() if n >= often}
    holes = collections.defaultdict(set)
    for w in known:
        for i in range(len(w)):
            holes[w[:i] + "*" + w[i + 1:]].add(w)
    near = {w: set().union(*(holes[w[:i] + "*" + w[i + 1:]] for i in range(len(w)))) - {w} for w in known}
    for w in known:
        for shorter in {w[:i] + w[i + 1:] for i in range(len(w))} & known.keys():
            near[w].add(shorter)
            near[shorter].add(w)
    best = {w: min(near[w], key=lambda x: (-known[x], x), default=None) for w in known}
    form = {w: b if b and known[b] >= ratio * known[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, known[w], len(near[w]), form[w], known.get(form[w]), root(w)) for w in known}


@pytest.mark.parametrize(("block", "least"), [(4096, 6), (7, 3), (40, 2)])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, block, least):
    monkeypatch.setattr(spelling, "BLOCK", block)
    pick = random.Random(4)
    words = ["".join(pick.choice("abé") for _ in range(pick.randint(1, 8))) for _ in range(300)]
    words += ["aaaaaa", "aaaaaaa", "aaaaaaaa", "aaaaaab", "prefixes", "prefixe", "x" * 5000, "x" * 5001, "ÿÿÿÿÿÿ", "ÿÿÿÿÿÿÿ"]
    texts = [None, "", "É1é aa-bb", *[" ".join(pick.choice("., ") + w.title() for w in pick.choices(words, k=60)) for _ in range(200)],
             "Aaaaaa " * 900, *["x" * 5000 + " " + "x" * 5001] * 3]
    found = spelling.spelling_variants(documents(spark, texts), min_chars=least, min_count=2, ratio=3)
    assert set(map(tuple, found.select("word", "n", "n_near", "form", "form_n", "root").collect())) == variants(texts, least, 2, 3)


def test_no_words(spark):
    assert spelling.spelling_variants(documents(spark, [None, "a b"])).count() == 0
    assert spelling.spelling_variants(documents(spark, [])).count() == 0


@pytest.mark.parametrize("dims", [1, 5, 150])
def test_whitening_equals_an_eigendecomposition(spark, dims):
    pick = np.random.default_rng(dims)
    x = (pick.normal(size=(400, dims)) @ np.diag(np.linspace(900, 100, dims))).astype(np.int64) + 100_000
    x = np.vstack([x, np.repeat(x[:1], 200, axis=0)])  # one vector very often
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(-1, None), (-2, []), (-3, [None] * dims), (-4, [1] * (dims + 1))]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>")).toPandas()
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    k = min(8, dims)
    assert len(found) == n * k and set(found["vec_id"]) == set(range(n))
    for c in range(1, k + 1):
        one = found[found["component"] == c].sort_values("vec_id")
        expected = centred @ vectors[:, -c] / np.sqrt(values[-c])
        sign = np.sign(expected @ one["whitened"])
        assert np.abs(expected - sign * one["whitened"]).max() < 1e-9
        assert (one["deviation"] == ((n * x - sums) ** 2).sum(axis=1)).all()
        assert np.allclose(one["explained"], values[-c] / values.sum(), rtol=1e-9)
        assert one["identity_error"].max() < 1e-9


def test_directions_without_variance_are_no_components(spark):
    schema = "vec_id long, vector array<long>"
    flat = spark.createDataFrame([(i, [i, 2 * i, 7]) for i in range(20)], schema)
    assert [r["component"] for r in whitening.whiten(flat).select("component").distinct().collect()] == [1]
    assert whitening.whiten(flat.where("vec_id = 3")).count() == 0
    assert whitening.whiten(flat.where(F.lit(False))).count() == 0
