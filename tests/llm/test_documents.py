"""Document operators against brute force, over made-up rows and the sample tables."""

import collections
import hashlib
import math
import random
import re
import time
import zlib

import pytest
from pyspark.sql import functions as F

from callmart.llm import bpe, domain_scores, packing, quality_rules, repeats, token_store
from callmart.llm.storage import stored
from callmart.llm.tokens import TextEncoder, pack, tokenizer_path
from callmart.session import scratch_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, source string, _id string, n_words string, ids string, kept string"
# made-up texts: white space of all kinds, marks of tokenizers, repetition, other scripts
TEXTS = [None, "", " ", "a  b", " a", "a ", "x \n y", "don't  stop\tit's", "<|endoftext|> a<|endoftext|>", "é́ ñ",
         "A\x1cb İstanbul ΑΣ. ", "\n", "a" * 3000, "ab" * 700, "12345 a1b2", "日本語 テキスト。 x", "same text here now " * 30]


def table(spark, texts):
    """Rows with ids, and with extra columns named like those that operators make."""
    return spark.createDataFrame([(i, t, "h", "x", "x", "x", "x") for i, t in enumerate(texts)], SCHEMA)


def sample(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")


def texts_of(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def linked(texts, words, percent):
    sets, parent, links, holders = {}, {i: i for i in texts}, collections.Counter(), collections.defaultdict(list)

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in sorted(texts):
        w = WORD.findall(texts[i].translate(LOWER))
        sets[i] = {tuple(w[j:j + words]) for j in range(max(1, len(w) - words + 1))} if w else set()
        common = collections.Counter(j for s in sets[i] for j in holders[s])
        for s in sets[i]:
            holders[s].append(i)
        for j, n in common.items():
            if 100 * n >= percent * (len(sets[i]) + len(sets[j]) - n):
                links[i] += 1
                links[j] += 1
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), root(i), links[i]) for i in texts}


def edited_copies(n=250):
    """Made-up near copies: few base texts with up to four words changed."""
    pick = random.Random(3)
    base = [[f"w{pick.randint(0, 60)}" for _ in range(80)] for _ in range(5)]
    out = []
    for _ in range(n):
        words = list(pick.choice(base))
        for _ in range(pick.randint(0, 4)):
            words[pick.randrange(80)] = f"x{pick.randint(0, 99)}"
        out.append(" ".join(words))
    return out


def without_repeats(texts, length):
    seen, out = set(), {}
    for i in sorted(texts):
        raw = texts[i].encode()
        gone = bytearray(len(raw))
        for s in range(len(raw) - length + 1):
            if raw[s:s + length] in seen:
                gone[s:s + length] = b"\1" * length
            seen.add(raw[s:s + length])
        spans = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        out[i] = (len(raw), sum(gone), spans, bytes(b for b, g in zip(raw, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize("class_rows", [1_000, 30])
def test_repeated_passages_go(spark, monkeypatch, class_rows):
    monkeypatch.setattr(repeats, "CLASS_ROWS", class_rows)
    pick = random.Random(1)
    parts = ["".join(pick.choice("ab é") for _ in range(pick.choice([60, 110, 150, 230]))) for _ in range(12)]
    docs = table(spark, ["".join(pick.choice(parts)[pick.choice([0, 0, 3]):] for _ in range(pick.randint(0, 6)))
                         for _ in range(200)] + TEXTS)
    found = repeats.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept")
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in found.collect()} == without_repeats(texts_of(docs), 100)


def test_quality_measures(spark, sf001):
    docs = sample(spark, sf001).unionByName(table(spark, TEXTS).select(F.col("doc_id") + 10**6, "text", "source")
                                            .toDF("doc_id", "text", "source"))
    found = {r["doc_id"]: r for r in quality_rules.judge_texts(docs).collect()}
    for i, text in texts_of(docs).items():
        words = WORD.findall(text)
        runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        uses = collections.Counter(runs)
        covered = {k + j for k, run in enumerate(runs) if uses[run] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(found[i][m] for m in quality_rules.MEASURES) == expected
        assert found[i]["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))


def test_boilerplate_lines_go_and_copies_stay(spark):
    own = lambda i, n: "\n".join(" ".join(f"w{i}x{k}x{j}" for j in range(30)) for k in range(n))
    menu = "Home News Contact"
    texts = [f"{own(i, 2)}\n{menu}\n{own(i + 1000, 1)}" for i in range(60)]  # the menu stands among other lines each time
    texts += [own(5000, 3)] * 60  # copies
    texts += [own(i, 1) + "\n" + "\n".join([own(9000, 1), own(9001, 1)] if i % 2 else [own(9001, 1), own(9000, 1)])
              for i in range(100, 160)]  # mostly lines that others have too, in other places
    kept = texts_of(quality_rules.clean_texts(table(spark, texts)))
    assert kept[0] == texts[0].replace(menu + "\n", "")
    assert all(kept[i] == texts[i] for i in range(60, 120))
    assert not any(i in kept for i in range(120, 180))


def test_boilerplate_of_several_lines_goes(spark):
    own = lambda i: " ".join(f"w{i}x{j}" for j in range(60))  # made-up words
    menu, footer = "Home\nNews and weather\nContact", "Terms of use\nPrivacy\nAll rights reserved"
    texts = [f"{own(i)}\n{menu}\n{own(i + 1000)}\n{footer}" for i in range(60)]
    texts += [f"{' '.join(own(i).split()[:55])}\n" + "\n".join(own(k) for k in (9000, 9001, 9002)) for i in range(100, 160)]
    docs = table(spark, texts)
    kept = texts_of(quality_rules.clean_texts(docs))
    assert kept == {i: f"{own(i)}\n{own(i + 1000)}" for i in range(60)}  # the others are mostly a shared block
    removed = {r["doc_id"]: r["n_removed_words"] for r in quality_rules.judge_texts(docs).collect()}
    assert removed == {i: 12 if i < 60 else 180 for i in range(120)}


def test_ids_equal_the_library(spark, sf001):
    docs = sample(spark, sf001).select("text").unionByName(table(spark, TEXTS).select("text"))
    # made-up texts: marks, line ends and white space of other kinds beside words, letters that combine or change length
    odd = ["A,b $$$ x.\nB\n\n c", "É,È.\n ñ$$$ <|endoftext|>\n<|endoftext|>, a<|endoftext|>", "<|endoftext\n|>",
           "it's don't' x' é,\u0301a ªº µ×÷ß ÿŸ", "a\r\nb\x85c\x1cd\x0b"]
    texts = [r[0] or "" for r in docs.collect()] + odd
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = TextEncoder(tokenizer_path(name))
        assert all(encoder.encode(t) == encoder.whole(t) for t in texts)
    coder, library = bpe.PairIndexBpe(tokenizer_path("byte_bpe_50k.json")), TextEncoder(tokenizer_path("byte_bpe_50k.json"))
    assert coder.encode(texts) == [library.whole(t) for t in texts]
    found = bpe.encode_texts(table(spark, TEXTS), "byte_bpe_50k.json").select("doc_id", "n_tokens", "ids", "decoded").collect()
    assert all(r["decoded"] == (TEXTS[r["doc_id"]] or "") and r["n_tokens"] == len(r["ids"]) // 4 for r in found)


def test_packing_places_every_id_once(spark, sf001):
    docs = sample(spark, sf001)
    library = TextEncoder(tokenizer_path("byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, "byte_bpe_50k.json", end_id=1, pool_tokens=100_000).collect()
    windows, whole = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        windows[p["sequence_id"]].append((p["offset"], p["length"]))
        whole[p["doc_id"]].append((p["start"], bytes(p["ids"])))
    for i, text in texts_of(docs).items():
        assert b"".join(ids for _, ids in sorted(whole[i])) == library.whole(text) + pack([1])
    used = 0
    for places in windows.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
        used += end
    assert len(windows) * 2048 - used < 0.03 * used


def test_closest_fill_is_exact():
    pick = random.Random(2)
    for _ in range(200):
        counts = {pick.randint(1, 40): pick.randint(1, 3) for _ in range(4)}
        room, sums = pick.randint(0, 60), {0}
        for n, c in counts.items():
            sums = {s + n * k for s in sums for k in range(c + 1)}
        used = packing.closest_fill(counts, room)
        assert all(k <= counts[n] for n, k in used.items())
        assert sum(n * k for n, k in used.items()) == max(s for s in sums if s <= room)


def test_tokens_come_back_from_files(spark, sf001, tmp_path):
    docs = sample(spark, sf001)
    library = TextEncoder(tokenizer_path("word_bpe_49k.json"))
    folder = str(tmp_path / "tokens")
    token_store.write_tokens(docs, folder, "word_bpe_49k.json", end_ids=(1,))
    found = {r["doc"]: r for r in token_store.read_tokens(spark, folder).collect()}
    start = 0
    for i, text in sorted(texts_of(docs).items()):
        ids = library.whole(text) + pack([1])
        assert (found[i]["start"], found[i]["n_tokens"], zlib.crc32(found[i]["ids"])) == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    first = spark.read.parquet(f"{folder}/files").orderBy("first").first()
    one = token_store.TokenFile(folder, first["file"])
    assert one.document(first["first"]).tobytes() == bytes(found[first["first"]]["ids"])
    with pytest.raises(KeyError):
        one.document(-5)


def test_target_domain_scores_higher_on_documents_left_out(spark):
    pick = random.Random(4)
    words = [[f"{c}{k}" for k in range(40)] for c in "tb"]
    texts = [" ".join(pick.choice(words[i % 2] + words[1][:5]) for _ in range(120)) for i in range(400)]
    docs = table(spark, texts + [None, ""])
    target = docs.where("doc_id < 200 and doc_id % 2 = 0").select("doc_id")
    score = {r["doc_id"]: r["score"] for r in domain_scores.domain_scores(docs, target).collect()}
    assert score[400] is None and score[401] is None
    assert min(score[i] for i in range(200, 400, 2)) > max(score[i] for i in range(201, 400, 2))  # none of these was a target


def test_words_rare_in_a_large_corpus_tell_domains_apart(spark):
    common = " ".join(f"w{k % 50}" for k in range(1000))  # made-up texts that differ in their last word only
    docs = table(spark, [f"{common} {'theirs' if i % 2 else 'ours'}" for i in range(12)] + [common] * 300)
    target = docs.where("doc_id < 10 and doc_id % 2 = 0").select("doc_id")
    score = {r["doc_id"]: r["score"] for r in domain_scores.domain_scores(docs, target).collect()}
    assert score[10] > score[11]  # neither was a target


def expected_scores(texts, target, prior=domain_scores.PRIOR):
    """Each text's score, counting both models anew without that text."""
    split = {i: [w.translate(LOWER) for w in WORD.findall(t or "")] for i, t in texts.items()}
    seen = collections.Counter(w for words in split.values() for w in words)
    split = {i: [w if seen[w] > 1 else None for w in words] for i, words in split.items()}
    n_known = sum(n > 1 for n in seen.values()) + 1
    size = sum(map(len, split.values())), sum(len(split[i]) for i in target)
    extra = min(1.0, max(size[1], 1) / n_known)
    scores = {}
    for doc, words in split.items():
        loss = []
        for ids, scale in ((split, size[1] / max(size[0], 1)), (target, 1.0)):
            others = [split[i] for i in ids if i != doc and split[i]]
            single = collections.Counter(w for o in others for w in o)
            pairs = collections.Counter(p for o in others for p in zip(["<start>", *o], o))
            single["<start>"] = len(others)
            total = sum(map(len, others)) * scale
            loss.append([-math.log((pairs[a, b] * scale + prior * (single[b] * scale + extra) / (total + extra * n_known))
                                   / (single[a] * scale + prior)) for a, b in zip(["<start>", *words], words)])
        scores[doc] = (sum(loss[0]) - sum(loss[1])) / len(words) if words else None
    return scores


def test_domain_scores_equal_brute_force(spark):
    pick = random.Random(9)
    texts = TEXTS + [" ".join(pick.choice(["A", "b", "c", "Dd", "é", f"x{k}"]) for _ in range(pick.randrange(30))) for k in range(60)]
    docs = table(spark, texts * 2).repartition(3)  # a block each
    target = docs.where("doc_id % 3 = 0")
    found = {r["doc_id"]: r["score"] for r in domain_scores.domain_scores(docs, target.select("doc_id")).collect()}
    assert found == pytest.approx(expected_scores(texts_of(docs), [r["doc_id"] for r in target.collect()]), abs=1e-9)


def tokens_and_back(docs):
    folder = scratch_path(docs.sparkSession, "tokens")
    token_store.write_tokens(docs, folder, "word_bpe_49k.json", end_ids=(1,))
    return token_store.read_tokens(docs.sparkSession, folder)


def test_equal_rows_are_separate_documents(spark):
    text = hashlib.sha512(b"x").hexdigest() + hashlib.sha512(b"y").hexdigest()
    found = repeats.remove_repeats(spark.createDataFrame([(None, text), (None, text)], "doc_id long, text string")).collect()
    assert sorted(r["n_removed"] for r in found) == [0, len(text)]


def test_stored_rows_leave_no_shuffle_files(spark):
    def shuffle_files():
        found = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(found.size()) if (name := found.apply(i).getName()).startswith("shuffle_")}

    before = shuffle_files()
    rows = stored(spark.range(1000).repartition(4, "id").groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    end = time.monotonic() + 10  # Spark deletes them in the background
    while (left := shuffle_files() - before) and time.monotonic() < end:
        time.sleep(0.1)
    assert not left and rows.count() == 7
