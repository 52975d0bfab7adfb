"""The stages from raw documents to packed windows, over made-up documents."""

import collections
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from callmart.llm.tokens import tokenizer_path


def test_stages_keep_clean_texts_once(spark, tmp_path, monkeypatch):
    pick = random.Random(5)
    own = [" ".join(f"{pick.choice('bcdfg')}{pick.choice('aeiou')}{pick.randint(0, 9999)}" for _ in range(200)) for _ in range(10)]
    near = own[0].split()
    near[20], near[150] = "other", "words"
    passage = " ".join(own[1].split()[40:110])
    texts = [*own, " ".join(near), own[0], own[2], "too short to keep", None, "", f"{own[3][::-1]}\n{passage}\n{own[4][::-1]}"]
    docs = spark.createDataFrame([(i, t, "en", "host", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    written, stored = {}, corpus_pipeline.stored

    def noted(df, name):
        written[name] = stored(df, name)
        return written[name]

    monkeypatch.setattr(corpus_pipeline, "stored", noted)
    pieces = collections.defaultdict(list)
    for p in corpus_pipeline.run(spark, str(tmp_path)).collect():
        pieces[p["doc_id"]].append((p["start"], bytes(p["ids"])))

    good, single, cut, _ = written.values()
    assert [df.columns for df in (good, single, cut)] == [docs.columns] * 3
    ids = [sorted(r["doc_id"] for r in df.collect()) for df in (good, single, cut)]
    assert ids == [[*range(13), 16], [*range(10), 16], [*range(10), 16]]
    assert all(r["n_chars"] == len(r["text"]) for r in cut.collect())

    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    found = {}
    for i, parts in pieces.items():
        tokens = np.frombuffer(b"".join(piece for _, piece in sorted(parts)), "<u4")
        assert tokens[-1] == 1
        found[i] = tokenizer.decode(tokens[:-1].tolist(), skip_special_tokens=False)
    assert found == {**dict(enumerate(own)), 16: f"{own[3][::-1]}\n\n{own[4][::-1]}"}
