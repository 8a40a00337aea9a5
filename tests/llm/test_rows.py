"""Operators that judge each document alone, and sharding."""

import os
import random
import re

import numpy as np
import pytest

from quarry.llm import bpe, licenses, quality_rules, sharding, toxicity


@pytest.fixture(scope="module")
def spec_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_bpe_equals_the_reference_tokenizer(spec_path, sf):
    import pandas as pd
    from tokenizers import Tokenizer
    draw = random.Random(2)
    texts = ["", "<|endoftext|> a<|endoftext|>", " \t\n  x   y \x1c z\x85  q", "don't WE'LL 12³½", "a" * 500]
    texts += ["".join(chr(draw.choice([draw.randrange(32, 127), draw.randrange(0x20, 0x2FFF)])) for _ in range(50))
              for _ in range(300)]
    texts += pd.read_parquet(f"{sf}/documents.parquet").text.dropna().tolist()[:100]
    codec, library = bpe.Codec(bpe.read_spec(spec_path)), Tokenizer.from_file(spec_path)
    ids = codec.encode(texts)
    assert ids == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [codec.decode(x) for x in ids] == texts


def test_bpe_of_very_long_words(spec_path):
    from tokenizers import Tokenizer
    draw = random.Random(4)
    words = ["".join(draw.choice("etaoinshrdlu") for _ in range(n)) for n in (201, 5_000, 1_000_000)] + ["a" * 300_001, "é☃" * 5_000]
    codec, library = bpe.Codec(bpe.read_spec(spec_path)), Tokenizer.from_file(spec_path)
    assert all(codec.merged(w.encode()) == library.encode(w, add_special_tokens=False).ids for w in words[:4])
    assert codec.encode(words) == [e.ids for e in library.encode_batch(words, add_special_tokens=False)]


def test_bpe_round_trip(docs, spec_path):
    spec = bpe.read_spec(spec_path)
    table = docs("Some text, and   more.\n", None, "ñandú ☃")
    texts = {r.doc_id: r.text for r in bpe.decode_ids(bpe.encode_texts(table, spec), spec).collect()}
    assert texts == {1: "Some text, and   more.\n", 2: "", 3: "ñandú ☃"}


def measured(text):
    words, places = re.findall(r"[^\x20\x09-\x0D]+", text), {}
    for k in range(len(words) - 2):
        places.setdefault(tuple(words[k:k + 3]), []).append(k)
    repeated = {k + j for p in places.values() if len(p) > 1 for k in p for j in range(3)}
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\f\r")]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_quality_measurements(docs):
    draw = random.Random(3)
    texts = ["".join(draw.choice(["a ", "b ", "c\n", "#é ", "\t", " "]) for _ in range(draw.randint(0, 90)))
             for _ in range(200)]
    rows = quality_rules.rule_ledger(docs(*texts)).collect()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured(texts[r.doc_id - 1])


def test_quality_policy_and_ablation(docs, sentence):
    table = docs(sentence(1, 80), "few words", "x# " * 80, sentence(2, 80).upper())
    assert [r.doc_id for r in quality_rules.accepted(table, "v1").collect()] == [1]
    assert quality_rules.accepted(table, "v1").columns == table.columns
    cost = {r.rule: (r.n_failed, r.n_only_this) for r in
            quality_rules.ablation(quality_rules.rule_ledger(table), "v1").collect()}
    assert cost["few_words"] == (1, 1) and cost["shouting"] == (1, 1) and cost["repeated_windows"] == (1, 0)


def test_shards_are_even_and_slots_gapless(docs, sentence):
    texts = [sentence(k, 20 + k % 50) for k in range(600)] + [sentence(0, 20)] * 300
    rows = sharding.pack_shards(docs(*texts), 6).toPandas()
    shards = rows.groupby("shard").agg(size=("size", "sum"), n=("slot", "count"), last=("slot", "max"),
                                       slots=("slot", "nunique"))
    assert (shards.n == shards["last"] + 1).all() and (shards.n == shards.slots).all()
    assert shards["size"].max() < 1.02 * shards["size"].min() and shards.n.max() < 1.05 * shards.n.min()


@pytest.mark.parametrize("n", [60, 900, 6_000])
def test_small_groups_share_a_shard_at_every_size(docs, sentence, n):
    texts = [sentence(k, 20) for k in range(n)] + [sentence(k % 10, 20) for k in range(20)]
    rows = sharding.pack_shards(docs(*texts), 6).toPandas()
    shards = rows.groupby("text_crc32").shard.agg(["size", "nunique"])
    assert (shards["size"] == 3).sum() == 10 and (shards["nunique"] == 1).all()


def test_toxicity_on_held_out_rows(spark, docs, sentence):
    # Made-up insults stand for toxic language.
    texts = [sentence(k, 60) + (" you blorp " if k % 4 == 0 else " ") + sentence(900 + k, 30) for k in range(800)]
    labels = spark.createDataFrame([(k + 1, int(k % 4 == 0)) for k in range(600)], "doc_id long, toxic int")
    table = docs(*texts)
    weights = toxicity.train(table, labels)
    assert 0 < len(weights) < 2_000
    scores = {r.doc_id: r.score for r in toxicity.score(table, weights).collect()}
    held = np.array([scores[k + 1] >= 0.5 for k in range(600, 800)])
    assert (held == (np.arange(600, 800) % 4 == 0)).mean() > 0.97


def test_license_sentences(docs):
    grant, notice, warranty = (licenses.SENTENCES[x][0] for x in ("mit-grant", "mit-notice", "as-is"))
    wrapped = re.sub(r"((?:\S+ ){9})", r"\1\n", f"{grant} {notice} {warranty}").replace(" \n", "\n")
    found = {r.doc_id: r.licenses for r in licenses.scan_licenses(docs(
        "Some words.\nReleased under the MIT License.\nMore.", wrapped, f"{warranty} {grant}",
        "A license to speak.", "Licensed under CC BY-NC 4.0.")).collect()}
    assert found == {1: ["MIT"], 2: ["MIT"], 3: [], 4: [], 5: ["CC-BY-NC-4.0"]}


GNU = ("This program is free software{} you can redistribute it and/or modify\nit under the terms of the GNU {} as published by\n"
       "the Free Software Foundation{} either version {} of the License, or\n(at your option) any later version.\n")
BSD = "\n".join(licenses.SENTENCES[x][0] for x in ("bsd-grant", "bsd-source", "bsd-binary"))
ENDORSE = ("\n3. Neither the name of Some Company nor the names of its contributors may be used to endorse or promote products "
           "derived from this software without specific prior written permission.")


@pytest.mark.parametrize("text, found", [
    ("Some words.\nAll rights reserved.\nMore.", ["All-Rights-Reserved"]),
    ("Copyright (c) 2020 Some Company, all rights reserved.", ["All-Rights-Reserved"]),
    ("Copyright 2020 Some Company. All rights reserved.\n\n" + BSD, ["BSD-2-Clause"]),
    (BSD + ENDORSE, ["BSD-3-Clause"]),
    (BSD + "\n" + BSD + ENDORSE, ["BSD-3-Clause", "BSD-2-Clause"]),
    (GNU.format(";", "General Public License", ";", 2), ["GPL-2.0"]),
    (GNU.format(":", "General Public License", ",", 3), ["GPL-3.0"]),
    (GNU.format(";", "Lesser General Public License", ";", "2.1"), ["LGPL-2.1"]),
    (GNU.format(":", "Lesser General Public License", ",", 3), ["LGPL-3.0"]),
    (GNU.format(":", "Affero General Public License", ",", 3), ["AGPL-3.0"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy", ["MPL-2.0"]),
    (licenses.SENTENCES["mit-named"][0], ["MIT"]),
    ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, "
     "provided that the above\ncopyright notice and this permission notice appear in all copies.", ["ISC"]),
    ("To the extent possible under law, Some Person has waived all copyright and related or neighboring rights to Some Work.",
     ["CC0-1.0"]),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
    ("SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0"]),
])
def test_common_licenses(text, found):
    known = {licenses.normal(s): name for name, forms in licenses.SENTENCES.items() for s in forms}
    ids = licenses.known_sentences(text, known, frozenset(s.split(" ")[0] for s in known))
    assert [name for name, _ in licenses.recognised(ids)] == found
