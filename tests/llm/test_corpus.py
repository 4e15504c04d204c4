"""Every corpus operator against a plain statement of its rule, on made-up
rows: nulls, empty texts, repeated rows, ties, a long text, clashing columns."""

import hashlib
import math
import os
import zlib
from collections import Counter
from functools import cache
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faultline.llm import exact_copies, jaccard, katz, language, licenses, mixing, packing, quality, repeats, token_files, words
from faultline.llm.blocks import bucket_of, pack, unpack
from faultline.llm.tokens import encoder, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block long, digest string, id string"
WORDS = "the quick brown fox jumps over a lazy dog while seven wizards brew potions near old stone bridges at dawn".split()


def sentence(n: int, seed: int) -> str:
    random = np.random.default_rng(seed)
    return " ".join(random.choice(WORDS) + str(random.integers(40)) * (i % 3 == 0) + "." * (i % 9 == 8) for i in range(n))


LONG, PASSAGE = sentence(9000, 1), sentence(50, 2)
TEXTS = [None, "", " \n\t", "one", "One two", "one  two\n", LONG, sentence(80, 3), sentence(80, 3) + " end", sentence(80, 3),
         PASSAGE + " " + sentence(60, 4), sentence(30, 5) + "\n" + PASSAGE, "x " * 70, "No\xa0break  and\ttabs", "été ÉTÉ 日本語。", sentence(120, 6),
         " one two", "\none two", "他说：“好。”然后走了！\u3000真的？是。",
         "made-up text <|endoftext|> with the names<|startoftext|>of special tokens"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", None if i % 5 == 0 else f"s{i % 3}", 0, i, "d", "i") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def split(text, lower=False):
    data = (text or "").encode()
    return (data.translate(bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))) if lower else data).split()


def test_word_names_tell_words_apart():
    import pyarrow as pa

    found = words.split_words(pa.array(["a b a", None, "ab", "z" * 300, "z" * 301]))
    assert found.counts.tolist() == [3, 0, 1, 1, 1]
    assert len(set(found.names().tolist())) == 5


def test_copies(docs, empty):
    groups = {}
    for i, text in enumerate(TEXTS):
        groups.setdefault(b"".join(split(text)), []).append((-len(text or ""), i))
    got = by_id(exact_copies.mark_copies(docs, counters=3).select("doc.*", "keep_id", "group_size", "kept", "text_sha256"))
    for normal, members in groups.items():
        for _, i in members:
            row = got[i]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (min(members)[1], len(members), min(members)[1] == i)
            assert row["text_sha256"] == hashlib.sha256(normal).hexdigest()
    assert exact_copies.drop_copies(docs.union(docs)).count() == len(groups)
    assert exact_copies.drop_copies(empty).count() == 0


def test_summaries_keep_frequent_digests():
    stream = [b"hot"] * 400 + [b"%d" % i for i in range(600)]
    counts = {}
    for start in range(0, 1000, 50):
        counts = exact_copies.summarise(counts, Counter(stream[start::20]), 5)
    assert 0 < counts[b"hot"] <= 400 and len(counts) <= 5


def test_repeated_passages(docs, empty):
    texts = {i: split(text) for i, text in enumerate(TEXTS)}
    seen = Counter(tuple(w[i:i + 35]) for w in texts.values() for i in range(len(w) - 34))
    got = by_id(repeats.kept_words(docs))
    for doc, w in texts.items():
        gone = {i + j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(35)}
        kept = b" ".join(word for i, word in enumerate(w) if i not in gone)
        assert (got[doc]["n_words"], got[doc]["n_removed"], got[doc]["kept_text"]) == (len(w), len(gone), kept.decode())
    assert repeats.kept_words(empty).count() == 0


def test_near_copies(docs, empty):
    sets = {}
    for i, text in enumerate(TEXTS):
        w = split(text, lower=True)
        sets[i] = {tuple(w[j:j + 5]) for j in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in by_id(jaccard.group_similar(docs)).items()} == {
        i: (len(sets[i]), group[i]) for i in sets}
    assert jaccard.one_per_group(docs).count() == len(set(group.values()))
    assert jaccard.group_similar(empty).count() == 0


def test_mix(docs, empty):
    plan = mixing.plan_mix(docs, block_words=8).collect()
    assert sorted(r["size"] for r in plan) == sorted(len(split(t)) for t in TEXTS)
    assert all(r["taken"] <= 2 * r["size"] for r in plan)
    for source in {r["source"] for r in plan}:
        rows = [r for r in plan if r["source"] == source]
        assert abs(sum(r["taken"] for r in rows) - rows[0]["target"]) <= 0.5
    assert sorted(map(str, plan)) == sorted(map(str, mixing.plan_mix(docs.repartition(3), block_words=8).collect()))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(split(r["text"])) for r in mixed.collect()) == sum(r["taken"] for r in mixing.plan_mix(docs).collect())
    assert mixing.plan_mix(empty).count() == 0


def test_small_sources_reach_their_targets(spark):
    sizes = [1, 3, 15, 63, 64, 65, 70, 127, 129, 300, 1000, 5000]
    rows = [(100 * i + j, sentence(n - n // 2 if j else n // 2, 9), "en", f"s{i:02}", 0, i, "d", "i") for i, n in enumerate(sizes) for j in (0, 1)]
    for seed in range(3):
        plan = mixing.plan_mix(spark.createDataFrame(rows, SCHEMA), seed).collect()
        for i in range(len(sizes)):
            of = [r for r in plan if r["source"] == f"s{i:02}"]
            assert abs(sum(r["taken"] for r in of) - of[0]["target"]) <= 0.5 and sum(r["size"] for r in of) == of[0]["source_size"]


def test_shards_have_their_size_and_draw_their_sources(spark):
    rows = [(i, sentence(40, 9), "en", "abc"[i % 3], 0, i, "d", "i") for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    targets = mixing.source_targets(docs.select("source", F.lit(40).cast("long").alias("size")))
    slots = mixing.block_slots(targets, block_words=8, shard_slots=100).collect()
    drawn = Counter((r["shard"], r["source"]) for r in slots)
    sizes = [sum(drawn[i, s] for s in "abc") for i in range(max(r["shard"] for r in slots) + 1)]
    assert set(sizes[:-1]) == {100} and 0 < sizes[-1] <= 100 and len(sizes) > 20
    assert len({drawn[i, "a"] for i in range(len(sizes) - 1)}) > 5
    mixed = mixing.mixed_shards(docs, shard_slots=3).withColumn("partition", F.spark_partition_id()).collect()
    homes = {r["shard"]: r["partition"] for r in mixed}
    assert len(homes) > 3 and len(set(homes.values())) == len(homes) and all(homes[r["shard"]] == r["partition"] for r in mixed)
    taken = Counter((r["document"]["doc_id"], r["shard"]) for r in mixed)
    planned = mixing.plan_mix(docs, shard_slots=3).collect()
    assert {i for i, _ in taken} == {r["doc_id"] for r in planned if r["taken"]}
    assert set(taken) == {(r["doc_id"], p["shard"]) for r in planned for p in r["parts"]}


@pytest.mark.parametrize("n", [1, 2, 7, 64, 100])
def test_permutation(spark, n):
    size, seed = F.lit(n).cast("long"), F.lit(5).cast("long")
    place = mixing.permuted(F.col("id"), size, seed)
    places = spark.range(n).select(place, mixing.permuted(place, size, seed, inverse=True)).collect()
    assert sorted(p[0] for p in places) == list(range(n)) and [p[1] for p in places] == list(range(n))


def test_packing_round_trip(docs, empty):
    plain = Tokenizer.from_file(tokenizer_path(packing.VOCABULARY))
    want = {i: [*plain.encode(t or "", add_special_tokens=False).ids, packing.END] for i, t in enumerate(TEXTS)}
    rows = packing.pack_documents(docs, tokenizer_path(packing.VOCABULARY), with_ids=True).collect()
    got, sequences = {i: [] for i in want}, {}
    for row in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        assert row["start"] == len(got[row["doc_id"]]) and row["ids_crc32"] == zlib.crc32(np.array(row["ids"], "<u4").tobytes())
        got[row["doc_id"]] += row["ids"]
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["offset"] + row["length"]))
    assert got == want
    for parts in map(sorted, sequences.values()):
        assert parts[0][0] == 0 and parts[-1][1] <= packing.SEQUENCE and all(a[1] == b[0] for a, b in pairwise(parts))
    assert packing.pack_documents(empty, tokenizer_path(packing.VOCABULARY)).count() == 0


def test_sentences_end_at_full_width_marks_and_closing_quotes():
    coder = encoder(tokenizer_path(packing.VOCABULARY))
    for text, sentences in ((" He said \"no.\" (Why?) So it is", 3), ("他说：「好。」然后走了！真的？是", 4), ("été。 oui", 2)):
        (pieces, ids), = coder.pieces([text])
        assert b"".join(pieces).decode() == text and len(packing.document_cuts(pieces, ids)[0]) == sentences


def test_plain_pieces_are_encoded_together():
    coder, random = encoder(tokenizer_path(packing.VOCABULARY)), np.random.default_rng(3)
    # Made-up words of letters, digits and signs in any order.
    made = sorted({str(random.choice(["", " ", "\n"])) + "".join(random.choice(list("abZ09.,-_!>|~{é×÷Àßāǃöñ'<字"), random.integers(1, 9))) for _ in range(3000)})
    assert coder.words is not None and encoder(tokenizer_path(token_files.VOCABULARY)).words is None
    (_, ids), = coder._look_up([[piece.encode() for piece in made]])
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [coder.tokenizer.encode(p, add_special_tokens=False).ids for p in made]


def test_distinct_names_are_in_order():
    random = np.random.default_rng(4)
    for names in (random.integers(0, 1 << 64, 5000, np.uint64), random.integers(0, 900, 5000, np.uint64), np.zeros(0, np.uint64)):
        keys, place = words.distinct(names)
        assert keys.tolist() == sorted(set(names.tolist())) and (keys[place] == names).all()


def test_cuts_are_the_best():
    random = np.random.default_rng(7)
    for _ in range(40):
        cuts = np.cumsum(random.integers(1, 9, 9))
        price = random.integers(0, 5, 9).astype(float)

        def cost(chosen):
            sizes = np.diff([0, *chosen])
            pads = sum(0 if n & (n - 1) == 0 else 16 - n for n in sizes.tolist())
            return pads + sum(price[np.searchsorted(cuts, c)] for c in chosen) if max(sizes) <= 16 else math.inf

        every = [[c for i, c in enumerate(cuts) if i == 8 or mask >> i & 1] for mask in range(256)]
        assert cost(packing.best_cuts(cuts, price, 16)[1:]) == min(map(cost, every))


def test_token_files_round_trip(spark, docs, empty, scratch):
    path = tokenizer_path(token_files.VOCABULARY)
    plain = Tokenizer.from_file(path)
    extra = spark.createDataFrame([(None, "no id", None, None, None, None, None, None)], SCHEMA)
    token_files.write_token_files(docs.union(extra), f"file://{scratch}/tokens", path, 2)
    rows = sorted(token_files.read_token_files(spark, f"file://{scratch}/tokens").collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, *range(len(TEXTS))]
    at = 0
    for row, text in zip(rows, ["no id", *TEXTS]):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    token_files.write_token_files(empty, f"file://{scratch}/none", path, 2)
    assert token_files.read_token_files(spark, f"file://{scratch}/none").count() == 0


def test_licence_rules(docs, empty, spark):
    found = licenses.scan("Licensed under the Apache License, Version 2.0. CC-BY cc by. All rights\nreserved")
    assert found["labels"] == "apache-2.0,cc-by,reserved" and found["base_labels"] == "cc-by,reserved"
    assert (found["n_base"], found["first_word"], found["last_word"], found["score"]) == (3, 8, 12, 0.95)
    inner = licenses.detect(b" gnu lesser general public license version 3 ")
    assert [rule.label for *_, rule in inner] == ["lgpl-3.0"]
    assert all(row["score"] == 0 and row["first_word"] is None for row in licenses.scan_licenses(docs).collect())
    assert licenses.scan_licenses(empty).count() == 0


@pytest.mark.parametrize("notice, label", [
    *((f"SPDX-License-Identifier: {name}", label) for label, names in licenses.IDS.items() for name in names.split()),
    *((f"https://{site}/licenses/{name}", label) for site in ("opensource.org", "spdx.org", "choosealicense.com")
      for label, names in licenses.IDS.items() for name in names.split()),
    ("SPDX-License-Identifier: MIT OR Apache-2.0", "apache-2.0"), ("SPDX-License-Identifier: MIT OR Apache-2.0", "mit"),
    ("Licensed under MIT.", "mit"), ("AGPL v3", "agpl-3.0"), ("GNU Library General Public License", "lgpl"), ("PSF License", "python"),
    ("http://www.apache.org/licenses/LICENSE-2.0", "apache-2.0"), ("http://www.apache.org/licenses/LICENSE-1.1", "apache-1.1"),
    *((f"https://www.gnu.org/licenses/{page}.html", label) for page, label in (
        ("agpl-3.0", "agpl-3.0"), ("old-licenses/lgpl-2.1", "lgpl-2.1"), ("lgpl-3.0", "lgpl-3.0"), ("lgpl", "lgpl"),
        ("old-licenses/gpl-2.0", "gpl-2.0"), ("gpl-3.0", "gpl-3.0"), ("gpl", "gpl-short"), ("fdl-1.3", "fdl"))),
    *((f"https://creativecommons.org/licenses/{name}/4.0/", f"cc-{name}") for name in ("by-nc-nd", "by-nc-sa", "by-nc", "by-nd", "by-sa")),
    ("https://creativecommons.org/licenses/by/4.0/", "cc-by-numbered"), ("https://creativecommons.org/publicdomain/zero/1.0/", "cc0"),
    ("https://creativecommons.org/publicdomain/mark/1.0/", "public-domain"), ("http://mozilla.org/MPL/2.0/", "mpl-2.0"),
    ("http://www.mozilla.org/MPL/1.1/", "mpl-1.1"), ("https://www.eclipse.org/legal/epl-2.0/", "epl"),
    ("http://www.boost.org/LICENSE_1_0.txt", "boost"), ("<https://unlicense.org>", "unlicense"), ("http://www.wtfpl.net/", "wtfpl"),
    ("http://scripts.sil.org/OFL", "ofl"), ("https://opendatacommons.org/licenses/odbl/", "odbl"),
    ("https://opendatacommons.org/licenses/pddl/", "pddl"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and", "mit"),
    ("Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and", "boost"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software, to use", "ofl"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided", "bsd"),
    ("may be used to endorse or promote products derived from this software without specific prior written permission.", "bsd-3-clause"),
    ("Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
     "\"AS IS\" BASIS", "apache-2.0"),
    *((f"This is free software: you can redistribute it and/or modify it under the terms of the GNU {name}General Public License", label)
      for name, label in (("", "gpl-short"), ("Lesser ", "lgpl"), ("Affero ", "agpl-3.0"))),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-2.0"),
    ("In no event will the authors be held liable for any damages arising from the use of this software.", "zlib"),
    ("This is free and unencumbered software released into the public domain.", "unlicense"),
    ("the accompanying materials are made available under the terms of the Eclipse Public License 2.0", "epl"),
    ("PSF is making Python available to Licensee on an \"AS IS\" basis.", "python"),
    ("has waived all copyright and related or neighboring rights to", "cc0"),
])
def test_licence_notices(notice, label):
    found = licenses.scan(f"Some words. {notice} and more")
    assert label in found["labels"].split(",") and found["score"] >= licenses.NAME


#: A name that each licence goes by, one for each keyword.
LICENCE_NAMES = {
    "agpl-3.0": ["GNU Affero General Public License", "AGPL v3"], "lgpl-2.1": ["GNU Lesser General Public License, version 2.1", "LGPL 2.1"],
    "lgpl-3.0": ["GNU Lesser General Public License v3", "LGPLv3"], "lgpl": ["GNU Library General Public License", "LGPL"],
    "gpl-2.0": ["GNU General Public License, version 2"], "gpl-3.0": ["GNU General Public License v3.0"], "gpl-short": ["GNU GPL v2"],
    "fdl": ["GNU Free Documentation License", "GFDL"], "apache-2.0": ["Apache License, Version 2.0"], "apache-1.1": ["Apache Software License 1.1"],
    "mit": ["MIT License"], "bsd-2-clause": ["Simplified BSD License"], "bsd-3-clause": ["3-Clause BSD License"], "bsd": ["BSD-style license"],
    "isc": ["ISC License"], "mpl-1.1": ["Mozilla Public License 1.1"], "mpl-2.0": ["Mozilla Public License, v. 2.0"],
    "epl": ["Eclipse Public License 2.0"], "cddl": ["Common Development and Distribution License", "CDDL"],
    "eupl": ["European Union Public Licence", "EUPL v1.2"], "ms-pl": ["Microsoft Public License"], "artistic": ["Artistic License 2.0"],
    "python": ["Python Software Foundation License", "PSF License"], "boost": ["Boost Software License 1.0"], "zlib": ["zlib/libpng License"],
    "openssl": ["OpenSSL License"], "unlicense": ["Unlicense"], "wtfpl": ["WTFPL"], "ofl": ["SIL Open Font License 1.1"],
    "odbl": ["Open Database License"], "pddl": ["Open Data Commons Public Domain Dedication"], "cc0": ["CC0 1.0 Universal"],
}


def test_licence_names():
    for label, names in LICENCE_NAMES.items():
        assert len(names) == len(licenses.NAMES[label])
        for name in names:
            for notice, least in ((name, licenses.NAME), (f"Released under the {name}.", licenses.GRANT), (f"See the {name} for more details", licenses.FILE)):
                found = licenses.scan(notice)
                assert label in found["labels"].split(",") and found["score"] >= least, notice


def test_scores(docs, empty):
    learned = {i for i in range(len(TEXTS)) if i % 4}
    tokens = {i: [*split(t, lower=True), None] for i, t in enumerate(TEXTS)}
    counts = Counter(w for i in learned for w in tokens[i])
    total = sum(counts.values())
    for i, row in by_id(katz.score_documents(docs, F.col("doc_id") % 4 != 0)).items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[i])
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens[i]), sum(counts[w] > 0 for w in tokens[i]), total)
        assert row["base_score"] == pytest.approx(base) and -math.inf < row["score"] < 0
    assert by_id(katz.score_documents(docs, F.lit(False)))[6]["n_known"] == 0
    assert katz.score_documents(empty, F.lit(True)).count() == 0


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_back_off_word_by_word(docs, order):
    tokens = {i: [*split(t, lower=True), None] for i, t in enumerate(TEXTS)}
    after = [{} for _ in range(order)]

    def histories(words, i):
        return [tuple(([None] * order + words)[order + i - n:order + i]) for n in range(order)]

    for words in (tokens[i] for i in tokens if i % 4):
        for i, word in enumerate(words):
            for n, history in enumerate(histories(words, i)):
                after[n].setdefault(history, Counter())[word] += 1
    seen = [Counter(c for successors in a.values() for c in successors.values()) for a in after]
    factors = [katz.discounts([s[r] for r in range(1, 7)]) for s in seen]
    single = after[0][()]
    unknown = min(0.5, max(seen[0][1], 1) / (single.total() + 1))

    @cache
    def probability(history, word):
        if not history:
            return (1 - unknown) * single[word] / single.total() if single[word] else unknown
        n, found = len(history), after[len(history)].get(history)
        if not found:
            return probability(history[1:], word)
        size = found.total() + 0.5 * (found.total() > 5)
        share = {w: factors[n][min(c, 6)] * c / size for w, c in found.items()}
        return share[word] if word in share else weight(history, sum(share.values())) * probability(history[1:], word)

    @cache
    def weight(history, used):
        return (1 - used) / (1 - sum(probability(history[1:], w) for w in after[len(history)][history]))

    for i, row in by_id(katz.score_documents(docs, F.col("doc_id") % 4 != 0, order)).items():
        want = sum(math.log10(probability(histories(tokens[i], j)[-1], word)) for j, word in enumerate(tokens[i]))
        assert row["score"] == pytest.approx(want)
    for history in [*after[-1]][:50]:
        assert sum(probability(history, word) for word in [*single, "never seen"]) == pytest.approx(1)


def test_successors_of_a_frequent_word_are_counted_apart():
    import pyarrow as pa

    text = " ".join(f"the w{i}" for i in range(2000))
    found = katz.Sequences.of(pa.table({"text": [text], "learned": [True]}), 2)
    follow_the = found.keys[1][np.unique(found.token[1][1:4000:2])]
    assert len(follow_the) == 2000 and np.bincount(bucket_of(follow_the, 20), minlength=20).max() < 200
    # Blocks send one part for the history, and each gets the sum.
    def part(block, freed):
        return {"block": block, "bucket": 0, "keys": pack(np.array([7], np.uint64)), "needed": pack(np.ones(1, np.uint8)),
                "freed": pack(np.array([freed])), "shorter": pack(np.array([0.25]))}

    added = katz._add_parts(pa.Table.from_pylist([part(1, 1.5), part(2, 2.0)]))
    assert [unpack(t, np.float64).tolist() for t in added["totals"].to_pylist()] == [[3.5, 0.5]] * 2


def test_quality_rules(docs, spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = by_id(quality.judge(docs, labels))
    assert [i for i in got if not got[i]["base_failed"]] == [i for i in got if got[i]["kept"]]
    assert got[12]["n_repeat_words"] == 70 and got[12]["base_failed"] and not got[15]["base_failed"] and got[0]["n_words"] == 0
    assert quality.good_documents(empty, labels).count() == 0
    junk = [" ".join(f"{w}$$$" for w in sentence(90, i).split()) for i in range(60)]
    rows = [(i, t, 0) for i, t in enumerate(junk)] + [(60 + i, sentence(90, 200 + i), 1) for i in range(120)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    kept = {r["doc_id"] for r in quality.good_documents(table.drop("quality"), table).collect()}
    assert len(kept & set(range(60))) <= 3 and len(kept) >= 115


def test_languages(spark, empty):
    data = os.environ["TEST_DATA_DIR"] + "/sf0.01/documents.parquet"
    table = spark.read.parquet(data)
    known = language.dictionaries(table.filter("doc_id % 4 != 0"))
    held = table.filter("doc_id % 4 = 0")
    right = held.select("doc_id", "lang").join(language.predict_languages(held, known), "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    assert [language.classify(t, known)[0] for t in (None, "", "123 !")] == ["und"] * 3
    assert language.classify("hello", {})[0] == "und" and language.predict_languages(empty, known).count() == 0


def test_languages_of_long_documents(spark):
    english, other = "the cat sat on the mat and looked at the dog ", "der Hund lag auf dem Boden und sah die Katze an "
    rows = [(i, english * 5, "en") for i in range(3)] + [(9, other * 9000, "de"), (10, other * 400, "de")]
    known = language.dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert set(known) == {"en", "de"} and len(known["de"]) > 50_000
    assert language.classify("die Katze lag auf dem Boden", known)[0] == "de"


def test_sums_of_histories_take_little_room():
    chances = np.random.default_rng(5).random(10_000) * 1e-3
    rounded = np.rint(chances / katz.UNITS[1]) * katz.UNITS[1]
    assert len(pack(rounded)) < 0.75 * len(pack(chances)) and np.abs(rounded - chances).max() < 1e-12
