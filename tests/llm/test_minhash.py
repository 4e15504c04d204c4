"""Near copies by signature against comparing all sets with one another."""

import numpy as np
import pytest

from faultline.llm import minhash
from faultline.llm.batches import portions
from faultline.llm.components import components
from faultline.llm.store import documents, stored

SCHEMA = "doc_id long, text string, lang string, digest string, chunks long, root long, file string, id string"


def sets_of(texts, size=3):
    sets = {}
    for doc, text in texts.items():
        words = "".join(c.lower() if c < "\x7f" else c for c in text or "").encode().split()
        sets[doc] = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)} - {()}
    return sets


def groups_of(sets, percent=85):
    """The smallest document that links reach, by comparing all with all."""
    root = {doc: doc for doc in sets}

    def find(doc):
        while root[doc] != doc:
            doc = root[doc]
        return doc

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and min(len(sets[a]), len(sets[b])) * 100 >= percent * max(len(sets[a]), len(sets[b])) \
                    and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {doc: find(doc) for doc in sets}


def varied(seed: int, length: int, changes: int) -> str:
    """One text in many versions: the words are made up, the changed ones are new."""
    words = [f"w{i * 7919 % 1000}" for i in range(length)]
    random = np.random.default_rng(seed)
    for at in random.choice(length, changes, replace=False):
        words[at] = f"new{seed}x{at}"
    return " ".join(words)


def check(docs, texts):
    sets = sets_of(texts)
    groups = groups_of(sets)
    got = {r["doc_id"]: r for r in minhash.group_near_copies(docs).collect()}
    assert {d: (r["n_shingles"], r["component_id"], r["kept"]) for d, r in got.items()} == {
        d: (len(sets[d]), groups[d], groups[d] == d) for d in texts}
    return groups


@pytest.mark.parametrize("crowd", [64, 4])
def test_versions_of_texts(spark, monkeypatch, crowd):
    monkeypatch.setattr(minhash, "CROWD", crowd)
    monkeypatch.setattr(minhash, "BLOCK", 8)
    texts = dict(enumerate([None, "", " \n", "one", "One", "one two", "one  two\n", "one two three", "one two three four"]))
    for family, length in enumerate((40, 90, 300), 1):
        for version in range(24):
            texts[100 * family + version] = varied(version + 50 * family, length, version * length // 700)
    docs = spark.createDataFrame([(d, t, "en", "d", 1, 2, "f", "i") for d, t in texts.items()], SCHEMA)
    groups = check(docs, texts)
    assert 9 < len(set(groups.values())) < len(texts) - 20


def test_all_documents(spark, sf_small):
    docs = documents(spark, sf_small)
    check(docs, {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()})


def test_rows_without_id_and_repeated_rows(spark):
    text = varied(1, 60, 0)
    rows = [(None, text), (None, None), (7, text), (7, text), (3, text + " end"), (9, "other words")]
    got = sorted(map(tuple, minhash.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert got == sorted([(None, 58, None, True), (None, 0, None, True), (7, 58, 3, False), (7, 58, 3, False), (3, 59, 3, True), (9, 1, 9, True)], key=str)


def test_no_rows(spark):
    assert minhash.group_near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_similar_texts_differ_in_few_minima():
    random = np.random.default_rng(5)
    far = 0
    for _ in range(200):
        common, rest = random.integers(0, 2**63, 170, np.uint64), random.integers(0, 2**63, 30, np.uint64)
        names = np.concatenate([common, rest[:15], common, rest[15:]])
        x, y = minhash.signatures(np.repeat([0, 1], 185), names, 2)
        lanes = (x ^ y).view(np.uint16)
        far = max(far, int((lanes != 0).sum()))
    assert 4 < far <= minhash.DISTANCE


def test_components_of_a_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100), (None, 3), (60, 50), (70, 60)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {60: 50, 70: 50}


def test_portions_hold_bounded_text():
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"text": ["aaaa", None, "bb", "c" * 50, "", "dd"]})
    parts = [part["text"].to_pylist() for part in portions([batch], most=6)]
    assert parts == [["aaaa", None, "bb"], ["c" * 50], ["", "dd"]]


def test_files_of_documents_are_not_gathered_in_the_driver(spark, capsys):
    texts = [(i, varied(i // 2, 60, 0)) for i in range(20)]
    nodes = stored(minhash.signed(spark.createDataFrame(texts, "doc_id long, text string")), "signed").withColumnRenamed("doc_id", "id")
    files = minhash.shared_files(nodes)
    files.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert files.select("id").distinct().count() == 20
