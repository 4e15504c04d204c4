"""The manifest against trees built in one piece."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from faultline.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string, at long, size long, group long"


def hashed(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return hashed("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5])


def folded(nodes, siblings):
    """The root over ``nodes``; ``siblings[i]`` gains those on the way up from node i."""
    owners = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 16)
        for start in runs:
            for i in range(start, min(start + 16, len(nodes))):
                for owner in owners[i]:
                    siblings[owner] += nodes[start:i] + nodes[i + 1:start + 16]
        owners = [sum(owners[start:start + 16], []) for start in runs]
        nodes = [hashed(nodes[start:start + 16]) for start in runs]
    return nodes[0]


def expected(rows):
    """leaf, subroot, root and proof of each row, by doc_id."""
    sources, out, proofs = {}, {}, {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])):
        sources.setdefault(row[1], []).append(row)
    subroots = []
    for members in sources.values():
        siblings = [[] for _ in members]
        subroots.append(folded([leaf(row) for row in members], siblings))
        proofs |= {row[0]: way for row, way in zip(members, siblings)}
    above = [[] for _ in subroots]
    root = folded(subroots, above)
    for subroot, way, members in zip(subroots, above, sources.values()):
        out |= {row[0]: (leaf(row), subroot, root, hashed(proofs[row[0]] + way)) for row in members}
    return out


def made_up(sizes):
    rows = []
    for i, size in enumerate(sizes):
        for j in range(size):
            doc = i * 10_000 + (j * 37) % 9973
            rows.append((doc, None if i == 0 else f"s{i}é", None if j % 3 else "en", j if j % 5 else None, ["Text A", "", None, "ünï B"][j % 4], "d", 1, 2, 3))
    return rows


@pytest.mark.parametrize("sizes", [[1], [16], [17], [1, 1, 2, 16, 17, 256, 257], [3] + [1] * 40, [4097, 5]])
def test_manifest(spark, sizes):
    rows = made_up(sizes)
    docs, want = spark.createDataFrame(rows, SCHEMA).repartition(5), expected(rows)
    changed = F.when(F.col("doc_id") % 3 == 0, merkle.leaf_digest(text=F.lower("text")))
    got = merkle.manifest(docs, changed).collect()
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in got} == want
    texts = {row[0]: row[4] for row in rows}
    for r in got:
        same = r["doc_id"] % 3 != 0 or texts[r["doc_id"]] in (None, "")
        assert r["verified"] == same == (r["folded_root"] == r["root"])


def test_folding_a_change_gives_the_root_of_the_changed_table(spark):
    rows = made_up([20, 300])
    new = [row[:4] + ("changed",) + row[5:] if row[0] == rows[150][0] else row for row in rows]
    got = merkle.manifest(spark.createDataFrame(rows, SCHEMA),
                          F.when(F.col("doc_id") == rows[150][0], merkle.leaf_digest(text=F.lit("changed")))).filter("not verified").collect()
    assert [r["folded_root"] for r in got] == [expected(new)[rows[150][0]][2]]


def test_deep_trees(spark):
    """Groups of one level, so that a few hundred rows need several rounds."""
    rows = made_up([300] + [2] * 20)
    got = merkle.manifest(spark.createDataFrame(rows, SCHEMA), levels=1).collect()
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in got} == expected(rows)
    assert all(r["verified"] for r in got)


def test_repeated_rows_nulls_and_no_rows(spark):
    rows = [(None, None, None, None, None), (1, "a", "en", 1, "x"), (1, "a", "en", 1, "x"), (1, "a", "en", 2, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    got = merkle.manifest(docs).collect()
    assert len(got) == 4 and all(r["verified"] for r in got) and len({r["root"] for r in got}) == 1
    assert merkle.manifest(docs.limit(0)).count() == 0
