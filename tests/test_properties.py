"""Property tests: cleaning and the brand rollup on generated dirty rows,
compared with a plain-Python statement of the same rules."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from faultline.operators import cleaning, rollups
from faultline.schemas import RAW_SCHEMA, RECORD_COLUMNS

# Small value pools so that ids, brands and categories repeat often.
IDS = st.sampled_from([None, "1", "2", "3", "10"])
TEXT = st.sampled_from([None, "", " ", "a", "A", "a ", "甲", "b"])
DAYS = st.sampled_from([None, "", "2024-01-01", "2024-1-1", "unknown"])
ROW = st.tuples(IDS, TEXT, TEXT, TEXT, TEXT, TEXT, TEXT, DAYS)


def _key(row):
    # Ascending with NULLs last, strings by code point.
    return tuple((v is None, v or "") for v in row[1:])


def clean_in_python(rows):
    valid = [r for r in rows if all(r[i] not in (None, "") for i in (1, 5, 7))]
    best = {}
    for r in valid:
        if r[0] not in best or _key(r) < _key(best[r[0]]):
            best[r[0]] = r
    return sorted(best.values(), key=lambda r: ((r[0] is None, r[0] or ""),) + _key(r))


def brand_profile_in_python(clean):
    out = {}
    for r in clean:
        entry = out.setdefault(r[1], [0, set(), set()])
        entry[0] += 1
        entry[1].add(r[5])
        if r[6] is not None:
            entry[2].add(r[6])
    return sorted((b, n, len(c), len(t)) for b, (n, c, t) in out.items())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=0, max_size=25))
def test_cleaning_matches_rules(spark, rows):
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    clean = cleaning.clean_complaints(df)
    got = sorted((tuple(r) for r in clean.collect()), key=lambda r: ((r[0] is None, r[0] or ""),) + _key(r))
    want = clean_in_python(rows)
    assert got == [tuple(r) for r in want]
    profile = sorted(tuple(r) for r in rollups.brand_profile(clean).collect())
    assert profile == brand_profile_in_python(want)
    assert len(got) == cleaning.clean_complaints(clean).count()
    assert [c for c in clean.columns] == RECORD_COLUMNS


def keyword_regex(keyword: str):
    """The keyword rule as a Python regex: % any run, _ one character, a
    backslash before %, _ or a backslash makes it literal, any other
    backslash is itself literal."""
    import re
    out, i = [], 0
    while i < len(keyword):
        ch = keyword[i]
        if ch == "\\" and i + 1 < len(keyword) and keyword[i + 1] in "%_\\":
            out.append(re.escape(keyword[i + 1]))
            i += 2
            continue
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    return re.compile("".join(out), re.DOTALL)


KEYWORD = st.text(alphabet="aB%_\\x", min_size=1, max_size=5)
FIELD = st.one_of(st.none(), st.text(alphabet="abAB%_\\x\n", max_size=8))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(KEYWORD, st.lists(st.tuples(FIELD, FIELD, FIELD), min_size=1, max_size=12))
def test_keyword_search_matches_rule(spark, keyword, fields):
    from faultline.operators.cases import search_cases
    df = spark.createDataFrame([(i, *f) for i, f in enumerate(fields)],
                               "id long, description string, series string, model string")
    got = sorted(r["id"] for r in search_cases(df, keyword=keyword).collect())
    rx = keyword_regex(keyword.lower())
    want = sorted(i for i, f in enumerate(fields) if any(v is not None and rx.search(v.lower()) for v in f))
    assert got == want
