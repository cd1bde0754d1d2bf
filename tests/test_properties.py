"""Operators against plain-Python versions on generated rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmart.functions import normalize_label
from starmart.operators import dedupe_keep_first, duplicate_count, with_row_key

# Unicode White_Space characters, the set trimmed from label edges.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0 " + "".join(map(chr, range(0x2000, 0x200B))) + "    　"
LETTERS = "abcXYZ_éÇã "

labels = st.lists(
    st.sampled_from(list(LETTERS + WHITE_SPACE) + ["nan", "None", "NaN"]), max_size=6
).map("".join)
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_normalize(v):
    if v is None:
        return None
    s = v.strip(WHITE_SPACE).lower()
    return None if s in ("", "nan", "none") else s


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), labels), min_size=1, max_size=60))
def test_normalize_label_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(normalize_label("v")).collect()]
    assert got == [python_normalize(v) for v in values]


rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.sampled_from(["k1", "k2", "k3"])),
        st.one_of(st.none(), st.integers(0, 3)),
        st.one_of(st.none(), st.sampled_from(["a", "b"])),
    ),
    min_size=1,
    max_size=40,
)


def first_nulls_last(group):
    """The row a keep-first de-duplication keeps: smallest non-key values, NULLs last."""

    def order(r):
        _, n, t = r
        return (n is None, n or 0, t is None, t or "")

    return min(group, key=order)


@SETTINGS
@given(data=rows)
def test_dedupe_and_duplicate_count_match_python(spark, data):
    df = spark.createDataFrame(data, "k string, n int, t string")
    groups = {}
    for r in data:
        groups.setdefault(r[0], []).append(r)
    want = sorted((first_nulls_last(g) for g in groups.values()), key=repr)
    got = sorted((tuple(r) for r in dedupe_keep_first(df, ["k"]).collect()), key=repr)
    assert got == want
    assert duplicate_count(df, ["k"]).first()[0] == len(data) - len(groups)


@SETTINGS
@given(data=rows)
def test_row_key_follows_python_sort(spark, data):
    df = spark.createDataFrame(data, "k string, n int, t string")
    keyed = [tuple(r) for r in with_row_key(df, "key", ["k", "n", "t"]).orderBy("key").collect()]
    assert [r[0] for r in keyed] == list(range(1, len(data) + 1))

    def order(r):
        return tuple((v is None, v if v is not None else 0) for v in r)

    assert [r[1:] for r in keyed] == sorted(data, key=order)
