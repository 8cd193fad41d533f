import datetime as dt

from biorecords.operators.dedup import dedup_by_id, duplicate_audit, latest_by_id, quarantine

T0 = dt.datetime(2026, 1, 1)


def d(n):
    return T0 + dt.timedelta(days=n)


def _rows():
    return [
        ("7", "a", None, d(2)),
        ("7", "a", None, d(1)),      # identical copy, earlier
        ("007", "a", None, d(1)),    # differs from "7"
        ("x", "a", None, d(1)),
        ("x", None, "a", d(2)),      # ('a', NULL) vs (NULL, 'a') is a conflict
        (None, "n", "n", d(1)),
        ("  ", "b", "b", d(1)),  # only white space
        ("solo", "s", None, d(3)),
    ]


def _df(spark):
    return spark.createDataFrame(_rows(), "id string, a string, b string, ingested_at timestamp")


def _copy_order(r):
    return tuple((v is not None, v or "") for v in r[1:3]), r[3]


def _brute(policy):
    groups = {}
    for r in _rows():
        if r[0] is None or r[0].strip() == "":
            continue
        groups.setdefault(r[0], []).append(r)
    out = {}
    for k, rs in groups.items():
        terms = {r[1:3] for r in rs}
        if policy == "drop_all" and len(rs) > 1:
            continue
        if policy == "drop_conflicts" and len(terms) > 1:
            continue
        out[k] = min(rs, key=_copy_order)
    return out


def test_policies_match_brute_force(spark):
    for policy in ("drop_conflicts", "keep_one", "drop_all"):
        got = {r["id"]: tuple(r) for r in dedup_by_id(_df(spark), policy).collect()}
        assert got == _brute(policy), policy


def test_same_result_after_repartition(spark):
    a = sorted(map(tuple, dedup_by_id(_df(spark)).collect()))
    b = sorted(map(tuple, dedup_by_id(_df(spark).repartition(5)).collect()))
    assert a == b


def test_latest_and_audit(spark):
    latest = {r["id"]: r for r in latest_by_id(_df(spark)).collect()}
    assert latest["7"]["ingested_at"] == T0 + dt.timedelta(days=2)
    assert latest["x"]["a"] is None
    audit = {r["id"]: r for r in duplicate_audit(_df(spark)).collect()}
    assert set(audit) == {"7", "x"}
    assert audit["7"]["verdict"] == "IDENTICAL" and audit["7"]["differing_terms"] == []
    assert audit["x"]["verdict"] == "CONFLICT" and audit["x"]["differing_terms"] == ["a", "b"]


def test_quarantine_accounts_for_every_row(spark):
    df = _df(spark)
    q = quarantine(df)
    kept = dedup_by_id(df).count()
    assert kept + q.count() == df.count()
    reasons = sorted(r["reason"] for r in q.collect())
    assert reasons == ["BLANK_ID", "BLANK_ID", "CONFLICT", "CONFLICT", "COPY"]
