"""Feed parsing and audits against a plain-Python reading of the same messages."""

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from citeflow.operators import feed as Fd
from citeflow.schema import MESSAGE_SCHEMA, RECORD_FIELDS
from citeflow.sources import messages as M
from tests.conftest import rows

STRING_FIELDS = {"title", "creation_date", "abstract"}
STRING_LISTS = {"co-authors", "free_keywords", "standardized_keywords"}
LONG_LISTS = {"references", "citations"}


def _is_long(v):
    return isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63


def typed(key, v):
    """The column value Python assigns to one JSON field, or None."""
    if key == "recid":
        return v if _is_long(v) else None
    if key in STRING_FIELDS:
        return v if isinstance(v, str) else None
    if key == "authors":
        if isinstance(v, str):
            return [v]
        return v if isinstance(v, list) and all(e is None or isinstance(e, str) for e in v) else None
    if key in STRING_LISTS:
        return v if isinstance(v, list) and all(e is None or isinstance(e, str) for e in v) else None
    if key in LONG_LISTS:
        return v if isinstance(v, list) and all(e is None or _is_long(e) for e in v) else None
    raise KeyError(key)


def parse(value):
    if value is None:
        return None
    try:
        doc = json.loads(value)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    keys = ["recid", "title", "authors", "co-authors", "references", "citations", "creation_date", "abstract",
            "free_keywords", "standardized_keywords"]
    return {("co_authors" if k == "co-authors" else k): typed(k, doc.get(k)) for k in keys}


@pytest.fixture(scope="module")
def messages(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/record_messages.parquet")


@pytest.fixture(scope="module")
def local(messages):
    return [r.asDict() for r in messages.collect()]


def _key(v):
    return repr(v)


def test_read_publication_messages(messages, local):
    got = sorted((tuple(r) for r in M.read_publication_messages(messages).collect()), key=_key)
    want = []
    for m in local:
        rec = parse(m["value"])
        if rec is not None:
            want.append((m["topic"], m["kafka_offset"], *[rec[f] for f in RECORD_FIELDS]))
    assert got == sorted(want, key=_key)


def test_malformed_messages(messages, local):
    got = rows(M.malformed_messages(messages), "topic", "kafka_partition", "kafka_offset", "reason")
    want = []
    for m in local:
        rec = parse(m["value"])
        if rec is None:
            want.append((m["topic"], m["kafka_partition"], m["kafka_offset"], "unreadable"))
        elif any(v is None for v in rec.values()):
            want.append((m["topic"], m["kafka_partition"], m["kafka_offset"], "incomplete"))
    assert got == sorted(want)


def test_topic_hour_audit(messages, local):
    got = {(r.topic, r.hour.replace(tzinfo=None)): (r.n_messages, r.n_unreadable, r.n_distinct_values, r.n_late)
           for r in Fd.topic_hour_audit(messages).collect()}
    groups = defaultdict(list)
    for m in local:
        groups[(m["topic"], m["kafka_partition"])].append(m)
    late = set()
    for ms in groups.values():
        ms.sort(key=lambda m: m["kafka_offset"])
        top = None
        for m in ms:
            if top is not None and m["ts"] < top:
                late.add((m["topic"], m["kafka_partition"], m["kafka_offset"]))
            top = m["ts"] if top is None else max(top, m["ts"])
    want = defaultdict(lambda: [0, 0, set(), 0])
    for m in local:
        hour = m["ts"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
        w = want[(m["topic"], hour)]
        w[0] += 1
        w[1] += parse(m["value"]) is None
        if m["value"] is not None:
            w[2].add(m["value"])
        w[3] += (m["topic"], m["kafka_partition"], m["kafka_offset"]) in late
    assert got == {k: (a, b, len(c), d) for k, (a, b, c, d) in want.items()}


def test_latest_record_versions(messages, local):
    got = {r.recid: (r.kafka_offset, r.topic, r.n_copies) for r in Fd.latest_record_versions(messages).collect()}
    best, copies = {}, defaultdict(int)
    for m in local:
        rec = parse(m["value"])
        if rec is None or rec["recid"] is None:
            continue
        key = (m["ts"], m["kafka_offset"], m["topic"], m["kafka_partition"])
        copies[rec["recid"]] += 1
        if rec["recid"] not in best or key > best[rec["recid"]][0]:
            best[rec["recid"]] = (key, m)
    want = {rid: (m["kafka_offset"], m["topic"], copies[rid]) for rid, (_, m) in best.items()}
    assert got == want


def test_both_author_shapes_and_a_bad_line(spark):
    # Made-up feed lines: one bare-string author, one array, one truncated line.
    import datetime as dt

    base = '"title": "t", "co-authors": [], "references": [], "citations": [], "creation_date": "1999", "abstract": "", "free_keywords": [], "standardized_keywords": []'
    values = [
        '{"recid": 1, "authors": "123", ' + base + "}",
        '{"recid": 2, "authors": ["A, b"], ' + base + "}",
        '{"recid": 3, "authors": ["C, d"], "title": ',
    ]
    ts = dt.datetime(2016, 1, 18, 0, 0)
    msgs = spark.createDataFrame([("t", 0, i, ts, v) for i, v in enumerate(values)], MESSAGE_SCHEMA)
    got = rows(M.complete_records(msgs), "recid", "authors")
    assert got == [(1, ["123"]), (2, ["A, b"])]
    assert rows(M.malformed_messages(msgs), "kafka_offset", "reason") == [(2, "unreadable")]


def test_merge_keeps_unseen_ids_and_takes_newest(spark, odd_dir, messages):
    corpus = spark.read.parquet(f"{odd_dir}/publications.parquet")
    merged = Fd.merge_feed_into_corpus(corpus, messages)
    feed_ids = {r.recid for r in Fd.latest_complete_records(messages).select("recid").collect()}
    kept = corpus.where(~F.col("recid").isin(list(feed_ids))).count()
    assert merged.count() == kept + len(feed_ids)
    again = Fd.merge_feed_into_corpus(merged, messages)
    assert sorted(map(_key, again.collect())) == sorted(map(_key, merged.collect()))
