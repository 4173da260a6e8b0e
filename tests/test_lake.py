"""Landing reader, backfill, lake layout, rerun of an hour range, replay and the stream.

The landing folder is written here from a handful of envelopes made up for the test.
"""

from __future__ import annotations

import glob
import gzip
import json
import os
import shutil
import tempfile
import zlib

import pytest
from lakemask.operators import transports as tr
from lakemask.plans import backfill, lakes, letters, remask
from lakemask.sinks import lake
from lakemask.sources.landing import read_lines
from tests import brute


def envelope(i: int, ts: int, after: str | None = "doc", name: str = "srv-1") -> str:
    # Made-up change events for the test.
    return json.dumps({"schema": None, "payload": {
        "patch": None, "filter": None, "op": "c" if after else "d", "updateDescription": None,
        "after": None if after is None else json.dumps({"_id": {"$oid": f"id{i}"}, "v": after}),
        "source": {"ord": i, "rs": "rs0", "h": None, "txnNumber": None, "stxnid": None, "collection": "c",
                   "version": "1", "lsid": None, "sequence": None, "connector": "mongodb", "name": name,
                   "tord": None, "ts_ms": ts, "snapshot": "false", "db": "d"},
        "ts_ms": ts + 5, "transaction": None}})


HOUR = 3_600_000
T0 = 1772323200000  # 2026-03-01T00:00:00Z


def build(root: str) -> dict[str, list[str]]:
    files = {
        "landing/a/plain.json": ["﻿" + envelope(1, T0), envelope(2, T0 + HOUR, after="é" * 5000), "",
                                  envelope(3, T0 + 2 * HOUR, after=None)],
        "landing/a/deep/nest/packed.json.gz": [envelope(4, T0), "{'single': 1}", envelope(5, T0 + 3 * HOUR)],
        "landing/b/zipped.json.deflate": [envelope(6, T0 + HOUR), envelope(6, T0 + HOUR)],
        "landing/b/crlf.json": [envelope(7, T0 + 26 * HOUR) + "\r", envelope(8, T0 + 50 * HOUR) + "\r"],
        "landing/_tmp/hidden.json": [envelope(9, T0)],
        "landing/b/.inprogress.json": [envelope(10, T0)],
        "landing/b/tail.json": [envelope(11, T0), "   "],
    }
    for rel, lines in files.items():
        data = "".join(line + "\n" for line in lines).encode("utf-8")
        if rel.endswith(".gz"):
            data = gzip.compress(data)
        elif rel.endswith(".deflate"):
            data = zlib.compress(data)
        full = os.path.join(root, rel)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as fh:
            fh.write(data)
    return files


def visible(files):
    return {p: ls for p, ls in files.items() if not any(c.startswith((".", "_")) for c in p.split("/"))}


def test_reader_lines_and_numbers(spark):
    root = tempfile.mkdtemp(prefix="run-landing-")
    files = build(root)
    got = sorted((r.path, r.line_no, r.line) for r in read_lines(spark, root).collect())
    want = sorted((p, i + 1, brute.clean(line)) for p, ls in visible(files).items() for i, line in enumerate(ls))
    assert got == want


def test_backfill_lake_layout_and_contents(spark):
    work = tempfile.mkdtemp(prefix="run-backfill-")
    root = os.path.join(work, "in")
    files = build(root)
    out = backfill.Outputs(*(os.path.join(work, n) for n in ("lake", "rejects", "dead", "audit")))
    backfill.run_backfill(spark, root, out, tr.LocalTokenizer(), "http://svc.invalid/", on_error="quarantine")
    lines = [(p, i + 1, line) for p, ls in visible(files).items() for i, line in enumerate(ls)]
    accepted = [json.loads(brute.clean(line)) for _, _, line in lines if brute.reason(line) is None]
    rows = lake.lake_rows(lake.read_lake(spark, out.lake)).collect()
    assert len(rows) == len(accepted) == 10
    for r in rows:
        assert r.after is None or r.after.startswith("tok_")
        assert (r.year, r.month) == ("2026", "03") and len(r.hour) == 2 and len(r.day) == 2
    want_after = sorted((brute.integer(e["payload"]["source"]["ord"]),
                         None if e["payload"]["after"] is None else
                         "tok_" + __import__("hashlib").sha256(e["payload"]["after"].encode()).hexdigest())
                        for e in accepted)
    assert sorted((r.ord, r.after) for r in rows) == want_after
    for f in glob.glob(os.path.join(out.lake, "year=*/month=*/day=*/hour=*/*")):
        if os.path.basename(f).startswith(("_", ".")):
            continue
        assert f.endswith(".json.gz")
        text = gzip.decompress(open(f, "rb").read()).decode()
        assert text.endswith("\n") and all(json.loads(x) for x in text.splitlines())
        for rec in map(json.loads, text.splitlines()):
            assert set(rec["payload"]) == brute.PAYLOAD and "schema" in rec
    rejects = backfill.read_rejects(spark, out.rejects).collect()
    assert sorted(r.reason for r in rejects) == ["blank_line", "blank_line", "malformed_json"]
    assert lakes.reconcile(spark, root, out.lake).filter("missing > 0 or extra > 0").count() == 0


def test_hour_range_rerun_replaces_only_its_buckets(spark):
    work = tempfile.mkdtemp(prefix="run-rerun-")
    root = os.path.join(work, "in")
    build(root)
    out = backfill.Outputs(*(os.path.join(work, n) for n in ("lake", "rejects", "dead", "audit")))
    backfill.run_backfill(spark, root, out, tr.LocalTokenizer(), "http://svc.invalid/", on_error="quarantine")
    before = {f: os.path.getmtime(f) for f in glob.glob(os.path.join(out.lake, "year=2026/month=03/day=0[23]/*/*.gz"))}
    target = glob.glob(os.path.join(out.lake, "year=2026/month=03/day=01/hour=01/*.json.gz"))
    os.remove(target[0])
    lakes.rerun_hours(spark, root, out, tr.LocalTokenizer(), "http://svc.invalid/",
                      "2026-03-01T00:00:00Z", "2026-03-02T00:00:00Z")
    after = {f: os.path.getmtime(f) for f in glob.glob(os.path.join(out.lake, "year=2026/month=03/day=0[23]/*/*.gz"))}
    assert before == after
    assert lakes.reconcile(spark, root, out.lake).filter("missing > 0 or extra > 0").count() == 0


def test_compaction_file_counts(spark):
    work = tempfile.mkdtemp(prefix="run-compact-")
    root = os.path.join(work, "in")
    build(root)
    out = backfill.Outputs(*(os.path.join(work, n) for n in ("lake", "rejects", "dead", "audit")))
    backfill.run_backfill(spark, root, out, tr.LocalTokenizer(), "http://svc.invalid/", max_records_per_file=1,
                          on_error="quarantine")
    new = os.path.join(work, "compacted")
    lakes.compact(spark, out.lake, new, cutoff="2026-03-02T00:00:00Z", records_per_file=2)
    prof = {r.bucket: r for r in lakes.file_profile(spark, new).collect()}
    old = {r.bucket: r for r in lakes.file_profile(spark, out.lake).collect()}
    assert set(prof) == {b for b in old if b.startswith("year=2026/month=03/day=01/")}
    for b, r in prof.items():
        assert r.rows == old[b].rows and r.files == -(-r.rows // 2)


def test_line_numbers_across_splits_and_batches(spark):
    # Large plain files are cut into several splits, and splits into several Arrow batches.
    root = tempfile.mkdtemp(prefix="run-split-")
    big = [envelope(i, T0 + i) for i in range(1, 3001)]
    os.makedirs(os.path.join(root, "landing"))
    with open(os.path.join(root, "landing", "big.json"), "w") as fh:
        fh.write("".join(line + "\n" for line in big))
    with open(os.path.join(root, "landing", "small.json"), "w") as fh:
        fh.write("".join(line + "\n" for line in big[:5]))
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes",
                                          "spark.sql.execution.arrow.maxRecordsPerBatch")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    spark.conf.set("spark.sql.files.openCostInBytes", "4096")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    try:
        df = read_lines(spark, root)
        assert df.rdd.getNumPartitions() > 3
        got = sorted((r.path, r.line_no, r.line) for r in df.collect())
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    want = sorted([("landing/big.json", i + 1, line) for i, line in enumerate(big)]
                  + [("landing/small.json", i + 1, line) for i, line in enumerate(big[:5])])
    assert got == want


def test_plans_one_python_stage_and_rebalanced_lake(spark):
    from pyspark.sql import functions as F

    from lakemask.functions import envelope
    from lakemask.operators.enrich import enrich

    root = tempfile.mkdtemp(prefix="run-plan-")
    build(root)
    rows = envelope.bind(backfill.validated(read_lines(spark, root)))
    ok = F.col("reason").isNull()
    enriched = enrich(rows, F.when(ok, F.col("payload.after")), "http://svc.invalid/", tr.LocalTokenizer(),
                      send=ok & F.col("payload.after").isNotNull())
    plan = enriched._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow run(") == 1 and plan.count("MapInArrow _number_runs(") == 1
    records = lake.lake_records(backfill.lake_ready(enriched.filter(ok))).hint("rebalance", *lake.BUCKETS)
    assert "RebalancePartitions" in records._jdf.queryExecution().optimizedPlan().toString()


def test_small_files_cut_into_splits_keep_their_numbers(spark):
    # Splits smaller than the cost of opening a file cut even small files.
    root = tempfile.mkdtemp(prefix="run-small-")
    lines = [f"line {i}" for i in range(1000)]
    with open(os.path.join(root, "a.json"), "w") as fh:
        fh.write("".join(line + "\n" for line in lines))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        got = sorted((r.line_no, r.line) for r in read_lines(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(i + 1, line) for i, line in enumerate(lines)]


def test_root_as_uri_below_a_hidden_folder(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="run-uri-"), "_wk", "in +1")
    os.makedirs(root)
    with open(os.path.join(root, "a.json"), "w", encoding="utf-8") as fh:
        fh.write("﻿first\n﻿second\r\n")
    want = [("a.json", 1, "first"), ("a.json", 2, "﻿second")]
    for path in (root, "file://" + root, "file:" + root + "/"):
        assert sorted(map(tuple, read_lines(spark, path).collect())) == want


def with_documents(files) -> int:
    return sum(1 for ls in visible(files).values() for line in ls
               if brute.reason(line) is None and json.loads(brute.clean(line))["payload"]["after"] is not None)


@pytest.fixture
def two_lines(tmp_path):
    """A landing folder with two envelopes of one hour, and outputs for it."""
    root = str(tmp_path / "in")
    os.makedirs(root)
    with open(os.path.join(root, "a.json"), "w") as fh:
        fh.write("".join(envelope(i, T0 + i) + "\n" for i in (1, 2)))
    return root, backfill.Outputs(*(str(tmp_path / n) for n in ("lake", "rejects", "dead", "audit")))


URL = "http://svc.invalid/"
FIRST_HOUR = ("2026-03-01T00:00:00Z", "2026-03-01T01:00:00Z")


def _refuse_second(resource, request, timeout):
    return tr.Response(400, "refused") if request.context["line_no"] == 2 else tr.tokenize_text(request.body)


REFUSE_SECOND = tr.FunctionTransport(call=_refuse_second)


def _counts(spark, out) -> tuple[int, int]:
    return lake.read_lake(spark, out.lake).count(), letters.read(spark, out.dead_letters).count()


def test_a_good_rerun_takes_over_the_dead_letters_of_its_hours(spark, two_lines):
    root, out = two_lines
    backfill.run_backfill(spark, root, out, REFUSE_SECOND, URL, on_error="quarantine")
    assert _counts(spark, out) == (1, 1)
    lakes.rerun_hours(spark, root, out, tr.LocalTokenizer(), URL, *FIRST_HOUR)
    assert _counts(spark, out) == (2, 0)
    assert letters.replay(spark, out.lake, out.dead_letters, tr.LocalTokenizer(), URL) == 0
    assert _counts(spark, out) == (2, 0)


def test_a_failing_rerun_after_a_replay_keeps_the_row_as_a_dead_letter(spark, two_lines):
    root, out = two_lines
    backfill.run_backfill(spark, root, out, REFUSE_SECOND, URL, on_error="quarantine")
    assert letters.replay(spark, out.lake, out.dead_letters, tr.LocalTokenizer(), URL) == 1
    assert _counts(spark, out) == (2, 0)
    lakes.rerun_hours(spark, root, out, REFUSE_SECOND, URL, *FIRST_HOUR)
    assert _counts(spark, out) == (1, 1)
    assert letters.replay(spark, out.lake, out.dead_letters, tr.LocalTokenizer(), URL) == 1
    assert _counts(spark, out) == (2, 0)


def test_a_killed_replay_doubles_and_loses_nothing(spark, two_lines, monkeypatch):
    root, out = two_lines
    refuse = tr.FunctionTransport(call=lambda resource, request, timeout: tr.Response(400, "refused"))
    backfill.run_backfill(spark, root, out, refuse, URL, on_error="quarantine")
    assert letters.read(spark, out.dead_letters).count() == 2

    def kill(*args):
        raise RuntimeError("killed")

    args = (spark, out.lake, out.dead_letters, REFUSE_SECOND, URL)
    with pytest.raises(RuntimeError, match="killed"):
        letters.replay(*args, on_written=kill)
    assert _counts(spark, out) == (1, 2)  # the record is there, its letter not yet gone
    with monkeypatch.context() as at_the_end:
        at_the_end.setattr(letters, "_keep", kill)
        with pytest.raises(RuntimeError, match="killed"):
            letters.replay(*args)
    letters.replay(*args)
    assert _counts(spark, out) == (1, 1)
    with monkeypatch.context() as before_moving:
        before_moving.setattr(lake, "publish", kill)
        with pytest.raises(RuntimeError, match="killed"):
            letters.replay(*args[:3], tr.LocalTokenizer(), URL)
    # A rerun of the hour first completes what the replay left.
    lakes.rerun_hours(spark, root, out, tr.LocalTokenizer(), URL, *FIRST_HOUR)
    assert _counts(spark, out) == (2, 0)
    files = glob.glob(os.path.join(out.dead_letters, "**", "*"), recursive=True)
    assert not any("$oid" in gzip.open(f, "rt").read() for f in files if f.endswith(".gz"))


def test_a_rerun_leaves_no_stray_files_in_hours_without_input(spark, two_lines):
    root, out = two_lines
    backfill.run_backfill(spark, root, out, tr.LocalTokenizer(), URL, on_error="quarantine")
    stray = os.path.join(out.lake, "year=2026/month=02/day=27/hour=05/part-stray.json.gz")
    outside = os.path.join(out.lake, "year=2026/month=02/day=26/hour=05/part-outside.json.gz")
    for copy in (stray, outside):
        os.makedirs(os.path.dirname(copy))
        shutil.copy(glob.glob(os.path.join(out.lake, "year=*/month=*/day=*/hour=*/part-0*.json.gz"))[0], copy)
    lakes.rerun_hours(spark, root, out, tr.LocalTokenizer(), URL, "2026-02-27T00:00:00Z", FIRST_HOUR[1])
    assert not os.path.exists(stray) and os.path.exists(outside)
    assert _counts(spark, out)[0] > 2  # those of the bucket outside the range are still there


def test_patches_are_masked_in_place_whenever_the_job_is_killed(spark, tmp_path):
    secret = ["plain", "tok_" + "a" * 64, "tok_" + "a" * 64 + "\n", None]
    fields = [{"updatedFields": "text", "removedFields": None, "n": 1}, {"updatedFields": {"a": 1}}, {"other": "text"}, None, "text"]
    lines = []
    for i, (patch, description) in enumerate((p, d) for p in secret for d in fields):
        change = json.loads(envelope(i, T0 + i % 3 * HOUR))
        change["payload"] |= {"patch": patch, "updateDescription": description}
        lines.append(json.dumps(change))
    untouched = envelope(99, T0 + 9 * HOUR)
    os.makedirs(tmp_path / "in")
    (tmp_path / "in" / "a.json").write_text("\n".join([*lines, lines[0], untouched]) + "\n")
    out = backfill.Outputs(*(str(tmp_path / n) for n in ("lake", "rejects", "dead")))
    backfill.run_backfill(spark, str(tmp_path / "in"), out, tr.LocalTokenizer(), URL)

    def rows():
        found = lake.read_lake(spark, out.lake).selectExpr(
            "payload.source.ord", "hour", "payload.patch", "to_json(payload.updateDescription) AS d", "payload.after").collect()
        return sorted(map(tuple, found), key=str)

    def token(text):
        return text if text is None or text == secret[1] else tr.tokenize_text(text)

    def description(d):
        parsed = json.loads(d) if d else None
        if isinstance(parsed, dict) and "updatedFields" in parsed:
            parsed["updatedFields"] = token(parsed["updatedFields"]) if isinstance(parsed["updatedFields"], str) else None
        return parsed

    expected = [(o, h, token(p), description(d), a) for o, h, p, d, a in rows()]
    files = set(glob.glob(f"{out.lake}/**/hour=09/*.gz", recursive=True))

    def kill():
        raise RuntimeError("killed")

    for _ in range(2):
        with pytest.raises(RuntimeError, match="killed"):
            remask.remask(spark, out.lake, tr.LocalTokenizer(), URL, on_ready=kill)
    remask.remask(spark, out.lake, tr.LocalTokenizer(), URL)
    assert sorted(str((*r[:3], json.loads(r[3]) if r[3] else None, r[4])) for r in rows()) == sorted(map(str, expected))
    after = set(glob.glob(f"{out.lake}/**/*.gz", recursive=True))
    remask.remask(spark, out.lake, tr.LocalTokenizer(), URL)
    assert files < after == set(glob.glob(f"{out.lake}/**/*.gz", recursive=True))
