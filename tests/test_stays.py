"""Stays of stories in the headlines."""

from __future__ import annotations

import datetime as dt
import json
import random

from feedflow.schemas import TOPIC_RECORD
from feedflow.streaming.epoch_tables import write_epoch
from feedflow.streaming.stays import current_stays, fold_spans

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_stays_do_not_depend_on_the_order_of_messages(spark, tmp_path):
    rng = random.Random(1)
    seconds = [0, 3600, 7201, 7201, 7202] + [rng.randrange(200_000) for _ in range(150)]
    records, stories = [], {}
    for n, second in enumerate(seconds):
        url, title = ("u", "same") if n < 5 else (rng.choice(["v", "w", "", None]), rng.choice([None, "a", "b"]))
        value = json.dumps({"title": title, "url": url, "publishedAt": "2026-03-01", "category": "c"}).encode()
        records.append((0, n, START + dt.timedelta(seconds=second), 0, "news", None, value))
        if url:
            stories.setdefault(url, []).append((second, title))
    want = set()
    for url, seen in stories.items():
        stay = []
        for second, title in [*sorted(seen, key=lambda s: s[0]), (10**9, None)]:
            if stay and second - stay[-1][0] > 3600:
                want.add((url, stay[0][0], float(stay[-1][0] - stay[0][0]), len(stay), len({t for _, t in stay if t})))
                stay = []
            stay.append((second, title))
    rng.shuffle(records)
    for epoch in (0, 1, 2, 1):
        write_epoch(fold_spans(spark.createDataFrame(records[epoch::3], TOPIC_RECORD)), str(tmp_path), "spans", epoch)
    got = current_stays(spark, str(tmp_path)).collect()
    assert {(r.url, int((r.entered_at.astimezone(dt.timezone.utc) - START).total_seconds()), r.stay_seconds, r.records, r.titles) for r in got} == want
    assert len(got) == len(want) and ("u", 0, 3600.0, 2, 1) in want and ("u", 7201, 1.0, 3, 1) in want
    assert current_stays(spark, str(tmp_path / "nothing")).count() == 0
