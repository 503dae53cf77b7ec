"""Live results over topic records, against plain versions, over several batches and a restart. The messages are made up for the tests."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict

import pytest

from lakeloom.streaming import live_posts

START = dt.datetime(2026, 5, 4, 12)


def records(seed: int, count: int) -> list[tuple]:
    """Records in the order of arrival; some posts come again, at times with other content."""
    rng, out, sent = random.Random(seed), [], []
    at = START
    for offset in range(count):
        at += dt.timedelta(minutes=rng.choice([0, 0, 1, 7, 30]))
        if sent and rng.random() < 0.3:
            post = dict(rng.choice(sent[-9:]))
            if rng.random() < 0.3:
                post |= {"hashTags": ["changed"], "user": "other", "createdAt": post["createdAt"] and post["createdAt"] + 5_000_000}
        else:
            created = int((at - dt.timedelta(minutes=rng.choice([0, 3, 29, 30, 200]))).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
            post = {"id": len(sent), "createdAt": rng.choice([created] * 9 + [None, 10**17]), "user": rng.choice(["ann", "Ann", "bo", None])}
            post["hashTags"] = rng.choice([None, [], ["A", "a", "É"], ["b", None], [f"t{rng.randrange(20)}", "b"]])
            sent.append(post)
        value = rng.choice([json.dumps(post)] * 15 + ["", "{broken", '{"id": "7"}', '{"user": "no id"}'])
        out.append((rng.randrange(3), offset, at, None if offset % 5 else b"key", value.encode()))
    return sorted(out, key=lambda r: (r[2], r[0], r[1]))


def well_formed(rows: list[tuple]) -> list[tuple[dict, tuple]]:
    out = []
    for partition, offset, at, _, value in rows:
        try:
            post = json.loads(value)
        except ValueError:
            continue
        if isinstance(post.get("id"), int):
            out.append((post, (at, partition, offset)))
    return out


def first_posts(rows: list[tuple]) -> list[dict]:
    first: dict = {}
    for post, _ in well_formed(rows):
        first.setdefault(post["id"], post)
    return [p for p in first.values() if p["createdAt"] is not None and p["createdAt"] < 10**15]


def plain_trends(rows):
    hours = defaultdict(Counter)
    for p in first_posts(rows):
        hours[p["createdAt"] // 3_600_000].update({t.lower() for t in p["hashTags"] or [] if t is not None})
    return sorted((h, i, t, n) for h, tags in hours.items() for i, (t, n) in enumerate(sorted(tags.items(), key=lambda x: (-x[1], x[0]))[:10], 1))


def plain_sessions(rows):
    users, out = defaultdict(list), []
    for p in first_posts(rows):
        if p["user"] is not None:
            users[p["user"]].append(p["createdAt"])
    for user, times in users.items():
        times.sort()
        opens = [i for i, t in enumerate(times) if not i or t - times[i - 1] >= 1_800_000]
        out += [(user, times[a], times[b - 1], b - a) for a, b in zip(opens, [*opens[1:], len(times)])]
    return sorted(out)


def plain_redeliveries(rows):
    found = well_formed(rows)
    return sorted((p["id"], *a[1:], *b[1:]) for i, (p, a) in enumerate(found) for q, b in found[i + 1 :] if p["id"] == q["id"] and b[0] - a[0] <= dt.timedelta(hours=1))


def trends(spark, where, tag):
    found = live_posts.hourly_trends(spark, f"{where}/in", f"{where}/store", f"live_{tag}.trends", f"{where}/checkpoint", bytes_per_trigger=1)
    return sorted((int(r.hour.timestamp()) // 3600, r["rank"], r.tag, r.posts) for r in found.collect())


def sessions(spark, where, tag):
    found = live_posts.live_sessions(spark, f"{where}/in", f"{where}/store", f"live_{tag}.sessions", f"{where}/checkpoint", bytes_per_trigger=1)
    millis = lambda t: round(t.timestamp() * 1000)
    return sorted((r.user, millis(r.started), millis(r.ended), r.posts) for r in found.collect())


def redeliveries(spark, where, tag):
    found = live_posts.redelivery_pairs(spark, f"{where}/in", f"{where}/store", f"{where}/checkpoint", f"again_{tag}", bytes_per_trigger=1)
    return sorted((r.id, r.first_partition, r.first_offset, r.partition, r.offset) for r in found.collect())


@pytest.mark.parametrize("live, plain", [(trends, plain_trends), (sessions, plain_sessions), (redeliveries, plain_redeliveries)], ids=lambda f: f.__name__)
def test_live_equals_plain_after_restart(spark, tmp_path, live, plain):
    rows = records(3, 240)
    land = lambda part: spark.createDataFrame(part, live_posts.TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    for start in range(0, 120, 60):
        land(rows[start : start + 60])
    assert live(spark, tmp_path, live.__name__) == plain(rows[:120])
    for start in range(120, 240, 60):
        land(rows[start : start + 60])
    want = plain(rows)
    assert live(spark, tmp_path, live.__name__) == want and want
    # Nothing new has come.
    assert live(spark, tmp_path, live.__name__) == want
