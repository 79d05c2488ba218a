"""Published weekly counts against a plain simulation, with records landing in different ways."""

import datetime as dt
import random

import pytest

from vigistar.streaming import published_counts
from vigistar.streaming.published_counts import ARRIVAL_SCHEMA, run_published_counts

ARRIVALS = [dt.date(2023, 6, 12) + dt.timedelta(days=d) for d in (0, 7, 14, 21, 35, 36, 60)]


def _records(seed=1, n=400):
    """Made-up records: late ones, future and impossible days, and an arrival without any valid record."""
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        arrival = rng.choice(ARRIVALS)
        day = str(arrival - dt.timedelta(days=rng.choice([0, 1, 3, 9, 20, 45, 300, -4])))
        if arrival == ARRIVALS[3]:
            day = "sem data"
        rows.append((k, arrival, rng.choice([day, day, f" {day}\t", "2023-02-30", None]), rng.choice(["Serra ", "SERRA", "VIANA", None])))
    return sorted(rows, key=lambda r: r[1])


def _expected(records):
    counts, published, result = {}, {}, []
    for arrival in sorted({r[1] for r in records}):
        new = set()
        for _, received, text, place in records:
            try:
                day = dt.date.fromisoformat((text or "").strip())
            except ValueError:
                continue
            if received == arrival and day <= received:
                key = (place or "NÃO INFORMADO").strip().upper(), day - dt.timedelta(days=day.weekday())
                counts[key] = counts.get(key, 0) + 1
                new.add(key)
        weeks = {week for _, week in counts}
        due = {w for w in weeks if w + dt.timedelta(days=20) <= arrival}
        earlier = {w for w in due if any(w + dt.timedelta(days=20) <= a < arrival for a in ARRIVALS)}
        for key, n in counts.items():
            if key[1] in due and (key in new or key[1] not in earlier):
                result.append((*key, arrival, published.get(key, 0), n, key[1] in earlier))
                published[key] = n
    return sorted(result)


def _land(spark, folder, records, name):
    spark.createDataFrame(records, ARRIVAL_SCHEMA).repartition(2).write.parquet(f"{folder}/remessas-{name}.parquet")


@pytest.mark.parametrize("arrivals_together", [1, 3, 7])
def test_counts_do_not_depend_on_batches(spark, scratch_dir, arrivals_together):
    records = _records()
    for k in range(0, len(ARRIVALS), arrivals_together):
        days = ARRIVALS[k:k + arrivals_together]
        _land(spark, scratch_dir, [r for r in records if r[1] in days], f"{k:02}")
        rows = run_published_counts(spark, scratch_dir, f"{scratch_dir}/out")
    assert sorted(map(tuple, rows.collect())) == _expected(records)


def test_a_stopped_batch_and_rewritten_files_change_nothing(spark, scratch_dir, monkeypatch):
    records = _records(2)
    old = [r for r in records if r[1] in ARRIVALS[:4]]
    _land(spark, scratch_dir, old, "a")
    run_published_counts(spark, scratch_dir, f"{scratch_dir}/out")
    _land(spark, scratch_dir, [r for r in records if r not in old], "b")

    class Stopped(published_counts.BatchOutputs):
        def commit(self, session):
            super().commit(session)
            raise RuntimeError("stopped between the commit and the checkpoint")

    with monkeypatch.context() as patch:
        patch.setattr(published_counts, "BatchOutputs", Stopped)
        with pytest.raises(Exception, match="stopped"):
            run_published_counts(spark, scratch_dir, f"{scratch_dir}/out")
    _land(spark, scratch_dir, old, "rewritten")
    rows = run_published_counts(spark, scratch_dir, f"{scratch_dir}/out")
    assert sorted(map(tuple, rows.collect())) == _expected(records)


def test_nothing_arrived(spark, scratch_dir):
    _land(spark, scratch_dir, [], "empty")
    assert run_published_counts(spark, scratch_dir, f"{scratch_dir}/out").count() == 0
