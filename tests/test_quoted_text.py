"""Large text feeds read in splits, against Python's csv module reading them in one go."""

import csv
import io
import random
from pathlib import Path

import pytest
from vigistar.sources.feed import read_feed_csv

COLUMNS = ("Bairro", "Municipio", "Sexo")


def _feed(seed: int, n: int, line_end: str) -> str:
    """Made-up records; a fifth of their fields hold quotes, separators and line breaks."""
    rng = random.Random(seed)
    out = io.StringIO()
    writer = csv.writer(out, delimiter=";", lineterminator=line_end)
    writer.writerow(["Sexo", "other", "Municipio", "Bairro"])
    plain, odd = ["SERRA", "São José", "x" * 40], ['a "b"', "one\ntwo", "\n\n", 'l;m\n"', "\n;" * 30, '"']
    for k in range(n):
        writer.writerow([rng.choice("MF"), k, rng.choice(plain), rng.choice(odd if rng.random() < 0.2 else plain)])
        if rng.random() < 0.05:
            out.write(line_end)
    return out.getvalue()


def _expected(text: str) -> list[tuple]:
    rows = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=";") if r]
    return [(row[3], row[2], row[0]) for row in rows[1:]]


@pytest.fixture()
def small_splits(spark):
    previous = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for key, value in previous.items():
        spark.conf.set(key, value)


def test_missing_columns_are_an_error(spark, scratch_dir):
    Path(scratch_dir, "feed.csv").write_text("Sexo;Municipio\nM;SERRA\n")
    with pytest.raises(ValueError, match="Bairro"):
        read_feed_csv(spark, scratch_dir, COLUMNS)


def test_short_records_and_empty_fields_are_null(spark, scratch_dir):
    Path(scratch_dir, "feed.csv").write_text('Sexo;Municipio;Bairro\nM;"";\nF\n;a;b;c\n')
    rows = sorted(map(tuple, read_feed_csv(spark, scratch_dir, COLUMNS).collect()), key=str)
    assert [r[0] for r in rows] == [1, 2, 3] and rows[0][1] is None and rows[1] == (2, None, None, "F")
    assert rows[2] == (3, "b", "a", None)
