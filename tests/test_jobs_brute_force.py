"""Jobs without reference SQL, checked against brute-force versions on the small tables."""

from collections import Counter, defaultdict

import pytest

from vigistar import model
from vigistar.plans import analytics
from vigistar.plans.warehouse import star_snapshot


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


def test_top_neighbourhoods_against_full_ranking(spark, folder):
    fact = star_snapshot(spark, folder)
    loc = {r["sk_localidade"]: (r["municipio"], r["bairro"])
           for r in fact.read(spark, model.LOCATION.table).collect()}
    counts = defaultdict(Counter)
    for r in fact.read(spark, model.FACT_TABLE).filter("qtd_confirmados = 1").select("fk_localidade").collect():
        m, b = loc[r[0]]
        if model.UNKNOWN not in (m, b):
            counts[m][b] += 1
    got = defaultdict(dict)
    for r in analytics.top_neighbourhoods(spark, folder).collect():
        got[r["municipio"]][r["bairro"]] = r["n"]
    assert set(got) == set(counts)
    for m, c in counts.items():
        kept = got[m]
        assert len(kept) == min(3, len(c))
        assert all(c[b] == n for b, n in kept.items())
        cut = min(kept.values())
        assert all(n <= cut for b, n in c.items() if b not in kept)
