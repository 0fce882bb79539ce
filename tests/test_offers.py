"""Product offers: against popularity on whole tables, and on small invented ledgers."""

from __future__ import annotations

from collections import defaultdict

from tests.conftest import sf_dir
from tests.ledger_rows import ledger_from_csv
from ventana.operators.offers import _purchases, recommend_products
from ventana.sources.tables import read_ledger

HEADER = "id,fecha,cliente,articulo,supercategoria,venta\n"


def _by_customer(rows):
    out = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.posicion):
        out[r.prueba, r.cliente].append(r)
    return out


def test_offers_hit_as_often_as_the_most_bought_products(spark):
    ledger = read_ledger(spark, sf_dir("sf0.1"))
    pairs = _purchases(ledger).collect()
    for trial in (False, True):
        bought, buyers = defaultdict(set), defaultdict(int)
        for r in pairs:
            if trial in r.trials:
                bought[r.cliente].add(r.articulo)
                buyers[r.articulo] += 1
        if not trial:
            found = _by_customer(recommend_products(ledger).collect())
        assert {c for t, c in found if t == trial} == set(bought)
        popular = sorted(buyers, key=lambda a: (-buyers[a], a))
        late = {(r.cliente, r.articulo) for r in pairs if r.late}
        hits = plain = 0
        for c, mine in bought.items():
            rows = found[trial, c]
            names = [r.articulo for r in rows]
            assert len(set(names)) == min(10, len(buyers) - len(mine)) and not mine & set(names)
            assert [r.posicion for r in rows] == list(range(1, len(rows) + 1))
            assert [r.comprado for r in rows] == [(c, a) in late if trial else None for a in names]
            hits += sum((c, a) in late for a in names)
            plain += sum((c, a) in late for a in [a for a in popular if a not in mine][:10])
        assert not trial or plain >= 100 and hits >= 0.95 * plain


def test_own_group_comes_first(spark):
    """Made-up customers: two groups without a common product, the second far larger."""
    lines = [("a", "x1"), ("a ", "x2"), ("A", "x3"), ("b", "x3"), ("b", "x4"), ("c", "x4"), ("c", "x5"), ("lone", "z")]
    lines += [(f"d{k}", f"y{p}") for k in range(9) for p in range(12) if (k + p) % 3]
    text = HEADER + "\n".join(f"{k},2024-01-{k % 28 + 1:02},{c},{a},,5" for k, (c, a) in enumerate(lines))
    text += "\n900,2024-01-01,a,N/A,,5\n901,soon,a,q,,5\n902,2024-01-01,a,r,,-5\n903,2024-01-01,,x1,,5"
    found = _by_customer(recommend_products(ledger_from_csv(spark, text)).collect())
    assert {t for t, _ in found} == {False}  # one month of purchases leaves nothing before the trial
    names = {c: [r.articulo for r in rows] for (_, c), rows in found.items()}
    assert set(names["A"][:2]) == {"x4", "x5"} and len(names["A"]) == 10 and set("xyz") >= {a[0] for a in names["A"]}
    assert set(names["C"][:3]) == {"x1", "x2", "x3"}
    assert set(names["D0"][:4]) == {"y0", "y3", "y6", "y9"} and len(names["LONE"]) == 10
    assert {len(x) for x in names.values()} == {10}


def test_few_products_and_no_rows(spark):
    text = HEADER + "1,2024-01-05,a,x,,5\n2,5/2/2024,a,y,,5\n3,2024-03-05,b,y,,5\n4,2024-04-05,b,x,,5\n5,2024-04-05,a,x,,5"
    rows = recommend_products(ledger_from_csv(spark, text)).collect()
    assert rows == []  # both have both products; before the trial only x had been bought
    assert recommend_products(ledger_from_csv(spark, HEADER)).collect() == []
