"""Customer identities, baskets and what followed predictions, on invented lines."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

from tests.conftest import sf_dir
from tests.ledger_rows import ledger_from_csv
from ventana.operators import baskets, identity, retention
from ventana.operators.components import connected_components
from ventana.operators.customers import acquisition_momentum_stats
from ventana.sources.tables import read_ledger


def _identities(lines):
    """(cliente, codigo) -> (lines, smallest id, most frequent name) by merging sets."""
    def keys(name, code):
        name, code = (name or "").strip(" "), (code or "").strip(" ")
        return [("n", " ".join(x for x in name.lower().split(" ") if x))] * bool(name) + [("c", code)] * bool(code)

    root = {}

    def top(x):
        while root.setdefault(x, x) != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for _, name, code in lines:
        found = keys(name, code)
        for other in found[1:]:
            root[top(other)] = top(found[0])
    ids, names, counts = {}, defaultdict(Counter), Counter()
    for k, name, code in lines:
        if found := keys(name, code):
            t = top(found[0])
            ids[t] = min(k, ids.get(t, k))
            counts[name, code] += 1
            if (name or "").strip(" "):
                names[t][name.strip(" ")] += 1
    best = {t: min(c, key=lambda x: (-c[x], x.encode())) for t, c in names.items()}
    return {(n, c, k, ids[top(keys(n, c)[0])], best.get(top(keys(n, c)[0]))) for (n, c), k in counts.items()}


def test_chain_of_a_thousand_links_is_one_customer(spark):
    # Customer k shares a code with the next one, under names that are all different.
    lines = [(k + 5, f"Cliente {k}", str((k + 1) // 2)) if k % 2 else (k + 5, f"Cliente {k // 2 * 2 + 1}", str(k // 2 + 1)) for k in range(1000)]
    lines += [(5000, "solo", None), (5001, " SOLO ", "x"), (5002, None, "x "), (5003, " ", None), (5004, None, None)]
    rows = identity.customer_identity_map(spark.createDataFrame(lines, "id long, cliente string, codigo string")).collect()
    assert {tuple(r) for r in rows} == _identities(lines) and len(rows) == len(_identities(lines))


def test_identities_of_the_stored_ledger(spark):
    for scale in ("odd", "sf0.01"):
        ledger = read_ledger(spark, sf_dir(scale))
        rows = identity.customer_identity_map(ledger).collect()
        expected = _identities([tuple(r) for r in ledger.select("id", "cliente", "codigo").collect()])
        assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)


def test_components_of_no_links(spark):
    assert connected_components(spark.createDataFrame([(1, 1)], "a long, b long")).collect() == []


def test_large_invoices_are_paired_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(baskets, "INVOICE_BLOCK", 7)
    sold = {"F1": [f"P{k}" for k in range(40)], "F2": ["P1", "P2", "é"], "F3": ["P2"], "F4": ["é", "P39"]}
    lines = [(n, f, p, 5) for n, (f, p) in enumerate((f, p) for f, products in sold.items() for p in products * 2)]
    lines += [(900, "F3", "N/A", 5), (901, "F3", "P3", -1), (902, " ", "P3", 5), (903, "F3", None, 5)]
    table = spark.createDataFrame(lines, "id long, factura string, articulo string, venta int")
    pairs = Counter(pair for products in sold.values() for pair in combinations(sorted(products), 2))
    count = Counter(p for products in sold.values() for p in products)
    want = {(a, b, count[a], count[b], n, n / count[a], n / count[b], n * 4 / (count[a] * count[b])) for (a, b), n in pairs.items()}
    rows = baskets.products_bought_together(table).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)


def test_outcomes_count_products_first_bought_after_the_request(spark):
    ledger = ledger_from_csv(spark, """
id,cliente,articulo,venta,fecha
1,Alfa,Resina,10,2024-01-05
2, ALFA ,Resina,10,2024-03-01
3,alfa,Aceite,10,15/02/2024
4,Alfa,Brocha,10,2024-02-10 08:00
5,Alfa,Cera,-5,2024-02-20
6,Alfa,N/A,10,2024-02-20
7,Beta,Cera,10,sin fecha
8,,Cera,10,2024-03-01
""")
    requests = spark.createDataFrame([(1, dt.datetime(2024, 2, 10, 9)), (2, dt.datetime(2023, 1, 1))], "request_id long, requested_at timestamp_ntz")
    asked = [(r, k, 0.5, 1) for r in (1, 2) for k in (1, 7, 8)]
    predictions = spark.createDataFrame(asked, "request_id long, client_id long, probability double, prediction int")
    rows = {(r[0], r[1]): tuple(r)[4:] for r in retention.prediction_outcomes(predictions, requests, ledger).collect()}
    none = (0, None, None)
    assert rows == {
        (1, 1): (1, dt.date(2024, 2, 15), 5), (2, 1): (3, dt.date(2024, 1, 5), 369),
        (1, 7): none, (1, 8): none, (2, 7): none, (2, 8): none,
    }


def test_momentum_statistics_of_three_months(spark):
    months = [("2024-01", 10), ("2024-02", 20), ("2024-03", 15)]
    (row,) = acquisition_momentum_stats(spark.createDataFrame(months, "mes string, nuevos_clientes long")).collect()
    assert tuple(row)[:3] == (45, 15.0, 20) and row.tendencia == 50.0
