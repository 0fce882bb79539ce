"""Every filter of the ledger search and of stored requests, on invented lines."""

from __future__ import annotations

import pytest

from tests.ledger_rows import ledger_from_csv
from ventana.operators import lookup

LINES = r"""
id,cliente,factura,fecha,comercial,categoria,proveedor,venta,mb,tipo_de_cliente
1,Alfa SA,F-10,2024-01-05,Ana Paz,Resinas,Norte,20000,9000,Empresa
2,beta,F-11,2024-02-05,Luis\Sur,Resinas,Sur_1,20000,9000,Empresa
3,ALFAJOR,F-20,2024-03-05,ana ruiz,Solventes,Sur-1,20000,9000,Empresa
4,,G\5,,,,,,,
"""


@pytest.fixture(scope="module")
def ledger(spark):
    return ledger_from_csv(spark, LINES)


@pytest.mark.parametrize(
    "filters, found",
    [
        ({}, [1, 2, 3, 4]),
        ({"cliente": "alfa"}, [1, 3]),
        ({"factura": "f-1"}, [1, 2]),
        ({"factura": "\\"}, [4]),
        ({"comercial": "ANA"}, [1, 3]),
        ({"comercial": "luis\\s"}, [2]),
        ({"comercial": "luis\\\\s"}, []),
        ({"categoria": "solv"}, [3]),
        ({"proveedor": "sur_1"}, [2, 3]),
        ({"cliente": "a%a"}, [1, 3]),
        ({"fecha_desde": "2024-02-05"}, [2, 3]),
        ({"fecha_hasta": "2024-02-05"}, [1, 2]),
        ({"cliente": "", "fecha_desde": "2024-02-01", "fecha_hasta": "2024-02-28", "categoria": "RES"}, [2]),
    ],
)
def test_search_filters(ledger, filters, found):
    rows = lookup.search(ledger, **filters).collect()
    assert [r.id for r in rows] == found
    assert all(r.total_count == len(found) for r in rows)
