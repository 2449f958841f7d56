"""Store price levels against a dense least-squares solution, on the price table and on rows made up here."""

import math

import numpy as np
import pytest

from qualitymeter.operators.pricehistory import clean_prices
from qualitymeter.operators.storelevels import store_price_levels
from qualitymeter.tables import read_table


def expected_levels(rows):
    """Levels by store from (store, product, price) rows, with groups found by merging sets."""
    sellers, assortment, group = {}, {}, {}
    for store, product, _ in rows:
        sellers.setdefault(product, set()).add(store)
        assortment.setdefault(store, set()).add(product)
    for linked in sellers.values():
        merged = set().union(*[group.get(s, {s}) for s in linked])
        group.update(dict.fromkeys(merged, merged))
    stores, products = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    at = {name: i for i, name in enumerate(stores)} | {("p", name): len(stores) + i for i, name in enumerate(products)}
    design = np.zeros((len(rows), len(at)))
    for i, (store, product, _) in enumerate(rows):
        design[i, at[store]] = design[i, at["p", product]] = 1
    part = np.linalg.lstsq(design, np.log([r[2] for r in rows]), rcond=None)[0]
    return {s: (min(group[s]), len(assortment[s]),
                100 * math.exp(part[at[s]] - np.mean([part[at[o]] for o in group[s]]))) for s in stores}


def found_levels(clean):
    return {r.lojaDescricao: (r.storeGroup, r.products, r.priceLevel) for r in store_price_levels(clean).collect()}


def table(spark, rows):
    return spark.createDataFrame(rows, "lojaDescricao string, produtoIdentificador string, precoTratado double")


def test_levels_of_linked_and_lone_stores(spark):
    rows = [("D", "1", 2.0), ("B", "1", 4.0), ("B", "1", 5.0), ("B", "2", 3.0), ("C", "2", 2.0), ("C", "3", 1.0), ("A", "3", 9.0),
            ("E", "7", 3.0), ("E", "8", 4.0), ("X", "9", 1.0), ("Y", "9", 2.0)]
    found = found_levels(table(spark, rows + [("Z", "1", 0.0)]))
    want = expected_levels(rows)
    assert found.keys() == want.keys() and found["E"] == ("E", 2, 100.0)
    for store in want:
        assert found[store] == pytest.approx(want[store]), store
    assert found["Y"][2] / found["X"][2] == pytest.approx(2)
    assert found_levels(table(spark, rows).limit(0)) == {}


def test_levels_of_the_price_table(spark, data_root):
    clean = clean_prices(read_table(spark, f"{data_root}/sf0.01", "price_observations")).where("precoTratado > 0")
    rows = [(r.lojaDescricao, r.produtoIdentificador, r.precoTratado) for r in clean.collect()]
    want, found = expected_levels(rows), found_levels(clean)
    assert found.keys() == want.keys()
    for store in want:
        assert found[store][:2] == want[store][:2] and found[store][2] == pytest.approx(want[store][2], rel=1e-8), store
