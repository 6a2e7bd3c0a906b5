"""Test graph jobs on deep chains, cycles and high-degree nodes against a reference traversal from every account."""

import random

import pytest

from gatetally.plans import accounts, accounts_sql
from tests.support.compare import assert_matches_sql
from tests.support.tables import account, order, write_tables


@pytest.fixture(scope="module")
def tangle(tmp_path_factory) -> str:
    rng = random.Random(11)
    codes = [f"A{number:03d}" for number in range(260)]
    rng.shuffle(codes)
    parents = dict(zip(codes[:70], [*codes[1:70], None]))
    for cycle in (codes[70:72], codes[72:75], codes[75:91]):
        parents.update(zip(cycle, [*cycle[1:], cycle[0]]))
    parents.update(zip(codes[91:110], [*codes[92:110], codes[80]]))
    parents.update({codes[110]: codes[110], codes[111]: "unlisted"})
    parents.update(
        {code: rng.choice([codes[30]] * 40 + codes[:112]) for code in codes[112:]}
    )
    hierarchy = [
        account(code, rng.choice([None] * 24 + ["North"]), "N1", parent)
        for code, parent in parents.items()
    ]

    path_orders = [
        order("O", code, f"link {(i + offset) // 2}")
        for i, code in zip(range(0, 160, 2), codes)
        for offset in (0, 2)
    ]
    random_orders = [
        order("O", code, rng.choice(["hub", " ", None, *codes[:90]]), "2.5")
        for code in codes[80:] * 2
    ]
    return write_tables(
        tmp_path_factory.mktemp("tangle"),
        account_hierarchy=hierarchy,
        gateway_orders=path_orders + random_orders,
    )


@pytest.mark.parametrize(
    "job",
    [
        accounts.account_ancestry,
        accounts.inherited_managers,
        accounts.distributor_rollup,
        accounts.merchant_groups,
    ],
)
def test_graph_job_matches_reference_sql_at_any_depth(spark, tangle, job):
    assert_matches_sql(
        job(spark, tangle), tangle, getattr(accounts_sql, f"{job.__name__.upper()}_SQL")
    )
