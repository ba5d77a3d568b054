"""Tests for connected components and fuzzy name matching against brute-force references."""

import re
from functools import cache
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rxscreen.operators import components, identity
from rxscreen.operators.identity import propose_fuzzy_links
from rxscreen.operators.payments import payment_totals
from rxscreen.runtime import create_local_df
from rxscreen.sources.layouts import CLAIMS, PAYMENTS
from tests.builders import (
    make_claim_line,
    make_payment,
    make_person,
    get_physical_plan,
    make_source_df,
)
from tests.comparison import assert_rows_equal


def _find_component_roots(edges):
    """Return sorted (node, root) pairs for non-root nodes. A root is its component's smallest node."""
    members = {}
    for edge in edges:
        merged = set(edge).union(*(members.get(node, ()) for node in edge))
        members.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(group)) for node, group in members.items() if node != min(group)
    )


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1))
def test_edges_to_stars_maps_nodes_to_component_roots(edges):
    stars = components._edges_to_stars(np.array(edges).T).to_pydict()
    assert sorted(zip(stars["node"], stars["root"])) == _find_component_roots(edges)


def test_connected_components_handles_long_chains_and_hubs_across_partitions(
    spark, as_if_large
):
    chain = np.random.default_rng(4).permutation(300).tolist()
    hub = [(5000, leaf) for leaf in range(4700, 5300)]
    edges = [
        *pairwise(chain),
        *pairwise(range(1000, 1200)),
        *hub,
        (-1, -2),
        (-2, -1),
        (9999, 9999),
    ]
    edges_df = create_local_df(spark, edges, "a long, b long").repartition(8)
    assert_rows_equal(
        components.connected_components(edges_df), _find_component_roots(edges)
    )


@cache
def _edit_distance(a, b):
    if not a or not b:
        return len(a + b)
    return min(
        _edit_distance(a[1:], b) + 1,
        _edit_distance(a, b[1:]) + 1,
        _edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


@pytest.mark.parametrize(
    "limit", [identity.MAX_COMPARED_BLOCK, 1000], ids=["crowded", "small"]
)
def test_fuzzy_links_match_brute_force_within_a_block(spark, monkeypatch, limit):
    monkeypatch.setattr(identity, "MAX_COMPARED_BLOCK", limit)
    names = [
        "".join(letters) for n in range(5) for letters in product("AÉ𝒳 ", repeat=n)
    ]
    providers = names[::3] + names[:9]
    recipients = names[::2]
    claims = [
        make_claim_line(npi, npi, **make_person("JO", name))
        for npi, name in enumerate(providers)
    ]
    payments = [
        make_payment(i, 1, make_person("jo", name.lower()))
        for i, name in enumerate(recipients)
    ]

    expected = []
    for recipient in set(recipients) - set(providers):
        distances = enumerate(
            _edit_distance(recipient.strip(), name.strip()) for name in providers
        )
        candidates = [(npi, distance) for npi, distance in distances if distance <= 1]
        expected += [
            (recipient, npi, distance, len(candidates)) for npi, distance in candidates
        ]

    totals = payment_totals(make_source_df(spark, PAYMENTS, payments))
    links = propose_fuzzy_links(totals, make_source_df(spark, CLAIMS, claims))
    assert_rows_equal(
        links.select("last_name", "npi", "edit_distance", "n_candidates"), expected
    )


def test_only_large_blocks_shuffle_deletion_variants(spark, as_if_large, monkeypatch):
    people = [
        make_person("AL", "ROE"),
        *(make_person("JO", f"{i:03d}" * 3) for i in range(300)),
    ]
    claims = [make_claim_line(npi, npi, **person) for npi, person in enumerate(people)]
    payments = [
        make_payment(1, 1, make_person("AL", "ROW")),
        make_payment(2, 1, make_person(" JO", "00700700")),
    ]
    original_near_names = identity._near_names
    captured_first_names = set()

    def near_names_spy(*sides):
        captured_first_names.update(
            name.first_name for side in sides for [name] in side.collect()
        )
        return original_near_names(*sides)

    monkeypatch.setattr(identity, "_near_names", near_names_spy)
    totals = payment_totals(make_source_df(spark, PAYMENTS, payments))
    links = propose_fuzzy_links(totals, make_source_df(spark, CLAIMS, claims))
    assert_rows_equal(links.select("first_name", "npi"), [("AL", 0), (" JO", 8)])
    assert captured_first_names == {"JO"}


def test_small_blocks_shuffle_each_side_once(spark):
    totals = make_source_df(
        spark, PAYMENTS, [make_payment(1, 1, make_person("AL", "ROW"))]
    )
    people = make_source_df(
        spark, CLAIMS, [make_claim_line(1, 1, **make_person("AL", "ROE"))]
    )
    plan = get_physical_plan(identity._match_small_blocks(totals, people))
    assert re.findall(r"\) (\w*Exchange)", plan) == ["Exchange", "Exchange"]


@pytest.mark.parametrize("limit", [0, 4, identity.MAX_COMPARED_BLOCK])
def test_fuzzy_links_handle_nulls_duplicate_names_and_whitespace_at_any_block_size(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(identity, "MAX_COMPARED_BLOCK", limit)
    people = [
        *((npi, make_person("AL", "ROE")) for npi in (1, 1, 2)),
        (3, make_person("AL", "ROW")),
        (4, make_person("BO ", "LI")),
        (5, make_person("", "", "", "")),
        (6, make_person(None, "ROE")),
        (7, make_person("AL", None)),
    ]
    recipients = [
        *(
            make_person("al", last_name)
            for last_name in ("roe", "roe ", "ROE ", "ORE", None)
        ),
        make_person("BO", "LI"),
        make_person("BO\t", "LI"),
        make_person("", "X", " ", ""),
        make_person(None, "ROW"),
    ]
    claims = make_source_df(
        spark, CLAIMS, [make_claim_line(1, npi, **person) for npi, person in people]
    )
    payments = [
        make_payment(1, 2 if person["first_name"] else None, person)
        for person in recipients
    ]
    assert_rows_equal(
        propose_fuzzy_links(
            payment_totals(make_source_df(spark, PAYMENTS, payments)), claims
        ),
        [
            *(
                ("AL", "ROE ", "AVIL", "XA", npi, int(npi == 3), 4, 4.0)
                for npi in (1, 1, 2, 3)
            ),
            ("BO", "LI", "AVIL", "XA", 4, 0, 1, 2.0),
            ("", "X", " ", "", 5, 1, 1, 0.0),
        ],
    )
