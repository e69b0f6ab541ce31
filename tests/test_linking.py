import random

import pytest

from ladinglab.functions.text import edit_positions, one_edit_pattern
from ladinglab.operators import linking
from ladinglab.operators.components import connected_components
from tests.builders import facts
from tests.compare import evaluate_expr, collect_rows


def reference_connected_components(edges) -> dict:
    components = {}
    for a, b in edges:
        if a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def one_edit_patterns(form: str) -> str:
    return (
        f"transform({edit_positions(form)}, place -> {one_edit_pattern(form, 'place')})"
    )


def within_one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


@pytest.mark.parametrize("blocks", [1, 8])
def test_connected_components_on_chain_star_and_random_edges(spark, blocks):
    spark = spark.newSession()
    spark.conf.set("spark.sql.shuffle.partitions", blocks)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(120)] + [(300, n) for n in range(200, 400)]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(90)]
    edges = [(str(a), str(b)) for a, b in [*edges, (900, 900), (1, 0)]]
    edges_df = spark.createDataFrame(edges, "a string, b string")
    components_df = connected_components(edges_df)
    assert sorted(collect_rows(components_df)) == sorted(
        reference_connected_components(edges).items()
    )


def test_strings_share_pattern_iff_within_one_edit(spark):
    rng = random.Random(0)
    strings = {
        "".join(rng.choices("aé\U00020000", k=rng.randint(1, 5))) for _ in range(200)
    }
    patterns = evaluate_expr(spark, one_edit_patterns, strings)
    for a in strings:
        matches = {b for b in strings if set(patterns[a]) & set(patterns[b])}
        assert matches == {b for b in strings if within_one_edit(a, b)}


def test_misspelled_vendors_cluster_under_most_frequent_name(spark):
    names = [
        "Acme Ltd",
        "Acne Ltd",
        "Acne Ltd",
        "Acnes, Ltd.",
        "Amce Ltd",
        "-",
        "",
        "X",
        None,
    ]
    clusters_df = linking.vendor_name_clusters(
        facts(spark, [{"vendor": name} for name in names])
    )
    assert sorted(collect_rows(clusters_df)) == [
        ("", 1, "", 1, 1),
        ("-", 1, "-", 1, 1),
        ("Acme Ltd", 1, "Acne Ltd", 3, 4),
        ("Acne Ltd", 2, "Acne Ltd", 3, 4),
        ("Acnes, Ltd.", 1, "Acne Ltd", 3, 4),
        ("Amce Ltd", 1, "Amce Ltd", 1, 1),
        ("X", 1, "X", 1, 1),
    ]


def test_orders_are_linked_by_shared_consignments_but_not_null_keys(spark):
    links = [("P3", "a"), ("P2", "a"), ("P2", "b"), ("P1", "b")]
    links += [("P1", None), ("P4", None), (None, "a")]
    amounts = {"line_item_value": 10, "freight_cost_usd": 1}
    rows = [
        amounts | {"po_so_number": order, "asn_dn_number": asn} for order, asn in links
    ]
    assert sorted(collect_rows(linking.consignment_freight(facts(spark, rows)))) == [
        ("P1", 3, 2, 5, 50, 5, 10),
        ("P4", 1, 0, 1, 10, 1, 10),
    ]
