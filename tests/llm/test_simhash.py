import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tenura.llm import simhash
from tenura.llm.components import connected_components
from tenura.sources.small_tables import create_small_df
from tests.comparison import physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_clashing_columns,
    random_text,
    same_rows,
)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def pairs_within_hamming_distance(fingerprints, distance):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= distance
    ]


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(-60, 0), 60)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(400, 500)), (7, 7)]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(130)] * 2
    roots = {
        node: min(members)
        for node, members in find_connected_components(range(-60, 501), edges).items()
        if node != min(members)
    }
    assert same_rows(
        connected_components(create_small_df(spark, edges, "a long, b long")).collect(),
        roots.items(),
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_ball_hashing_components_match_all_pairs_comparison(spark, distance):
    rng = random.Random(distance)
    bits = [-(2**63), *(1 << bit for bit in range(0, 63, 5))]
    centres = [rng.getrandbits(63) for _ in range(12)]
    fingerprints = {
        centre ^ sum(rng.sample(bits, rng.randrange(4)))
        for centre in centres
        for _ in range(6)
    }
    edges = simhash.find_similar_fingerprints(
        create_small_df(spark, zip(fingerprints), "fingerprint long"), distance
    ).collect()
    assert {frozenset(edge) for edge in edges} <= set(
        map(frozenset, pairs_within_hamming_distance(fingerprints, distance))
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, pairs_within_hamming_distance(fingerprints, distance)
    )


def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(spark):
    rng = random.Random(1)
    originals = [random_text(rng, 400) for _ in range(4)]
    texts = [
        f"{random_text(rng, rng.randrange(3))} {text}"
        for text in originals
        for _ in range(8)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "A\vb",
        "a  B",
        "a\x85b",
        "É",
        "é",
        originals[0].upper(),
        "x y z " * 25_000,
    ]
    rows = [
        *enumerate(texts),
        (None, texts[3]),
        (None, "no other is like this"),
        (0, texts[0]),
        (1, "same id"),
    ]
    fingerprints = {text: plain_fingerprint(text) for _, text in rows}
    components = find_connected_components(
        fingerprints.values(),
        pairs_within_hamming_distance(set(fingerprints.values()), 2),
    )
    assert max(map(len, components.values())) > 2

    def component_id(text):
        return min(
            (
                n
                for n, other in rows
                if n is not None
                and fingerprints[other] in components[fingerprints[text]]
            ),
            default=None,
        )

    groups = simhash.near_duplicate_groups(documents(spark, rows)).collect()
    expected = [
        (doc_id, fingerprints[text], component_id(text)) for doc_id, text in rows
    ]
    assert same_rows(
        [
            (doc_id, fingerprint % 2**64, component)
            for doc_id, fingerprint, component in groups
        ],
        expected,
    )
    deduped_df = simhash.drop_near_duplicates(documents(spark, rows))
    assert physical_plan(deduped_df).count("Exchange hashpartitioning") == 2
    deduped_rows = deduped_df.collect()
    assert len(deduped_rows) == len(
        set(components.values())
    ) and preserves_clashing_columns(deduped_rows)
    assert all(row.doc_id == component_id(row.text) for row in deduped_rows)


def test_empty_input_yields_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []
