from itertools import combinations

import numpy as np
import pytest
import xxhash

from obsgrid.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    check_and_collect_rows,
    add_colliding_columns,
)


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def classes(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def reference_clusters(fingerprints, radius: int = 4) -> dict:
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= radius
    )
    return classes(fingerprints, edges)


@pytest.fixture
def rows(chance):
    texts = []
    for _ in range(6):
        words = generate_text(chance, 400).split()
        for _ in range(8):
            words[chance.randrange(400)] = generate_text(chance, 1)
            texts.append(" ".join(words))
    return make_edge_case_rows(
        [
            *texts,
            texts[0].upper().replace(" ", "\n "),
            "one two",
            generate_text(chance, 40_000),
        ]
    )


@pytest.mark.parametrize("shown", [0, covering_masks(4)[6]])
def test_masks_cover_every_four_bit_difference(shown):
    free_bits = [bit for bit in range(64) if not shown >> bit & 1]
    differences = np.bitwise_or.reduce(
        1 << np.array(list(combinations(free_bits, 4))), axis=1
    )
    assert np.any(
        [differences & mask == 0 for mask in covering_masks(4, shown)], axis=0
    ).all()


@pytest.mark.parametrize(("radius", "crowd_size"), [(4, 1_000), (4, 10), (1, 2)])
def test_skewed_buckets_preserve_connected_components(
    spark, chance, radius, crowd_size
):
    def flip_random_bits(centre, bits, n_flips):
        return to_signed_int64(
            centre ^ sum(1 << bit for bit in chance.sample(bits, n_flips))
        )

    centres = [chance.getrandbits(64) for _ in range(60)]
    fingerprints = {
        flip_random_bits(centre, range(64), n_flips)
        for centre in centres
        for n_flips in (0, 1, 4, 5)
    }
    fingerprints |= {
        flip_random_bits(centres[0], range(40, 64), chance.randrange(12))
        for _ in range(400)
    }
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, radius, crowd_size).collect()
    assert classes(fingerprints, edges) == reference_clusters(fingerprints, radius)


def test_components_match_reference_and_dedup_keeps_one_row_each(spark, rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = reference_clusters({fp for _, fp in doc_fingerprints})
    component_ids = {
        fp: min(
            doc_id
            for doc_id, doc_fp in doc_fingerprints
            if doc_fp in members and doc_id is not None
        )
        for fp, members in components.items()
    }
    assert len(set(component_ids.values())) < len(component_ids) - 10

    docs_df = add_colliding_columns(documents(spark, rows), "fingerprint")
    grouped = check_and_collect_rows(
        group_near_duplicates(docs_df), "doc_id", "fingerprint", "component_id"
    )
    assert grouped == sort_rows(
        (doc_id, fp, component_ids[fp]) for doc_id, fp in doc_fingerprints
    )
    deduplicated = check_and_collect_rows(
        drop_near_duplicates(docs_df), "doc_id", "fingerprint"
    )
    assert deduplicated == sort_rows(
        (component_ids[min(members)], "fingerprint")
        for members in set(components.values())
    )


def test_empty_input_returns_no_rows(no_docs):
    assert group_near_duplicates(no_docs).collect() == []
