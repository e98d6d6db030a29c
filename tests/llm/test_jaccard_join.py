"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy
import pyarrow
import pytest
from hypothesis import given, settings, strategies

from deskmart.llm.jaccard_join import JaccardJoin
from deskmart.llm.neighbourhoods import with_neighbourhoods
from deskmart.llm.queries import near_copy_components
from deskmart.llm.shingles import (
    bitmap,
    intersection_size,
    overlap_upper_bounds,
    shingle_sets,
    stack_bitmaps,
)
from tests.llm.support import (
    create_documents_df,
    make_documents,
    make_edge_case_documents,
    generate_text,
    run_reference_query,
    add_conflicting_columns,
    words,
)
from tests.support import (
    assert_same_rows,
    collect_by_key,
    find_connected_components,
    records,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = [word.encode().lower() for word in words(text)]
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
    } - {()}


def brute_force_similar_pairs(
    texts: list[str], width: int, threshold_percent: int
) -> list[tuple]:
    indexed_sets = enumerate(shingles(text, width) for text in texts)
    pair_sizes = (
        (a, b, len(left & right), len(left | right))
        for (a, left), (b, right) in combinations(indexed_sets, 2)
    )
    return [
        (a, b, intersection, union)
        for a, b, intersection, union in pair_sizes
        if intersection and 100 * intersection >= threshold_percent * union
    ]


def generate_near_duplicate_texts() -> list[str]:
    """Generate near-duplicates around the threshold, sliding windows, prefixes spanning size bands, and short texts."""
    rng, texts = random.Random(1), []
    for seed, (length, num_copies) in enumerate([(30, 15), (90, 70), (200, 25)]):
        for _ in range(num_copies):
            edited = words(generate_text(length, seed))
            for _ in range(rng.randrange(4)):
                edited[rng.randrange(length)] = rng.choice(["", "one", "two words"])
            texts.append(" ".join(edited))
    window_words = words(generate_text(200, 10))
    prefix_words = words(generate_text(150, 11))
    texts += [" ".join(window_words[start : start + 60]) for start in range(0, 120, 4)]
    texts += [
        " ".join(prefix_words[:length])
        for length in (1, 2, 4, 5, 20, 23, 24, 29, 33, 37, 43, 88, 103, 104, 120, 150)
    ]
    texts += [" ".join(rng.choices("aAb", k=rng.randrange(12))) for _ in range(40)]
    return rng.sample(texts, len(texts))


@settings(deadline=None)
@given(
    strategies.lists(
        strategies.text("aAéÉ\0 \n\x0b\xa0", max_size=40), min_size=2, max_size=4
    )
)
def test_hashed_overlap_is_exact_and_bitmaps_give_upper_bound(texts):
    hashes, offsets = shingle_sets(pyarrow.array(texts), 2)
    hashed_sets = numpy.split(hashes, offsets[1:-1])
    expected_sets = [shingles(text, 2) for text in texts]
    assert list(map(len, hashed_sets)) == list(map(len, expected_sets))

    bitmaps = stack_bitmaps(list(map(bitmap, hashed_sets)))
    sizes = numpy.diff(offsets)
    for index, upper_bound in enumerate(
        overlap_upper_bounds(bitmaps[0], sizes[0], bitmaps, sizes)
    ):
        if expected_sets[0] and expected_sets[index]:
            assert (
                intersection_size(hashed_sets[0], hashed_sets[index])
                == len(expected_sets[0] & expected_sets[index])
                <= upper_bound
            )


@pytest.mark.parametrize(
    ("session", "width", "percent", "tile_texts"),
    [("spark", 4, 85, 8), ("strained_spark", 5, 80, 256)],
)
def test_links_and_components_match_brute_force(
    request, session, width, percent, tile_texts
):
    texts = generate_near_duplicate_texts()
    join = JaccardJoin(
        create_documents_df(request.getfixturevalue(session), make_documents(texts)),
        width,
        percent,
        tile_texts,
    )
    links = brute_force_similar_pairs(texts, width, percent)
    assert any(
        100 * intersection == percent * union for _, _, intersection, union in links
    )

    component_ids = {
        member: component[0]
        for component in find_connected_components(link[:2] for link in links)
        for member in component
    }
    expected = {
        doc_id: (len(shingles(text, width)), component_ids.get(doc_id, doc_id))
        for doc_id, text in enumerate(texts)
    }
    assert (
        collect_by_key(join.components(), "doc_id", "n_shingles", "component_id")
        == expected
    )

    first_occurrence_ids = {texts.index(text) for text in texts}
    assert sorted(map(tuple, join.links().collect())) == [
        link for link in links if first_occurrence_ids.issuperset(link[:2])
    ]


def test_components_match_reference_on_sample_data(spark, sample_dir):
    assert_same_rows(
        records(near_copy_components(spark, sample_dir)),
        run_reference_query("near_copy_components", sample_dir),
    )


def test_shared_boilerplate_creates_no_neighbourhoods(spark):
    docs = create_documents_df(
        spark,
        make_documents(
            f"{generate_text(140, 0)} {generate_text(60, seed)}"
            for seed in range(1, 100)
        ),
    )
    neighbourhoods_df = with_neighbourhoods(
        docs.selectExpr("doc_id", "unhex(md5(text)) AS node", "text"), 5, 80
    )
    assert collect_by_key(
        neighbourhoods_df, "doc_id", "neighbourhoods"
    ) == dict.fromkeys(range(99), [])


def test_representatives_keep_one_full_row_per_component_and_all_rows_without_words(
    spark,
):
    docs = add_conflicting_columns(
        create_documents_df(spark, make_edge_case_documents())
    )
    representatives_df = JaccardJoin(docs).representatives()
    assert representatives_df.dtypes == docs.dtypes
    assert_same_rows(
        records(representatives_df),
        [row for index, row in enumerate(records(docs)) if index not in (7, 10)],
    )


@pytest.mark.parametrize("texts", [[], [None, "", "", " \n"]])
def test_texts_without_words_form_singleton_components(spark, texts):
    actual = collect_by_key(
        JaccardJoin(create_documents_df(spark, make_documents(texts))).components(),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert actual == {doc_id: (0, doc_id) for doc_id in range(len(texts))}
