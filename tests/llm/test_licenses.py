"""Test license scanning against exact containment and LSH banding against its target collision probability."""

import re

import pytest
from pyspark.sql.functions import lit, xxhash64

from pictolex.llm import queries
from pictolex.llm.filters.license_templates import CLAUSES, TEMPLATES
from pictolex.llm.filters.licenses import LshBanding, LicenseScanner
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, documents, make_text
from tests.support import make_df, load_table, get_physical_plan, collect_sorted_tuples


def words_of(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(words, width):
    return set(zip(*(words[shift:] for shift in range(width))))


@pytest.mark.parametrize("jaccard", [0.125, 0.375, 0.8])
def test_banding_meets_target_collision_probability(jaccard):
    banding = LshBanding.reaching(0.9999, jaccard)
    assert banding.collision_probability(jaccard) >= 0.9999 and (banding.rows > 1) == (
        jaccard > 0.125
    )


@pytest.mark.parametrize(
    ("banding", "shared"), [(LshBanding(5, 1), 1), (LshBanding(6, 2), 3)]
)
def test_collision_rate_matches_theoretical_probability(spark, banding, shared):
    hashes = [xxhash64("id", lit(n)) for n in range(8)]
    window_keys, subset_keys = (
        banding.keys(spark.range(4000), members)
        for members in (hashes, 2 * hashes[:shared])
    )
    collision_rate = (
        window_keys.intersect(subset_keys).select("id").distinct().count() / 4000
    )
    assert collision_rate == pytest.approx(
        banding.collision_probability(shared / 8), abs=0.03
    )


def test_each_template_matches_only_its_own_license_at_any_offset(spark):
    texts = [
        f"{make_text(n, n)}\n{template}\n{make_text(n, n % 3 * 40)}"
        for n, (_, template) in enumerate(TEMPLATES)
    ]
    expected = [
        (n, name, 1.0, n, n + len(words_of(template)))
        for n, (name, template) in enumerate(TEMPLATES)
    ]
    assert (
        collect_sorted_tuples(LicenseScanner().scan(documents(spark, texts)))
        == expected
    )


def test_matches_edited_notices_but_not_partial_or_split_notices(spark):
    words = CLAUSES["MIT"].split()
    texts = [
        " ".join([*words[:30], "kindly", *words[30:60], *words[61:]]),
        "\n# ".join(words).upper(),
        " ".join(words[:45]),
        " ".join([*words[:45], make_text(1, 500), *words[45:]]),
        f"All rights reserved. {make_text(2, 50)} Licensed under CC BY 4.0",
    ]
    actual = collect_sorted_tuples(
        LicenseScanner().scan(documents(spark, texts)),
        "doc_id",
        "license",
        "containment",
    )
    expected = [
        (0, "MIT"),
        (1, "MIT"),
        (4, "CC-BY-4.0"),
        (4, "LicenseRef-All-Rights-Reserved"),
    ]
    assert [row[:2] for row in actual] == expected
    template_shingles = shingles(words_of(CLAUSES["MIT"]), 5)
    assert actual[0][2] == pytest.approx(
        len(template_shingles & shingles(words_of(texts[0]), 5))
        / len(template_shingles)
    )


def test_best_match_is_selected_only_among_overlapping_notices(spark):
    bsd3, bsd2, gpl = (
        CLAUSES[name] for name in ("BSD-3-Clause", "BSD-2-Clause", "GPL-3.0")
    )
    texts = [
        f"{bsd3} {make_text(1, 300)} {bsd2}",
        f"{gpl.replace('3', 'three')} {make_text(2, 300)}",
        f"{gpl} " * 300,
    ]
    actual = collect_sorted_tuples(
        LicenseScanner().scan(documents(spark, texts)),
        "doc_id",
        "license",
        "start_word",
    )
    bsd_matches = [
        (0, "BSD-2-Clause", len(words_of(bsd3)) + 300),
        (0, "BSD-3-Clause", 0),
    ]
    assert actual == [
        *bsd_matches,
        (1, "GPL-2.0", 0),
        (1, "GPL-3.0", 0),
        (2, "GPL-3.0", 0),
    ]


def test_handles_edge_case_documents_and_templates(spark):
    notice = "Released under the MIT License"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, notice),
        (50, notice),
        (50, notice),
        (51, f"{make_text(1, 200_000)} {notice}"),
    ]
    docs = make_df(spark, DOCS_SCHEMA, rows)
    assert collect_sorted_tuples(
        LicenseScanner().scan(docs), "doc_id", "start_word"
    ) == [(None, 0), (50, 0), (51, 200_000)]
    edge_case_docs = docs.filter("doc_id < 50")
    edge_case_templates = [("a", None), ("b", "..."), ("c", "one")]
    assert collect_sorted_tuples(
        LicenseScanner(edge_case_templates).scan(edge_case_docs), "doc_id", "license"
    ) == [(4, "c")]
    assert LicenseScanner([]).scan(edge_case_docs).isEmpty()


def test_query_matches_brute_force_without_python_udfs(spark, data_dir):
    templates = [(name, words_of(template)) for name, template in TEMPLATES]
    templates = [
        (name, shingles(words, min(len(words), 5))) for name, words in templates
    ]
    docs = load_table(data_dir, "documents")
    expected = set()
    for doc_id, words in zip(docs["doc_id"], map(words_of, docs["text"])):
        offsets = {
            shingle: offset
            for width in (3, 5)
            for offset, shingle in enumerate(zip(*(words[n:] for n in range(width))))
        }
        matches = []
        for name, template_shingles in templates:
            if len(shared := template_shingles & offsets.keys()) >= 0.8 * len(
                template_shingles
            ):
                positions = {
                    offsets[shingle] + n
                    for shingle in shared
                    for n in range(len(shingle))
                }
                matches.append(
                    (
                        name,
                        (len(shared) / len(template_shingles), len(shared)),
                        positions,
                    )
                )
        for name, score, positions in matches:
            if not any(
                other_score > score and positions & other_positions
                for _, other_score, other_positions in matches
            ):
                expected.add((doc_id, name))
    result = queries.license_notices(spark, data_dir)
    assert expected and collect_sorted_tuples(result, "doc_id", "license") == sorted(
        expected
    )
    assert not any(
        node in get_physical_plan(result)
        for node in ("Python", "Pandas", "InArrow", "Cartesian", "NestedLoop")
    )
