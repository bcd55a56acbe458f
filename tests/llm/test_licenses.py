from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens.llm import queries
from eventlens.llm.license_templates import TEMPLATES, Template
from eventlens.llm.licenses import find_notices, scan_licenses
from eventlens.llm.patience import align, longest_increasing_subsequence
from tests.helpers import assert_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    read_document_rows,
)

# Synthetic license notices that follow common phrasings.
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "distributed under the terms of the GNU Lesser General Public Licence v2.1": "LGPL-2.1",
    "under a Creative Commons Attribution-ShareAlike 3.0 Unported License": "CC-BY-SA-3.0",
    """/* Permission is hereby granted, free of charge, to anyone who obtains a copy of this library and
    * associated documentation files (the "Library"), to deal in the Library without restriction, including without
    * limitation the rights to use, copy, modify, merge, publish, distribute, and/or sell copies of the Library, and
    * to permit persons to whom the Library is furnished to do so, subject to the following conditions: */""": "MIT",
}


def detect_licenses(text: str) -> list[str]:
    return [notice.license for notice in find_notices(text, TEMPLATES, 0.7)]


@pytest.mark.background
def test_query_flags_exactly_the_documents_with_notices(spark, data_root):
    data_dir = data_root / "sf0.1"
    expected = [
        (
            doc_id,
            ",".join(
                sorted(
                    {
                        license
                        for notice, license in NOTICES.items()
                        if notice in " ".join(text.split())
                    }
                )
            ),
        )
        for doc_id, text, *_ in read_document_rows(data_dir)
    ]
    actual = dict(
        queries.license_scan(spark, str(data_dir))
        .select("doc_id", "licenses")
        .collect()
    )
    assert len(actual) == len(expected) and all(
        actual[doc_id] == licenses for doc_id, licenses in expected if licenses
    )
    # Near-duplicate and low-quality documents may contain a notice with an edited word, which only alignment detects.
    texts = {doc_id: text.lower() for doc_id, text, *_ in read_document_rows(data_dir)}
    assert all(
        any(keyword in texts[doc_id] for keyword in ("licens", "rights", "by-nc"))
        for doc_id, licenses in actual.items()
        if licenses
    )


@pytest.mark.background
def test_edge_cases_custom_template_and_notice_at_end_of_long_text(spark):
    custom_template = Template.parse(
        "LicenseRef-House", "proprietary", "for [internal] use by the house only"
    )
    rows = [
        *edge_case_rows(),
        (
            20,
            f"{generate_text(1, 100_000)} For INTERNAL use by this house only. All rights reserved",
        ),
        (21, "mit"),
    ]
    result = scan_licenses(documents(spark, rows), [*TEMPLATES, custom_template])
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    expected = [(row[0], None, 0.0, []) for row in rows if row[0] != 20] + [
        (20, all_rights_reserved, 1.0, [custom_template.license, all_rights_reserved])
    ]
    assert_rows(
        result.select("doc_id", "license", "coverage", result.notices.license), expected
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("notice", "license"), NOTICES.items(), ids=list(NOTICES.values())
)
def test_finds_license_and_offsets_of_embedded_notice(notice, license):
    prefix = f"the émigré of the {generate_text(1, 50)}\n"
    [match] = find_notices(
        f"{prefix}{notice}\n{generate_text(2, 50)} the", TEMPLATES, 0.7
    )
    assert match.license == license and len(prefix) <= match.start < match.end <= len(
        prefix
    ) + len(notice)


def test_each_template_matches_only_its_own_license():
    assert [detect_licenses(" ".join(template.words)) for template in TEMPLATES] == [
        [t.license] for t in TEMPLATES
    ]


def test_detects_all_adjacent_notices():
    assert detect_licenses(" ".join([*NOTICES, *NOTICES])) == [*NOTICES.values()] * 2


@pytest.mark.parametrize(
    "text",
    [
        "Er kam mit the License",
        "the Apache server, version 2.0",
        "reserved rights all",
        "cc 4",
    ],
)
def test_ignores_incidental_license_keywords(text):
    assert detect_licenses(text) == []


# The notices and sentences below are also synthetic.
@pytest.mark.parametrize(
    ("notice", "license"),
    [
        ("Licensed under the terms and conditions of the MIT License", "MIT"),
        ("Licensed to you by its many authors under the MIT License", "MIT"),
        (
            "Licensed under the terms\n * (see e.g. the file beside this one) of the MIT License",
            "MIT",
        ),
        (
            "Licensed under the Apache License (see www.apache.org for the full text), v. 2.0",
            "Apache-2.0",
        ),
        (
            "All rights to this text and to its translations are reserved",
            "LicenseRef-All-Rights-Reserved",
        ),
        pytest.param(
            f"Licensed under {generate_text(3, 500)} the MIT {generate_text(4, 500)} License",
            "MIT",
            id="long insertions",
        ),
    ],
)
def test_notice_aligns_fully_despite_insertions_within_sentence(notice, license):
    prefix = "Once licensed under other terms, it is now "
    [match] = find_notices(f"{prefix}{notice}, as the license says.", TEMPLATES, 0.7)
    assert (match.license, match.coverage, match.start, match.end) == (
        license,
        1.0,
        len(prefix),
        len(prefix + notice),
    )


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        (
            "Licensed under CC BY 4.0, and the code that comes with it under the MIT License",
            ["CC-BY-4.0", "MIT"],
        ),
        (
            "Licensed under the Apache License, Version 2.0 and under the MIT License",
            ["Apache-2.0", "MIT"],
        ),
        (
            "Licensed under the terms and conditions of the MIT License " * 3,
            ["MIT"] * 3,
        ),
        (
            "Licensed under the GNU General Public License 3, unlike the long since withdrawn version 2",
            ["GPL-3.0"],
        ),
        (
            "Licensed under the GNU General Public License as it is printed on this page, version 3, part 2",
            ["GPL-3.0"],
        ),
        (
            "The bar is licensed under a local law of long standing. Ask the MIT License office.",
            [],
        ),
        (
            "Licensed under a local law of long standing\n\nask the MIT License office",
            [],
        ),
        ("Please cc me on the report that was written by the team of 4", []),
    ],
)
def test_notice_match_excludes_unrelated_words(text, licenses):
    assert detect_licenses(text) == licenses


def test_aligns_common_words_in_gaps_between_anchors():
    template = "the cat of the house of the king".split()
    text = "king the big cat of the house by the queen".split()
    assert align(template, text) == [(0, 1), (1, 3), (2, 4), (3, 5), (4, 6), (6, 8)]


@settings(max_examples=200)
@given(
    st.lists(st.sampled_from("abcdefg"), max_size=15),
    st.lists(st.sampled_from("abcdefg"), max_size=15),
)
def test_alignments_pair_equal_words_in_order(template, text):
    pairs = align(template, text)
    assert all(template[i] == text[j] for i, j in pairs) and all(
        a < c and b < d for (a, b), (c, d) in pairwise(pairs)
    )
    assert len(align(template, template)) == len(template)


@settings(max_examples=100)
@given(st.permutations(range(8)))
def test_increasing_subsequence_has_maximum_length(values):
    subsequence = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert subsequence == sorted(subsequence) and not any(
        list(candidate) == sorted(candidate)
        for candidate in combinations(values, len(subsequence) + 1)
    )
