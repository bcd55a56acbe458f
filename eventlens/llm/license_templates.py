"""Templates for detecting licence notices in text."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

# Matches a word or a version number.
TOKEN_PATTERN = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")

# Canonical forms of the spellings and verbs that notices use interchangeably.
_EQUIVALENTS = {
    "licence": "license",
    "licenced": "licensed",
    "released": "licensed",
    "distributed": "licensed",
    "v": "version",
}


def normalize_token(token: str) -> str:
    """Normalise a token for comparison: lowercase it, strip a trailing ``.0`` and map it to its canonical form."""
    word = token.lower().removesuffix(".0")
    return _EQUIVALENTS.get(word, word)


@dataclass(frozen=True)
class Template:
    """A tokenised licence notice. A match must align the words at the positions in ``required``."""

    license: str
    category: str
    words: tuple[str, ...]
    required: tuple[int, ...]

    @classmethod
    def parse(cls, license: str, category: str, text: str) -> Self:
        """Parse template text in which square brackets mark the required words that distinguish the licence.

        The first required word is used as the search keyword, so it should be rare.
        """
        words, required = [], []
        for i, part in enumerate(re.split(r"[\[\]]", text)):
            part_words = [
                normalize_token(token) for token in TOKEN_PATTERN.findall(part)
            ]
            required += range(len(words), len(words) + len(part_words)) if i % 2 else []
            words += part_words
        if not required:
            raise ValueError(f"the wording of {license} marks no word as required")
        return cls(license, category, tuple(words), tuple(required))

    def keyword_spellings(self) -> list[str]:
        """Return the lowercase spellings of the first required word. Every matching text contains one of them."""
        keyword = self.words[self.required[0]]
        return [
            keyword,
            *(spelling for spelling, word in _EQUIVALENTS.items() if word == keyword),
        ]


_BSD_TERMS = """[Redistribution] and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""

# Short notices and grant paragraphs from the published licence texts, listed by SPDX identifier.
_LICENSE_TEXTS = (
    ("MIT", "permissive", "Licensed under the [MIT] License"),
    (
        "MIT",
        "permissive",
        """Permission is [hereby] granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions""",
    ),
    ("Apache-2.0", "permissive", "Licensed under the [Apache] License, Version [2.0]"),
    ("BSD-2-Clause", "permissive", "Licensed under the [BSD 2]-Clause License"),
    ("BSD-2-Clause", "permissive", _BSD_TERMS),
    ("BSD-3-Clause", "permissive", "Licensed under the [BSD 3]-Clause License"),
    (
        "BSD-3-Clause",
        "permissive",
        f"""{_BSD_TERMS} Neither the name of the copyright holder nor the names of its contributors may be used to
        [endorse] or promote products derived from this software without specific prior written permission.""",
    ),
    ("ISC", "permissive", "Licensed under the [ISC] License"),
    (
        "ISC",
        "permissive",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        [hereby] granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    (
        "MPL-2.0",
        "copyleft",
        "Licensed under the [Mozilla] Public License, version [2.0]",
    ),
    (
        "MPL-2.0",
        "copyleft",
        "This Source Code Form is subject to the terms of the [Mozilla] Public License, v. [2.0]",
    ),
    (
        "EPL-2.0",
        "copyleft",
        "made available under the terms of the [Eclipse] Public License [2.0]",
    ),
    (
        "GFDL-1.3",
        "copyleft",
        "under the terms of the [GNU] Free [Documentation] License, Version [1.3]",
    ),
    (
        "Unlicense",
        "public-domain",
        "This is free and [unencumbered] software released into the public domain",
    ),
    ("CC0-1.0", "public-domain", "Licensed under [CC0] 1.0 Universal"),
    ("LicenseRef-All-Rights-Reserved", "proprietary", "All rights [reserved]"),
)

# GNU licences as (SPDX identifier prefix, variant name, versions).
_GNU_FAMILY = (
    ("GPL", "", ("2.0", "3.0")),
    ("LGPL", "Lesser", ("2.1", "3.0")),
    ("AGPL", "Affero", ("3.0",)),
)

# Creative Commons licences: element names, the category of each combination, and versions.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_CATEGORIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "no-derivatives",
    "BY-NC": "non-commercial",
    "BY-NC-SA": "non-commercial",
    "BY-NC-ND": "non-commercial",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _generate_gnu_texts() -> Iterator[tuple[str, str, str]]:
    for spdx_prefix, variant, versions in _GNU_FAMILY:
        name = f"the [GNU {variant}] General Public License"
        header = f"under the terms of {name} as published by the Free Software Foundation, either"
        for version in versions:
            for notice_prefix in (f"licensed under {name},", header):
                yield f"{spdx_prefix}-{version}", "copyleft", f"{notice_prefix} version [{version}]"


def _generate_creative_commons_texts() -> Iterator[tuple[str, str, str]]:
    for code, category in _CC_CATEGORIES.items():
        name = "-".join(_CC_ELEMENTS[element] for element in code.split("-"))
        for version in _CC_VERSIONS:
            name_for_version = (
                name if version == "4.0" else name.replace("NoDerivatives", "NoDerivs")
            )
            yield f"CC-{code}-{version}", category, f"[CC {code} {version}]"
            yield f"CC-{code}-{version}", category, f"Creative [Commons {name_for_version} {version}]"


TEMPLATES = tuple(
    Template.parse(*entry)
    for entry in (
        *_LICENSE_TEXTS,
        *_generate_gnu_texts(),
        *_generate_creative_commons_texts(),
    )
)
