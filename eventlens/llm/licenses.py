"""Licence notice detection using patience alignment against templates.

One vectorised search per batch pre-filters the texts to those containing a template keyword, since no others
can match. The words around each keyword are then aligned with the template, and coverage is the fraction of
template words that align. Insertions can move template words arbitrarily far from the keyword, so a second
pass searches the whole sentence using a positional index of the text's words.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from itertools import pairwise, product
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, zeroifnull

from eventlens.llm.batches import per_text
from eventlens.llm.documents import text_or_empty
from eventlens.llm.license_templates import (
    TEMPLATES,
    TOKEN_PATTERN,
    Template,
    normalize_token,
)
from eventlens.llm.patience import Pair, align

# Across sentence boundaries, each side of a notice may exceed the template's length by 25% plus this many words.
_SLACK_WORDS = 3

# A blank line, or terminal punctuation not followed by a lowercase letter or digit (excludes "e.g. the" and "v. 2").
_SENTENCE_END = re.compile(r"""\n[^\S\n]*\n|[.!?]["')\]]*\s+(?=[^\sa-z\d])""")

# Positional index mapping each word of a text to its sorted positions.
_WordPositions = dict[str, list[int]]

_NOTICES_TYPE = "ARRAY<STRUCT<license: STRING, category: STRING, coverage: DOUBLE, start: BIGINT, end: BIGINT>>"
_NOTICE_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "category": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


class Notice(NamedTuple):
    """A matched licence notice. ``start`` and ``end`` are code point offsets into the text."""

    license: str
    category: str
    coverage: float
    start: int
    end: int


class _Alignment(NamedTuple):
    template: Template
    n_aligned: int
    first_word: int
    last_word: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Return ``(doc_id, license, category, coverage, notices)`` for each row of ``docs``, without a shuffle.

    ``notices`` lists every ``Notice`` in text order. The other columns come from the notice with the highest
    coverage, taking the first on a tie. Text with no notices, including null or empty text, gets a null licence
    and a coverage of 0. Long texts are not truncated. Null ids and duplicate rows are processed as usual, and
    empty input produces empty output.
    """
    spellings = sorted(
        {
            re.escape(spelling)
            for template in templates
            for spelling in template.keyword_spellings()
        }
    )
    keyword_pattern = f"(?i)(^|[^a-z])({'|'.join(spellings)})($|[^a-z])"

    def scan_batch(texts: pa.Array) -> pa.Array:
        notices = [[] for _ in range(len(texts))]
        for row_idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, keyword_pattern)
        ).to_pylist():
            notices[row_idx] = find_notices(
                texts[row_idx].as_py(), templates, min_coverage
            )
        return pa.array(notices, pa.list_(_NOTICE_ARROW_TYPE))

    best_notice = expr(
        "get(notices, int(array_position(notices.coverage, array_max(notices.coverage))) - 1)"
    )
    return (
        docs.select(
            "doc_id",
            per_text(scan_batch, _NOTICES_TYPE)(text_or_empty()).alias("notices"),
        )
        .withColumn("best", best_notice)
        .select(
            "doc_id",
            "best.license",
            "best.category",
            zeroifnull("best.coverage").alias("coverage"),
            "notices",
        )
    )


def find_notices(
    text: str, templates: Sequence[Template], min_coverage: float
) -> list[Notice]:
    """Find the licence notices in a text, allowing any number of inserted words within a sentence.

    Overlapping matches are resolved by most aligned words, then highest coverage, then shortest span.
    """
    tokens = list(TOKEN_PATTERN.finditer(text))
    words = [normalize_token(token[0]) for token in tokens]
    word_positions = defaultdict(list)
    for pos, word in enumerate(words):
        word_positions[word].append(pos)
    candidates = [
        template
        for template in templates
        if _may_match(template, word_positions, min_coverage)
    ]
    if not candidates:
        return []
    local_matches = _resolve_overlaps(
        _find_local_alignments(words, word_positions, candidates, min_coverage)
    )
    sentence_matches = _find_sentence_alignments(
        _sentence_offsets(text, tokens),
        word_positions,
        candidates,
        min_coverage,
        local_matches,
    )
    notices = []
    for template, n_aligned, first, last in _resolve_overlaps(
        [*local_matches, *sentence_matches]
    ):
        coverage = n_aligned / len(template.words)
        notices.append(
            Notice(
                template.license,
                template.category,
                coverage,
                tokens[first].start(),
                tokens[last].end(),
            )
        )
    return notices


def _may_match(
    template: Template, word_positions: _WordPositions, min_coverage: float
) -> bool:
    """Check whether the text contains the keyword and enough of the template's words, in any order."""
    return template.words[template.required[0]] in word_positions and _meets_coverage(
        template,
        [idx for idx, word in enumerate(template.words) if word in word_positions],
        min_coverage,
    )


def _meets_coverage(
    template: Template, aligned: Collection[int], min_coverage: float
) -> bool:
    return len(aligned) >= min_coverage * len(template.words) and all(
        idx in aligned for idx in template.required
    )


def _resolve_overlaps(matches: Iterable[_Alignment]) -> list[_Alignment]:
    """Greedily select the best-ranked non-overlapping matches and return them in text order."""

    def sort_key(match: _Alignment) -> tuple[int, int, int]:
        return (
            -match.n_aligned,
            len(match.template.words),
            match.last_word - match.first_word,
        )

    selected: list[_Alignment] = []
    for match in sorted(matches, key=sort_key):
        idx = bisect_left(selected, match.first_word, key=lambda other: other.last_word)
        if idx == len(selected) or selected[idx].first_word > match.last_word:
            selected.insert(idx, match)
    return selected


def _find_local_alignments(
    words: list[str],
    word_positions: _WordPositions,
    templates: Sequence[Template],
    min_coverage: float,
) -> Iterator[_Alignment]:
    """Align each template around every occurrence of its keyword and yield the matches that meet ``min_coverage``."""
    for template in templates:
        keyword_idx = template.required[0]
        left_words = template.words[:keyword_idx][::-1]
        right_words = template.words[keyword_idx + 1 :]
        for pos in word_positions[template.words[keyword_idx]]:
            left_pairs = _align_outwards(
                left_words, words[max(pos - _search_width(left_words), 0) : pos][::-1]
            )
            right_pairs = _align_outwards(
                right_words, words[pos + 1 : pos + 1 + _search_width(right_words)]
            )
            pairs = {keyword_idx - 1 - i: pos - 1 - j for i, j in left_pairs} | {
                keyword_idx: pos
            }
            pairs |= {keyword_idx + 1 + i: pos + 1 + j for i, j in right_pairs}
            if _meets_coverage(template, pairs, min_coverage):
                yield _Alignment(
                    template, len(pairs), min(pairs.values()), max(pairs.values())
                )


def _search_width(template_words: Sequence[str]) -> int:
    return len(template_words) + len(template_words) // 4 + _SLACK_WORDS


def _align_outwards(
    template_words: Sequence[str], words: Sequence[str]
) -> list[tuple[int, int]]:
    """Align one side of a keyword, matching the common prefix first because nearby text may repeat its words."""
    prefix_len = next(
        (
            i
            for i, (expected, actual) in enumerate(zip(template_words, words))
            if expected != actual
        ),
        min(len(template_words), len(words)),
    )
    return [(i, i) for i in range(prefix_len)] + [
        (prefix_len + i, prefix_len + j)
        for i, j in align(template_words[prefix_len:], words[prefix_len:])
    ]


def _sentence_offsets(text: str, tokens: Sequence[re.Match]) -> list[int]:
    """Return the word offset at which each sentence starts, followed by the total word count."""
    ends = (
        bisect_left(tokens, end.end(), key=re.Match.start)
        for end in _SENTENCE_END.finditer(text)
    )
    return [0, *ends, len(tokens)]


def _find_sentence_alignments(
    sentence_offsets: list[int],
    word_positions: _WordPositions,
    templates: Sequence[Template],
    min_coverage: float,
    local_matches: list[_Alignment],
) -> Iterator[_Alignment]:
    """Align each template with the whole sentence around every occurrence of its keyword.

    This can extend a match in ``local_matches``, but cannot change its licence or reassign its words. A long
    sentence can contain a short template's words by chance, so at least two matched words must be adjacent.
    """
    for template in templates:
        keyword_idx = template.required[0]
        for pos in word_positions[template.words[keyword_idx]]:
            search_range = _get_search_range(
                pos, template.license, sentence_offsets, local_matches
            )
            if not search_range:
                continue
            left_chains = _find_alignment_chains(
                template,
                range(keyword_idx - 1, -1, -1),
                word_positions,
                pos,
                search_range,
            )
            right_chains = _find_alignment_chains(
                template,
                range(keyword_idx + 1, len(template.words)),
                word_positions,
                pos,
                search_range,
            )
            for left_chain, right_chain in product(left_chains, right_chains):
                pairs = dict(left_chain[::-1] + right_chain)
                if _meets_coverage(template, pairs, min_coverage) and any(
                    a + 1 == b for a, b in pairwise(pairs.values())
                ):
                    yield _Alignment(
                        template, len(pairs), min(pairs.values()), max(pairs.values())
                    )


def _get_search_range(
    keyword_pos: int,
    license: str,
    sentence_offsets: list[int],
    local_matches: list[_Alignment],
) -> range:
    """Return the word range to search around ``keyword_pos``: the enclosing sentences, bounded by adjacent matches."""
    n_ended = bisect_left(local_matches, keyword_pos, key=lambda match: match.last_word)
    n_started = bisect_right(
        local_matches, keyword_pos, key=lambda match: match.first_word
    )
    first = last = keyword_pos
    if n_started > n_ended:
        template, _, first, last = local_matches[n_ended]
        if template.license != license:
            return range(0)
    start = sentence_offsets[bisect_right(sentence_offsets, first) - 1]
    stop = sentence_offsets[bisect_right(sentence_offsets, last)]
    if n_ended:
        start = max(start, local_matches[n_ended - 1].last_word + 1)
    if n_started < len(local_matches):
        stop = min(stop, local_matches[n_started].first_word)
    return range(start, stop)


def _find_alignment_chains(
    template: Template,
    template_indices: range,
    word_positions: _WordPositions,
    keyword_pos: int,
    search_range: range,
) -> list[list[Pair]]:
    """Return the most compact alignment of each length on one side of the keyword, including its required words.

    Each step uses binary search to find a word's nearest position, to avoid rescanning a long sentence per keyword.
    """
    chains = [[(template.required[0], keyword_pos)]]
    for idx in template_indices:
        positions = word_positions.get(template.words[idx], [])
        extended_chains = []
        for chain in chains:
            _, end = chain[-1]
            nearest = (
                bisect_right(positions, end)
                if template_indices.step > 0
                else bisect_left(positions, end) - 1
            )
            if 0 <= nearest < len(positions) and positions[nearest] in search_range:
                extended_chains.append([*chain, (idx, positions[nearest])])
        candidates = (
            extended_chains if idx in template.required else chains + extended_chains
        )
        candidates.sort(key=lambda chain: -abs(chain[-1][1] - keyword_pos))
        chains = list({len(chain): chain for chain in candidates}.values())
    return chains
