"""License notice detection using conditional compression.

The words around a cue keyword such as "license" form a candidate block. Each block is compressed
once without a dictionary and once with each notice as a Zstandard raw dictionary: the larger the
size reduction, the more of that notice the block contains. Notices that score high enough are then
diffed against the block word by word, which distinguishes similar licenses and reports any edits.

A false "permissive" is the most costly error. A match therefore gets its license's terms only if
all edits fall within replaceable parts and the enclosing sentence adds no qualifier. Otherwise its
terms are unknown.
"""

from __future__ import annotations

import re
import sys
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from difflib import SequenceMatcher
from functools import lru_cache
from zlib import crc32

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    lit,
    sort_array,
    try_element_at,
)
from pyspark.sql.pandas.types import from_arrow_type

from ledgerlake.llm.kernels import apply_kernel
from ledgerlake.llm.license_notices import (
    LICENSE_CATEGORIES,
    UNKNOWN,
    LicenseNotice,
    build_standard_notices,
)

# Prefilter for candidates: a notice, or the context of a license name, must match this pattern.
CUE_PATTERN = (
    r"licen[cs]|copyright|permission|redistribut|reserved"
    r"|(?:released|available|distributed|published|provided)\W+under"
)

# "GPLv3", "GPL-3.0" and "GPL, version 3" all normalize to the same two tokens.
_WORD_RE = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+(?=[vV]\d)|[^\W\d_]+")
_IGNORED_WORDS = frozenset({"v", "version"})
_SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "noderivs": "noderivatives",
}
_LIST_NUMBER_RE = re.compile(r"\d")
# Maximum number of consecutive unrelated words allowed inside a notice.
_MAX_GAP = 8

# These patterns match the normalized words around a notice, each followed by a space.
_LEAD_IN_WORDS = 12
_SPDX_TAG = "spdx license identifier "
_UNDER_PATTERN = r"\bunder (?:(?:the|a|an|either|both|terms|and|conditions|of) )*$"
_LEAD_IN_RE = re.compile(rf"{_UNDER_PATTERN}|{_SPDX_TAG}$")
_NEGATION_RE = re.compile(
    rf"\b(?:not|never|no longer|\w+n t) (?:\w+ )?{_UNDER_PATTERN}"
)
_HEDGE_RE = re.compile(
    r"\b(?:not?|never|nor|neither|none|nothing|cannot|\w+n t|was|were|formerly|previously|until"
    r"|will|would|might|if|unless|except|only|noncommercial|commercial) "
)
_NAME_SUFFIX_PATTERN = (
    r"(?:(?:licenses?|public|international|unported|generic|universal|only"
    r"|or (?:at your option )?(?:any )?later) )*"
)
_CONJUNCTION_RE = re.compile(rf"{_NAME_SUFFIX_PATTERN}(?:(?:and|or|the|a) )*")
_ALLOWED_SUFFIX_RE = re.compile(
    rf"{_NAME_SUFFIX_PATTERN}(?:at your option |the license )?(?:$|see |https? |www )"
    r"|and to permit persons to whom the software is furnished to do so "
    r"(?:$|subject to the following conditions (?:$|the above copyright notice ))"
)
_SENTENCE_END_RE = re.compile(r"[.!?]\S*\s|\n[^\n]*\n")

_FINDING_TYPE = pa.struct(
    [
        ("license", pa.string()),
        ("terms", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("reduction", pa.float64()),
        ("similarity", pa.float64()),
        ("missing_words", pa.list_(pa.string())),
        ("added_words", pa.list_(pa.string())),
        ("modified", pa.bool_()),
    ]
)


@dataclass(frozen=True)
class Finding:
    """A confirmed match spanning ``[start, end)`` and its diff against the reference notice."""

    license: str
    terms: str
    start: int
    end: int
    reduction: float
    similarity: float
    missing_words: list[str]
    added_words: list[str]
    modified: bool


def scan_licenses(
    docs_df: DataFrame,
    notices: Sequence[LicenseNotice] | None = None,
    text: str = "text",
    cues: str = CUE_PATTERN,
    min_reduction: float = 0.25,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Add columns for each document's ``findings``, distinct ``licenses`` and strictest ``terms``.

    Each finding has the fields of :class:`Finding`, with zero-based code point offsets.
    ``reduction`` is the number of bytes saved by using the notice as a dictionary, relative to the
    bytes saved when compressing the notice itself. ``similarity`` is the fraction of matching
    words, ignoring case, punctuation and line breaks. Overlaps are resolved in favor of the highest
    count of matching minus differing words, with ties going to the notice listed first. ``notices``
    defaults to the standard notices.

    A finding is ``modified`` if its wording differs or its sentence qualifies it. Its terms are
    then unknown, unless the license's own terms are stricter. "A and B" and "A or B" produce one
    finding per license. An explicitly negated license produces none.

    Null or empty texts, and texts without a notice, get no findings and null terms. Texts are
    scanned in full regardless of length. All input rows and columns are preserved, including
    duplicate rows. No shuffle is required, and an empty input returns an empty DataFrame.
    """
    notices = build_standard_notices() if notices is None else list(notices)
    for notice in notices:
        has_cue = notice.is_name or re.search(cues, notice.wording, re.IGNORECASE)
        if notice.terms not in LICENSE_CATEGORIES or not has_cue:
            raise ValueError(
                f"a notice of {notice.license} has unknown terms or matches no cue"
            )
    scan_col = apply_kernel(
        docs_df.sparkSession,
        lambda: LicenseScanner(notices, cues, min_reduction, min_similarity).scan_batch,
        col(text),
        from_arrow_type(pa.list_(_FINDING_TYPE)).simpleString(),
    )
    findings = col("findings")
    matched_terms = F.filter(
        lit(list(LICENSE_CATEGORIES)),
        lambda category: array_contains(findings["terms"], category),
    )
    return docs_df.withColumn("findings", scan_col).withColumns(
        {
            "licenses": sort_array(array_distinct(findings["license"])),
            "terms": try_element_at(matched_terms, lit(-1)),
        }
    )


class TokenizedText:
    """The normalized word tokens of a text and their character offsets."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.spelled = []
        self.starts = array("l")
        self.ends = array("l")
        for match in _WORD_RE.finditer(text):
            word = match[0].lower().removesuffix(".0")
            if word not in _IGNORED_WORDS:
                self.spelled.append(sys.intern(_SPELLING_VARIANTS.get(word, word)))
                self.starts.append(match.start())
                self.ends.append(match.end())

    def between(self, start: int, end: int) -> str:
        """Return the words in ``[start, end)`` as one string, each followed by a space."""
        return "".join(f"{word} " for word in self.spelled[max(start, 0) : end])

    def begins_sentence(self, index: int, by_line: bool = False) -> bool:
        """Check if a word follows a sentence end or blank line, or is capitalized on a new line."""
        if not 0 < index < len(self.spelled):
            return True
        gap = self.text[self.ends[index - 1] : self.starts[index]]
        split_on_newline = (
            by_line or self.text[self.starts[index] : self.ends[index]].istitle()
        )
        return bool(_SENTENCE_END_RE.search(gap)) or (split_on_newline and "\n" in gap)


def _build_compressor(dictionary: Sequence[str] = ()) -> zstandard.ZstdCompressor:
    raw_dict = zstandard.ZstdCompressionDict(
        _encode_words(dictionary), zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        level=19, dict_data=raw_dict if dictionary else None
    )


def _encode_words(words: Sequence[str]) -> bytes:
    # Append a checksum so that matching even a short word saves more bytes than it costs to encode.
    # Pad the end because the compressor does not search for matches in the last few bytes.
    encoded_words = (word.encode() for word in words)
    return (
        b" "
        + b"".join(b"%b%08x " % (word, crc32(word)) for word in encoded_words)
        + bytes(8)
    )


class LicenseScanner:
    """Scans texts against a fixed list of notices, caching the results for recent blocks."""

    def __init__(
        self,
        notices: Sequence[LicenseNotice],
        cues: str,
        min_reduction: float,
        min_similarity: float,
    ) -> None:
        self.notices = notices
        self.cues = re.compile(cues, re.IGNORECASE)
        self.min_reduction = min_reduction
        self.min_similarity = min_similarity
        self.wordings = [
            tuple(TokenizedText(notice.wording).spelled) for notice in notices
        ]
        # All bigrams in the notices, plus a unigram for each single-word notice.
        self.phrases = {
            words[i : i + 2]
            for words in self.wordings
            for i in range(max(len(words) - 1, 1))
        }
        # Maximum span of a match in words, including all allowed insertions.
        self.reach = (
            int(max(map(len, self.wordings), default=1) / min_similarity) + _MAX_GAP
        )
        self.plain = _build_compressor()
        self.primed = [_build_compressor(words) for words in self.wordings]
        self.own_savings = [
            max(
                len(self.plain.compress(_encode_words(words)))
                - len(compressor.compress(_encode_words(words))),
                1,
            )
            for words, compressor in zip(self.wordings, self.primed)
        ]
        self.judge = lru_cache(4096)(self._judge)

    def scan_batch(self, texts: pa.Array) -> pa.ListArray:
        """Return the list of findings for each text in the batch."""
        cue_mask = pc.match_substring_regex(
            texts, self.cues.pattern, ignore_case=True
        ).to_pylist()
        findings = [
            [asdict(finding) for finding in self.scan(text.as_py())] if has_cue else []
            for text, has_cue in zip(texts, cue_mask)
        ]
        return pa.array(findings, pa.list_(_FINDING_TYPE))

    def scan(self, text: str) -> list[Finding]:
        """Return the license notices declared in a text, ordered by position."""
        tokens, findings = TokenizedText(text), []
        statements = self._statements(tokens)
        prev_ends = [0, *(statement[-1].end for statement in statements)]
        next_starts = [
            *(statement[0].start for statement in statements[1:]),
            len(tokens.spelled),
        ]
        for statement, prev_end, next_start in zip(statements, prev_ends, next_starts):
            start, end = statement[0].start, statement[-1].end
            if _NEGATION_RE.search(tokens.between(start - _LEAD_IN_WORDS, start)):
                continue
            is_qualified = _has_qualifier(
                tokens, range(start, prev_end, -1), range(end, next_start)
            )
            for finding in statement:
                if finding.modified or is_qualified:
                    terms = max(finding.terms, UNKNOWN, key=LICENSE_CATEGORIES.index)
                    finding = replace(finding, terms=terms, modified=True)
                char_span = {
                    "start": tokens.starts[finding.start],
                    "end": tokens.ends[finding.end - 1],
                }
                findings.append(replace(finding, **char_span))
        return findings

    def _statements(self, tokens: TokenizedText) -> list[list[Finding]]:
        """Group matches into statements: one notice, or a list of license names after a lead-in.

        Any other license name is only a mention and is dropped.
        """
        statements, names_end = [], None
        for notice_idx, finding in self._winners(tokens):
            if not self.notices[notice_idx].is_name:
                statements.append([finding])
                names_end = None
            elif _LEAD_IN_RE.search(
                tokens.between(finding.start - _LEAD_IN_WORDS, finding.start)
            ):
                statements.append([finding])
                names_end = finding.end
            elif names_end and _continues_list(tokens, names_end, finding.start):
                statements[-1].append(finding)
                names_end = finding.end
            else:
                names_end = None
        return statements

    def _winners(self, tokens: TokenizedText) -> list[tuple[int, Finding]]:
        """Return the best non-overlapping ``(notice index, finding)`` pairs in text order."""
        candidates = [
            (
                score,
                notice_idx,
                replace(
                    finding,
                    start=block_start + finding.start,
                    end=block_start + finding.end,
                ),
            )
            for block_start, block_end in self._blocks(tokens)
            for score, notice_idx, finding in self.judge(
                tuple(tokens.spelled[block_start:block_end])
            )
        ]
        covered = bytearray(len(tokens.spelled))
        selected = []
        for _, notice_idx, finding in sorted(
            candidates, key=lambda candidate: (-candidate[0], candidate[1])
        ):
            if covered.find(1, finding.start, finding.end) < 0:
                covered[finding.start : finding.end] = b"\1" * (
                    finding.end - finding.start
                )
                selected.append((notice_idx, finding))
        return sorted(selected, key=lambda match: match[1].start)

    def _blocks(self, tokens: TokenizedText) -> Iterator[tuple[int, int]]:
        """Yield candidate blocks: word spans near a cue that are dense in n-grams from the notices.

        Long spans are split into blocks that overlap by the length of the longest notice.
        """
        words = tokens.spelled
        ngram_spans = (
            (i, i + 1 + (bigram in self.phrases))
            for i, bigram in enumerate(zip(words, [*words[1:], ""]))
            if bigram in self.phrases or bigram[:1] in self.phrases
        )
        for start, end in _merge_spans(ngram_spans, _MAX_GAP):
            search_start = tokens.starts[max(start - _LEAD_IN_WORDS, 0)]
            if self.cues.search(
                tokens.text, search_start, tokens.ends[min(end + 1, len(words) - 1)]
            ):
                for block_start in range(
                    start, max(end - self.reach, start + 1), self.reach
                ):
                    yield block_start, min(block_start + 2 * self.reach, end)

    def ranking(self, block: Sequence[str]) -> list[tuple[float, int]]:
        """Return the ``(reduction, notice index)`` pairs that meet the threshold, highest first."""
        data = _encode_words(block)
        baseline_size = len(self.plain.compress(data))
        reductions = [
            (baseline_size - len(compressor.compress(data))) / own_savings
            for compressor, own_savings in zip(self.primed, self.own_savings)
        ]
        ranked = sorted(enumerate(reductions), key=lambda entry: -entry[1])
        return [
            (reduction, notice_idx)
            for notice_idx, reduction in ranked
            if reduction >= self.min_reduction
        ]

    def _judge(self, block: tuple[str, ...]) -> list[tuple[int, int, Finding]]:
        """Return ``(score, notice index, finding)`` for each confirmed match in a block.

        Finding positions are word offsets within the block.
        """
        candidates = []
        for reduction, notice_idx in self.ranking(block):
            notice, reference = self.notices[notice_idx], self.wordings[notice_idx]
            for start, end, edits in _find_alignments(reference, block):
                missing = [reference[i] for deleted, _ in edits for i in deleted]
                added = [word for _, inserted in edits for word in inserted]
                num_matching = len(reference) - len(missing)
                similarity = num_matching / max(len(reference), end - start)
                if similarity >= (1 if notice.is_name else self.min_similarity):
                    modified = not all(
                        _is_allowed_edit(notice, *edit) for edit in edits
                    )
                    details = (
                        start,
                        end,
                        reduction,
                        similarity,
                        missing,
                        added,
                        modified,
                    )
                    score = num_matching - len(missing) - len(added)
                    candidates.append(
                        (
                            score,
                            notice_idx,
                            Finding(notice.license, notice.terms, *details),
                        )
                    )
        return candidates


def _is_allowed_edit(
    notice: LicenseNotice, deleted: range, inserted: Sequence[str]
) -> bool:
    """Check if an edit only adds list numbering or falls within a replaceable part."""
    if not deleted and all(map(_LIST_NUMBER_RE.fullmatch, inserted)):
        return True
    for part in notice.replaceable:
        start = len(TokenizedText(notice.wording.partition(part)[0]).spelled)
        if start <= deleted.start and deleted.stop <= start + len(
            TokenizedText(part).spelled
        ):
            return True
    return False


def _continues_list(tokens: TokenizedText, prev_end: int, next_start: int) -> bool:
    has_conjunction = _CONJUNCTION_RE.fullmatch(tokens.between(prev_end, next_start))
    return bool(has_conjunction) and not any(
        map(tokens.begins_sentence, range(prev_end, next_start + 1))
    )


def _has_qualifier(tokens: TokenizedText, before: range, after: range) -> bool:
    """Check if a statement's sentence hedges it or continues with anything but an allowed suffix.

    ``before`` and ``after`` run outward from the statement to the adjacent statements. An SPDX tag
    ends at the end of its line.
    """
    is_spdx_tag = tokens.between(before.start - _LEAD_IN_WORDS, before.start).endswith(
        _SPDX_TAG
    )
    sentence_start = next(
        (i for i in before if tokens.begins_sentence(i, is_spdx_tag)), before.stop
    )
    sentence_end = next(
        (i for i in after if tokens.begins_sentence(i, is_spdx_tag)), after.stop
    )
    is_hedged = _HEDGE_RE.search(tokens.between(sentence_start, before.start))
    return bool(is_hedged) or not _ALLOWED_SUFFIX_RE.match(
        tokens.between(after.start, sentence_end)
    )


def _merge_spans(spans: Iterator[tuple[int, int]], max_gap: int) -> list[list[int]]:
    """Merge spans that are at most ``max_gap`` apart. The input must be sorted by start."""
    merged = []
    for start, end in spans:
        if merged and start - merged[-1][1] <= max_gap:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged


def _find_alignments(
    reference: Sequence[str], block: Sequence[str]
) -> Iterator[tuple[int, int, list]]:
    """Yield ``(start, end, edits)`` for each approximate match of ``reference`` in a block.

    Each edit is a pair of deleted reference positions and inserted words. Each alignment is
    anchored on the longest common run of words not already covered by another alignment.
    """
    matcher = SequenceMatcher(None, reference, block, autojunk=False)
    margin = len(reference) // 4 + 1
    pending = [(0, len(block))]
    while pending:
        low, high = pending.pop()
        anchor = matcher.find_longest_match(0, len(reference), low, high)
        if anchor.size < min(2, len(reference)):
            continue
        window_start = max(anchor.b - anchor.a - margin, low)
        window = block[
            window_start : min(anchor.b - anchor.a + len(reference) + margin, high)
        ]
        opcodes = SequenceMatcher(None, reference, window, autojunk=False).get_opcodes()
        equal_ops = [op for op in opcodes if op[0] == "equal"]
        start, end = equal_ops[0][3], equal_ops[-1][4]
        edits = [
            (
                range(delete_start, delete_end),
                window[max(insert_start, start) : min(insert_end, end)],
            )
            for tag, delete_start, delete_end, insert_start, insert_end in opcodes
            if tag != "equal"
        ]
        yield window_start + start, window_start + end, edits
        pending += [(low, window_start + start), (window_start + end, high)]
