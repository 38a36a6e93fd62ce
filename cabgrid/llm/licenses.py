"""Licence detection using prioritized signature rules.

A keyword prefilter means that most texts need only one pass over their words. When matches
overlap, the higher-priority rule wins; at equal priority, a match suppresses those it contains.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from cabgrid.llm import license_rules
from cabgrid.llm.frames import (
    nondeterministic_arrow_udf,
    text_bytes,
    with_struct_fields,
)

# Translation table that lowercases A-Z and replaces non-alphanumeric ASCII with spaces.
WORD_BYTES = re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower())
KEYWORD = re.compile("<([^<>]+)>")

# (kind, confidence, signatures by label), in descending order of priority.
KINDS = (
    ("denial", 0.2, license_rules.DENIALS),
    ("wording", 0.99, license_rules.WORDINGS),
    ("version", 0.95, license_rules.VERSIONS),
    ("base", 0.8, license_rules.BASE),
    ("name", 0.8, license_rules.NAMES),
    ("hint", 0.4, license_rules.HINTS),
)

DETECTION_TYPE = pa.struct(
    {
        "label": pa.string(),
        "kind": pa.string(),
        "confidence": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "suppressed": pa.bool_(),
    }
)
SCAN_TYPE = pa.struct({"n_words": pa.int64(), "detections": pa.list_(DETECTION_TYPE)})


@dataclass(frozen=True)
class LicenseRule:
    """A regex `pattern` over lowercase words, applied only to texts with the word `keyword`."""

    label: str
    kind: str
    confidence: float
    priority: int
    keyword: str
    pattern: str


def standard_rules() -> list[LicenseRule]:
    """Build rules from the signatures in `license_rules`, in tie-breaking order."""
    rules = []
    for rank, (kind, confidence, signatures_by_label) in enumerate(KINDS):
        for label, signatures in signatures_by_label.items():
            for signature in signatures:
                pattern = KEYWORD.sub(r"\1", signature)
                pattern = pattern.replace("{L}", license_rules.LICENCE)
                pattern = pattern.replace("{V}", license_rules.VERSION)
                keyword = KEYWORD.search(signature)[1]
                rules.append(
                    LicenseRule(
                        label, kind, confidence, len(KINDS) - rank, keyword, pattern
                    )
                )
    return rules


class LicenseScanner:
    """Matches text against compiled licence rules, indexed by keyword."""

    def __init__(self, rules: Sequence[LicenseRule]):
        self._rules = rules
        self._gated = defaultdict(list)
        for rule_index, rule in enumerate(rules):
            whole_word_pattern = re.compile(f" (?:{rule.pattern})(?= )".encode())
            self._gated[rule.keyword.encode()].append((rule_index, whole_word_pattern))
        self._keywords = frozenset(self._gated)

    def _matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield the rule index and the start and end word offsets of each match."""
        if matched_keywords := self._keywords.intersection(words):
            normalized_text = b" ".join([b"", *words, b""])
            space_offsets = list(
                accumulate((len(word) + 1 for word in words), initial=0)
            )
            for keyword in matched_keywords:
                for rule_index, pattern in self._gated[keyword]:
                    for match in pattern.finditer(normalized_text):
                        yield rule_index, *(
                            bisect_left(space_offsets, pos) for pos in match.span()
                        )

    def scan(self, text: bytes) -> dict:
        def precedence_key(match: tuple[int, int, int]) -> tuple:
            rule_index, start, end = match
            return -self._rules[rule_index].priority, start - end, rule_index, start

        words = text.translate(WORD_BYTES).split()
        # Map each word index to the accepted matches that cover it.
        accepted_spans, detections = defaultdict(list), []
        for rule_index, start, end in sorted(self._matches(words), key=precedence_key):
            rule = self._rules[rule_index]
            suppressed = any(
                priority > rule.priority or (span_start <= start and end <= span_end)
                for word_index in range(start, end)
                for priority, span_start, span_end in accepted_spans[word_index]
            )
            if not suppressed:
                for word_index in range(start, end):
                    accepted_spans[word_index].append((rule.priority, start, end))
            detections.append(
                (rule.label, rule.kind, rule.confidence, start, end, suppressed)
            )
        return {
            "n_words": len(words),
            "detections": sorted(detections, key=lambda d: d[3]),
        }


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """Scan each full `text` and add `n_words` and `detections`, sorted by start offset.

    Words are runs of ASCII letters, digits and any non-ASCII characters, so matching ignores ASCII
    case and punctuation. Each detection spans the zero-based word range [`start`, `end`). Detections
    overridden by an overlapping match are kept and marked `suppressed`. Rule order breaks ties.

    Null text is treated as empty and has no detections. Rows are scanned independently, and only
    `text` is read. Existing output columns are overwritten. Empty input returns an empty DataFrame.
    """
    scanner = LicenseScanner(standard_rules() if rules is None else rules)

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([scanner.scan(text.as_py()) for text in texts], SCAN_TYPE)

    return with_struct_fields(
        docs, nondeterministic_arrow_udf(scan, SCAN_TYPE)(text_bytes())
    )
