"""Rule-based detection of licences and rights statements in documents."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tripledger.llm.buffers import iter_texts
from tripledger.llm.license_rules import RULES, Priority, Rule
from tripledger.llm.words import split_words

CONFIDENCE = {
    Priority.MENTION: 0.5,
    Priority.NAME: 0.7,
    Priority.VERSION: 0.85,
    Priority.WORDING: 0.95,
    Priority.TAG: 1.0,
}
_DETECTION_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "label": pa.string(),
        "pattern": pa.string(),
        "confidence": pa.float64(),
        "suppressed": pa.bool_(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "detections": pa.list_(_DETECTION_TYPE)}
)

# (rule index, start, end), where [start, end) is the matched word span.
Match = tuple[int, int, int]


class LicenseScanner:
    """Regex scanner that selects candidate rules with a single-pass Aho-Corasick keyword prefilter."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = rules
        self._patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules
        ]
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            rule_ids_by_keyword[f" {rule.keyword}"].append(rule_id)
        self._keywords = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._keywords.add_word(keyword, tuple(rule_ids))
        self._keywords.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        words = split_words(text)
        normalized = b" " + b" ".join(words) + b" "
        rule_groups = {
            rule_ids for _, rule_ids in self._keywords.iter(normalized.decode())
        }
        candidate_ids = [rule_id for rule_ids in rule_groups for rule_id in rule_ids]
        byte_matches = [
            (i, *match.span())
            for i in candidate_ids
            for match in self._patterns[i].finditer(normalized)
        ]
        if not byte_matches:
            return len(words), []
        space_offsets = np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" "))
        matches = [
            (rule_id, *space_offsets.searchsorted(span).tolist())
            for rule_id, *span in byte_matches
        ]
        return len(words), sorted(self._resolved(matches))

    def _resolved(self, matches: list[Match]) -> Iterator[tuple]:
        """Resolve overlaps greedily by priority, then length, then rule order, flagging suppressed matches."""
        accepted_spans: dict[int, list[tuple[Priority, int, int]]] = defaultdict(list)
        for rule_id, start, end in sorted(
            matches, key=lambda m: (-self._rules[m[0]].priority, m[1] - m[2], m[0])
        ):
            rule = self._rules[rule_id]
            suppressed = any(
                priority > rule.priority or (span_start <= start and end <= span_end)
                for word_idx in range(start, end)
                for priority, span_start, span_end in accepted_spans[word_idx]
            )
            if not suppressed:
                for word_idx in range(start, end):
                    accepted_spans[word_idx].append((rule.priority, start, end))
            yield start, end, rule.label, rule.pattern, CONFIDENCE[
                rule.priority
            ], suppressed


def scan_licenses(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Scan each text for licences and return a struct of ``n_words`` and ``detections``, sorted by position.

    Each detection has a word span from ``start`` to ``end`` (exclusive), and its rule's ``label``, ``pattern``
    and ``confidence``. It is ``suppressed`` if it overlaps an accepted detection of higher priority or is
    contained in any accepted detection, so "CC BY-NC 4.0" does not also count as CC BY. Ties on span and
    priority are broken by rule order.

    Null and empty texts have zero words. Each text is scanned independently and in full, including duplicates.
    No other columns are read and no shuffle is required.
    """

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(rules)
        for texts in batches:
            yield pa.array(
                [scanner.scan(text_bytes) for text_bytes in iter_texts(texts)],
                _SCAN_RESULT_TYPE,
            )

    return scan(text)
