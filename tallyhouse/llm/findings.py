"""Text spans reported by scanners, with helpers to serialize, deduplicate and mask them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

FINDINGS_TYPE = (
    "array<struct<kind: string, start: long, end: long, score: double, base: boolean>>"
)

_ARROW_FINDING = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
        "base": pa.bool_(),
    }
)


class Finding(NamedTuple):
    """A span in code points, end exclusive. A ``base`` finding is kept regardless of its score."""

    kind: str
    start: int
    end: int
    score: float
    base: bool


def to_findings_array(findings: Sequence[Sequence[Finding]]) -> pa.Array:
    """Convert per-text findings to an Arrow array of ``FINDINGS_TYPE``."""
    return pa.array(findings, pa.list_(_ARROW_FINDING))


def iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield the row index and value of each text that contains a match for ``pattern``.

    Prefilters with Arrow's linear-time regex engine. Most texts don't match, so they are never
    converted to Python strings.
    """
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield row, texts[row].as_py()


def drop_nested_findings(findings: Iterable[Finding]) -> list[Finding]:
    """Sort findings by position and drop non-base findings contained in another finding."""
    retained, max_end = [], 0
    for finding in sorted(
        findings, key=lambda f: (f.start, -f.end, not f.base, -f.score)
    ):
        if finding.base or finding.end > max_end:
            retained.append(finding)
            max_end = max(max_end, finding.end)
    return retained


def mask_findings(texts: pa.Array, findings: Sequence[Sequence[Finding]]) -> pa.Array:
    """Replace each finding with ``<KIND>``. Overlapping findings share the first placeholder."""
    masked_texts = [
        _mask_text(texts[row].as_py(), spans)
        for row, spans in enumerate(findings)
        if spans
    ]
    has_findings = pa.array([bool(spans) for spans in findings], pa.bool_())
    return pc.replace_with_mask(texts, has_findings, pa.array(masked_texts, texts.type))


def _mask_text(text: str, findings: Sequence[Finding]) -> str:
    parts, max_end = [], 0
    for finding in findings:
        if finding.start >= max_end:
            parts += [text[max_end : finding.start], f"<{finding.kind.upper()}>"]
        max_end = max(max_end, finding.end)
    return "".join([*parts, text[max_end:]])
