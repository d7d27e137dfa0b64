"""Labeled text spans. Offsets are in code points, and the end offset is exclusive."""

from collections.abc import Callable, Iterable

# (kind, start, end)
Span = tuple[str, int, int]

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


def sort_by_start(spans: Iterable[Span]) -> list[Span]:
    """Sort spans by start offset. The sort is stable."""
    return sorted(spans, key=lambda span: span[1])


def replace_spans(
    text: str, spans: Iterable[Span], placeholder_fn: Callable[[str], str]
) -> str | None:
    """Return `text` with each span replaced by the placeholder for its kind, or None if there are no spans.

    Overlapping spans are merged and use the first span's placeholder.
    """
    parts, last_end = [], 0
    for kind, start, end in sort_by_start(spans):
        if start >= last_end:
            parts += text[last_end:start], placeholder_fn(kind)
        last_end = max(last_end, end)
    return "".join([*parts, text[last_end:]]) if parts else None
