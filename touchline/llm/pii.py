"""Detect and redact personally identifiable information (PII).

Email addresses, IP addresses, card numbers and international phone numbers have fixed formats and are detected
by regexes with validation. Context-dependent PII, such as names, street addresses and dates of birth, is detected
by a conditional random field (CRF) over word shapes, trained on a small labelled table. The CRF also detects
email addresses that the regex misses or truncates: those with accented letters or a spelt-out at sign.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.crf import LinearChainCRF, fit_crf
from touchline.llm.spans import SPANS_TYPE, Span, sort_by_start, replace_spans
from touchline.llm.texts import CHUNK_SIZE, apply_text_udf, update_text, sanitized_text
from touchline.llm.word_shapes import (
    feature_count,
    extract_features,
    build_vocabulary,
    tokenize,
)

PATTERN_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Plain numbers are also matched and then skipped, which keeps the search linear on long runs of digits.
_NUMBER_OR_IP_PATTERN = re.compile(r"[0-9][0-9]*+((?:\.[0-9]++){3})?")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# BIO encoding: label 0 is outside any span. Kind k has begin label 2k + 1 and inside label 2k + 2.
_OUTSIDE_LABEL = 0
_MIN_WORD_COUNT = 4

# Longer lines are decoded as several independent sequences. Features and spans can still cross their boundaries.
_MAX_SEQUENCE_TOKENS = 2048


@dataclass(frozen=True)
class PiiTagger:
    """A trained CRF with its span kinds and vocabulary of context words."""

    kinds: tuple[str, ...]
    vocabulary: np.ndarray
    model: LinearChainCRF

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """Tag the lines of a batch of texts and return the spans for each text."""
        joined, offsets = _concat_texts(texts)
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        for passage_offset, passage in _split_passages(joined):
            for kind, start, end in self._tag(passage):
                text_index = (
                    np.searchsorted(offsets, passage_offset + start, side="right") - 1
                )
                shift = passage_offset - int(offsets[text_index])
                spans_by_text[text_index].append((kind, start + shift, end + shift))
        return spans_by_text

    def _tag(self, passage: str) -> Iterator[Span]:
        tokens = tokenize(passage)
        token_indices = np.arange(len(tokens.opens))
        index_in_line = token_indices - np.maximum.accumulate(
            token_indices * tokens.opens
        )
        labels = self.model.decode(
            extract_features(tokens, self.vocabulary),
            index_in_line % _MAX_SEQUENCE_TOKENS == 0,
        )
        in_span = labels != _OUTSIDE_LABEL
        continues_span = (
            in_span & np.roll(in_span, 1) & (labels % 2 == 0) & ~tokens.opens
        )
        first_indices = np.flatnonzero(in_span & ~continues_span)
        last_indices = np.flatnonzero(in_span & ~np.roll(continues_span, -1))
        for first, last in zip(first_indices, last_indices):
            yield self.kinds[(labels[first] - 1) // 2], int(tokens.starts[first]), int(
                tokens.ends[last]
            )


def train_tagger(labelled_df: DataFrame, max_examples: int = 20_000) -> PiiTagger:
    """Train a tagger on short texts labelled with `spans`, such as `pii_examples.generate_training_examples`.

    At most `max_examples` distinct rows are sampled by hash. Null spans and spans with a null field are
    ignored; where spans overlap, the later one takes precedence. Training data with no valid spans produces
    a tagger that detects nothing.
    """
    valid_spans = F.filter(
        F.col("spans").cast(SPANS_TYPE),
        lambda s: s["kind"].isNotNull() & (s["start"] < s["end"]),
    )
    examples = (
        labelled_df.select(
            sanitized_text().alias("text"),
            F.coalesce(valid_spans, F.array()).alias("spans"),
        )
        .distinct()
        .orderBy(F.xxhash64("text", "spans"))
        .limit(max_examples)
        .collect()
    )
    kinds = tuple(sorted({span.kind for example in examples for span in example.spans}))
    joined, offsets = _concat_texts([example.text for example in examples])
    tokens = tokenize(joined)

    labels = np.full(len(tokens.starts), _OUTSIDE_LABEL)
    for (text, spans), offset in zip(examples, offsets):
        for kind, start, end in spans:
            first = np.searchsorted(tokens.ends, offset + max(start, 0), side="right")
            span_labels = labels[
                first : np.searchsorted(tokens.starts, offset + min(end, len(text)))
            ]
            span_labels[:] = 2 * kinds.index(kind) + 2
            span_labels[:1] -= 1

    prev_label, next_label = np.indices([2 * len(kinds) + 1] * 2)
    allowed_transitions = (
        (next_label == _OUTSIDE_LABEL)
        | (next_label % 2 == 1)
        | (prev_label == next_label)
        | (prev_label == next_label - 1)
    )
    vocabulary = build_vocabulary(tokens, _MIN_WORD_COUNT)
    features = extract_features(tokens, vocabulary)
    model = fit_crf(
        features, tokens.opens, labels, feature_count(vocabulary), allowed_transitions
    )
    return PiiTagger(kinds, vocabulary, model)


def find_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Add `personal_data`: the PII spans in each text, sorted by start offset and then in `PATTERN_KINDS` order.

    Tagger spans supplement the regex matches and are dropped if fully covered by them. Null and empty texts have
    no spans. Lines are tagged independently, and those over `CHUNK_SIZE` characters are split at spaces first.
    Runs in a single pass without a shuffle.
    """

    def scan_personal_data(texts: list[str]) -> list[list[Span]]:
        return _find_all_spans(texts, tagger)

    return docs.withColumn(
        "personal_data",
        apply_text_udf(scan_personal_data, SPANS_TYPE, sanitized_text()),
    )


def redact_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`. No rows are dropped, and rows without PII are unchanged."""

    def redact(texts: list[str]) -> list[str | None]:
        texts_with_spans = zip(texts, _find_all_spans(texts, tagger))
        return [
            replace_spans(text, spans, lambda kind: f"[{kind.upper()}]")
            for text, spans in texts_with_spans
        ]

    return update_text(docs, apply_text_udf(redact, "string", sanitized_text()))


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each pattern that pass validation."""
    # Scan backwards from the @ for email addresses, since a left-to-right search is quadratic on long words.
    scan_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = scan_start + len(
            text[scan_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        scan_start = domain.end() if start < domain.start() else domain.start()
    for match in _NUMBER_OR_IP_PATTERN.finditer(text):
        if match[1] and all(float(octet) <= 255 for octet in match[0].split(".")):
            yield "ip", *match.span()
    for match in _CARD_PATTERN.finditer(text):
        if 12 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield "card", *match.span()
    for match in _PHONE_PATTERN.finditer(text):
        if 9 <= len(_extract_digits(match[0])) <= 15:
            yield "phone", *match.span()


def _extract_digits(number: str) -> str:
    return re.sub(r"[^0-9]+", "", number)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_all_spans(texts: list[str], tagger: PiiTagger) -> list[list[Span]]:
    results = []
    for text, tagger_spans in zip(texts, tagger.spans(texts)):
        pattern_spans = list(find_pattern_spans(text))
        covered = np.zeros(len(text), bool)
        for _, start, end in pattern_spans:
            covered[start:end] = True
        extra_spans = [
            (kind, start, end)
            for kind, start, end in tagger_spans
            if not covered[start:end].all()
        ]
        results.append(sort_by_start(pattern_spans + extra_spans))
    return results


def _concat_texts(texts: list[str]) -> tuple[str, np.ndarray]:
    """Return the texts joined with newlines, and the start offset of each."""
    return "\n".join(texts), np.cumsum([0, *(len(text) + 1 for text in texts)])


def _split_passages(text: str) -> Iterator[tuple[int, str]]:
    """Yield (offset, passage) pairs of bounded size, preferring to split at a newline and then at a space."""
    start = 0
    while start < len(text):
        end = start + CHUNK_SIZE
        if end < len(text):
            end = (
                text.rfind("\n", start, end) + 1
                or text.rfind(" ", start, end) + 1
                or end
            )
        yield start, text[start:end]
        start = end
