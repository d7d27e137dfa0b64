"""Vectorised tokenization and extraction of word-shape and context features."""

from dataclasses import dataclass

import numpy as np

from touchline.llm.hashing import slice_hasher

_UPPER = 1
_LOWER = 2
_DIGIT = 4
_SPACE = 8
_MARK = 16
_LONGEST_NUMBER, _LONGEST_WORD = 15, 3

# Shape ids 0-511 are words and 512-767 are punctuation. 768 pads positions beyond a line boundary.
_FIRST_MARK_SHAPE, _NO_SHAPE = 512, 768
_UNKNOWN_WORD = 0

# Context window: relative positions of the tokens used for shape features and word features.
_SHAPE_OFFSETS = (-2, -1, 0, 1, 2)
_WORD_OFFSETS = (-3, -2, -1, 0, 1, 2)


@dataclass(frozen=True)
class Tokens:
    """The tokens of a text, each a run of alphanumeric characters or of a single punctuation character.

    Attributes:
        starts, ends: Offsets in code points.
        opens: True for the first token of a line.
        shapes: Shape ids encoding a word's character classes, capitalisation and length, or the punctuation
            character. Both also encode whether the token follows the previous one without whitespace.
        spellings: Hashes of digit-free words, case-insensitive for Latin letters; 0 for other tokens.
    """

    starts: np.ndarray
    ends: np.ndarray
    opens: np.ndarray
    shapes: np.ndarray
    spellings: np.ndarray


def tokenize(text: str) -> Tokens:
    code_points = np.frombuffer(f"\n{text}\n".encode("utf-32-le"), np.uint32)
    classes = _character_classes(int(code_points.max()) + 1)[code_points]

    # Split into runs of word characters, whitespace or a single punctuation character, then drop the whitespace.
    run_key = np.where(classes == _MARK, code_points + 2, classes == _SPACE)
    boundaries = np.flatnonzero(run_key[1:] != run_key[:-1]) + 1
    is_token = classes[boundaries[:-1]] != _SPACE
    starts = boundaries[:-1][is_token]
    ends = boundaries[1:][is_token]
    class_mask = np.bitwise_or.reduceat(classes, boundaries)[:-1][is_token].astype(
        np.int32
    )

    length = np.minimum(
        ends - starts, np.where(class_mask & _DIGIT, _LONGEST_NUMBER, _LONGEST_WORD)
    )
    word_shapes = ((class_mask * 2 + (classes[starts] == _UPPER)) * 16 + length) * 2
    punctuation_shapes = _FIRST_MARK_SHAPE + np.minimum(code_points[starts], 127) * 2
    shapes = np.where(class_mask == _MARK, punctuation_shapes, word_shapes) + (
        classes[starts - 1] != _SPACE
    )

    is_line_start = np.zeros(len(starts) + 1, bool)
    is_line_start[np.searchsorted(starts, np.flatnonzero(code_points == ord("\n")))] = (
        True
    )
    word_hashes = slice_hasher(code_points | 0x20)(starts, ends) * (
        class_mask <= (_UPPER | _LOWER)
    )
    return Tokens(starts - 1, ends - 1, is_line_start[:-1], shapes, word_hashes)


def build_vocabulary(tokens: Tokens, min_count: int) -> np.ndarray:
    """Return the sorted word hashes seen at least `min_count` times, starting with 0 for unknown words."""
    word_hashes, counts = np.unique(tokens.spellings, return_counts=True)
    return np.union1d(word_hashes[counts >= min_count], np.zeros(1, np.uint64))


def feature_count(vocabulary: np.ndarray) -> int:
    return len(_SHAPE_OFFSETS) * (_NO_SHAPE + 1) + len(_WORD_OFFSETS) * len(vocabulary)


def extract_features(tokens: Tokens, vocabulary: np.ndarray) -> np.ndarray:
    """Return feature indices with shape (templates, tokens). Features never cross a line boundary."""
    candidate_ids = np.searchsorted(vocabulary, tokens.spellings, side="right") - 1
    word_ids = np.where(
        vocabulary[candidate_ids] == tokens.spellings, candidate_ids, _UNKNOWN_WORD
    )
    templates = [
        *(
            (tokens.shapes, offset, _NO_SHAPE, _NO_SHAPE + 1)
            for offset in _SHAPE_OFFSETS
        ),
        *(
            (word_ids, offset, _UNKNOWN_WORD, len(vocabulary))
            for offset in _WORD_OFFSETS
        ),
    ]
    num_tokens = len(word_ids)
    line_ids = np.cumsum(tokens.opens, dtype=np.int32)
    features = np.empty((len(templates), num_tokens), np.int32)
    base_index = 0
    for row, (values, offset, pad_value, cardinality) in zip(features, templates):
        target, source = (
            slice(max(0, shift), max(0, num_tokens + min(0, shift)))
            for shift in (-offset, offset)
        )
        row[:] = pad_value
        np.copyto(
            row[target], values[source], where=line_ids[target] == line_ids[source]
        )
        row += base_index
        base_index += cardinality
    return features


def _character_classes(size: int) -> np.ndarray:
    """Classify the first `size` code points. Letters without case count as lower case."""
    characters = np.arange(size, dtype=np.uint32).view("U1")
    predicates = (
        np.strings.isupper,
        np.strings.isalpha,
        np.strings.isdigit,
        np.strings.isspace,
    )
    classes = np.select(
        [predicate(characters) for predicate in predicates],
        [_UPPER, _LOWER, _DIGIT, _SPACE],
        _MARK,
    )
    return classes.astype(np.uint8)
