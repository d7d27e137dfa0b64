"""Detect and remove benchmark contamination in a training corpus.

Texts are normalised into words: runs of ASCII letters, digits and non-ASCII characters, with A to Z
lower-cased. A *window* is a word n-gram from a benchmark item, or the whole item if it has fewer than n words.
All window hashes are broadcast. Each task hashes the n-grams of its documents and verifies hash matches
against the benchmark text. The corpus is never shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.hashing import slice_hasher
from touchline.llm.spans import replace_spans
from touchline.llm.texts import (
    apply_text_udf,
    update_text,
    text_bytes,
    unique_column_name,
    sanitized_text,
)
from touchline.operators.ordered import build_ordered_groups, total
from touchline.session import checkpointed, materialise

WINDOW_WORDS = 13

# A document is contaminated if at least 1 / WORDS_PER_HIT of its words are covered by matching windows.
WORDS_PER_HIT = 20

# Bytes of benchmark text per broadcast. The index is about 6x this size, and at most 20x.
BROADCAST_BYTES = 16 * 1024**2

_OVERLAP = """struct<
    n_words: bigint, n_hit: bigint, item_ids: array<string>,
    passages: array<struct<start: bigint, end: bigint, first_word: bigint, end_word: bigint>>>"""
_NORMAL_FORM = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_BLOCK_WORDS = 100_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Compare documents against a benchmark table of `item_id` and `text`, and add these columns:

    - `n_words`, `n_hit`: the total word count and the number of words covered by a matching window;
    - `item_ids`: the distinct IDs of the matched items, sorted as strings; a null ID becomes the empty string;
    - `passages`: spans of consecutive matched words, as code point offsets (`start`, `end`) and word indices;
    - `contaminated`: whether there is a match and at least 1 / `words_per_hit` of the words are matched.

    Null and empty texts have no words, so such documents are clean and such items match nothing. A benchmark
    larger than `broadcast_bytes` is broadcast in chunks, with one corpus pass per chunk and the same result.
    """
    overlap_df, overlap_col = _with_overlap(
        docs, benchmark, window_words, broadcast_bytes
    )
    fields = {
        field: F.col(overlap_col)[field]
        for field in ("n_words", "n_hit", "item_ids", "passages")
    }
    is_contaminated = _is_contaminated(F.col(overlap_col), words_per_hit)
    return overlap_df.withColumns({**fields, "contaminated": is_contaminated}).drop(
        overlap_col
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop the documents that `find_contamination` flags as contaminated, leaving the rest unchanged."""
    overlap_df, overlap_col = _with_overlap(
        docs, benchmark, window_words, broadcast_bytes
    )
    return overlap_df.where(~_is_contaminated(F.col(overlap_col), words_per_hit)).drop(
        overlap_col
    )


def cut_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove the passages reported by `find_contamination` from each text. No rows are dropped."""

    def cut_passages(
        texts: list[str], passages_per_text: list[list[dict]]
    ) -> list[str | None]:
        spans_per_text = (
            [("benchmark", p["start"], p["end"]) for p in passages]
            for passages in passages_per_text
        )
        return [
            replace_spans(text, spans, lambda kind: "")
            for text, spans in zip(texts, spans_per_text)
        ]

    overlap_df, overlap_col = _with_overlap(
        docs, benchmark, window_words, broadcast_bytes
    )
    hit_text = F.when(F.col(overlap_col)["n_hit"] > 0, sanitized_text()).otherwise("")
    return update_text(
        overlap_df,
        apply_text_udf(
            cut_passages, "string", hit_text, F.col(overlap_col)["passages"]
        ),
    ).drop(overlap_col)


def _is_contaminated(overlap: Column, words_per_hit: int) -> Column:
    return (overlap["n_hit"] > 0) & (
        words_per_hit * overlap["n_hit"] >= overlap["n_words"]
    )


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int, broadcast_bytes: int
) -> tuple[DataFrame, str]:
    """Add a temporary column of type `_OVERLAP` and return the DataFrame and the column name."""
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    overlap_col = unique_column_name(docs, "overlap")
    docs = docs.withColumn(overlap_col, F.lit(None).cast(_OVERLAP))
    for chunk_idx, chunk in enumerate(_split_benchmark(benchmark, broadcast_bytes)):
        index = docs.sparkSession.sparkContext.broadcast(
            vars(_WindowSet.of(chunk.collect(), window_words))
        )

        def scan_windows(
            texts: list[bytes], earlier: list[dict | None], index=index
        ) -> list[tuple]:
            return _compute_overlaps(texts, earlier, _WindowSet(**index.value))

        # Checkpoint between passes so that an executor holds only one benchmark chunk at a time.
        docs = checkpointed(docs) if chunk_idx else docs
        docs = docs.withColumn(
            overlap_col,
            apply_text_udf(scan_windows, _OVERLAP, text_bytes(), F.col(overlap_col)),
        )
    return docs, overlap_col


def _split_benchmark(benchmark: DataFrame, target_bytes: int) -> list[DataFrame]:
    """Split the benchmark into chunks. A chunk may exceed `target_bytes`, but by less than one item."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.select(
        item_id.alias("item_id"), text_bytes().alias("text")
    ).where("length(text) > 0")
    size = F.octet_length("item_id") + F.octet_length("text")
    if (items.agg(F.sum(size)).first()[0] or 0) <= target_bytes:
        return [items]
    running_totals = build_ordered_groups(
        items.distinct(), [], [F.xxhash64("item_id", "text")]
    ).running(end=total(size))
    chunked_items = materialise(
        running_totals.rows().withColumn(
            "part", F.floor((F.col("end") - 1) / target_bytes)
        )
    )
    chunk_ids = sorted(
        row.part for row in chunked_items.select("part").distinct().collect()
    )
    return [
        chunked_items.where(F.col("part") == chunk_id).select("item_id", "text")
        for chunk_id in chunk_ids
    ]


@dataclass(frozen=True)
class _Words:
    """The words of a batch of texts, indexed consecutively across the batch.

    Attributes:
        normal: The concatenated normalised words, each followed by one space.
        offsets: The start offset of each word in `normal`, followed by the length of `normal`.
        origins: The byte offset of each word in its original text.
        firsts: The index of each text's first word, followed by the total word count.
    """

    normal: bytes
    offsets: np.ndarray
    origins: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "_Words":
        data = np.frombuffer(
            b" ".join([b"", *texts, b""]).translate(_NORMAL_FORM), np.uint8
        )
        in_word = data != 32
        word_starts = np.flatnonzero(in_word[1:] & ~in_word[:-1])
        normalised = data[1:][in_word[1:] | in_word[:-1]]
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        text_bounds = np.searchsorted(word_starts, text_starts)
        raw_offsets = word_starts - np.repeat(text_starts[:-1], np.diff(text_bounds))
        return cls(
            normalised.tobytes(),
            np.append(0, np.flatnonzero(normalised == 32) + 1),
            raw_offsets,
            text_bounds,
        )

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.firsts, word_indices, side="right") - 1

    def hashes(self, lengths: Sequence[int]) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (n-gram length, first word index, n-gram hashes) for each block of words and each length."""
        for block_start in range(0, len(self.origins) if lengths else 0, _BLOCK_WORDS):
            bounds = self.offsets[
                block_start : block_start + _BLOCK_WORDS + max(lengths)
            ]
            hash_slices = slice_hasher(
                np.frombuffer(self.normal, np.uint8)[bounds[0] : bounds[-1]]
            )
            bounds = bounds - bounds[0]
            for length in lengths:
                yield length, block_start, hash_slices(
                    bounds[:-length][:_BLOCK_WORDS], bounds[length:][:_BLOCK_WORDS]
                )


@dataclass(frozen=True)
class _WindowSet:
    """A hash set of benchmark windows, stored in flat arrays.

    Attributes:
        occupied: A prefilter indexed by a hash's top bits, true if any window hash has that prefix.
        hashes: The window hashes in ascending order; `starts`, `ends` and `items` are parallel arrays.
        normal: The normalised item text that `starts` and `ends` index into.
    """

    lengths: list[int]
    occupied: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    items: np.ndarray
    item_ids: list[str]
    normal: bytes

    @classmethod
    def of(cls, items: Sequence[tuple[str, bytes]], window_words: int) -> "_WindowSet":
        words = _Words.of([text for _, text in items])
        item_lengths = np.minimum(np.diff(words.firsts), window_words)
        lengths = np.unique(item_lengths[item_lengths > 0]).tolist()
        hashes = [np.zeros(0, np.uint64)]
        locations = [np.zeros((3, 0), np.int32)]
        for length, block_start, block_hashes in words.hashes(lengths):
            positions = block_start + np.arange(len(block_hashes))
            item_indices = words.owners(positions)
            is_window = (item_lengths[item_indices] == length) & (
                positions + length <= words.firsts[item_indices + 1]
            )
            hashes.append(block_hashes[is_window])
            block_locations = np.array(
                [
                    words.offsets[positions],
                    words.offsets[positions + length],
                    item_indices,
                ],
                np.int32,
            )
            locations.append(block_locations[:, is_window])
        hashes = np.concatenate(hashes)
        order = np.argsort(hashes)
        occupied = np.zeros(2 ** max(20, len(hashes).bit_length() + 3), bool)
        occupied[_top_bits(hashes, occupied)] = True
        item_ids = [item_id for item_id, _ in items]
        return cls(
            lengths,
            occupied,
            hashes[order],
            *np.hstack(locations)[:, order],
            item_ids,
            words.normal,
        )

    def occurrences(
        self, words: _Words
    ) -> Iterator[tuple[int, int, int, frozenset[str]]]:
        """Yield (text index, first word index, end word index, item IDs) for each verified match in `words`."""
        match_cache: dict[bytes, frozenset[str]] = {}
        for length, block_start, block_hashes in words.hashes(self.lengths):
            positions = np.flatnonzero(
                self.occupied[_top_bits(block_hashes, self.occupied)]
            )
            low, high = (
                np.searchsorted(self.hashes, block_hashes[positions], side)
                for side in ("left", "right")
            )
            positions += block_start
            text_indices = words.owners(positions)
            is_candidate = (low < high) & (
                positions + length <= words.firsts[text_indices + 1]
            )
            for text_idx, word_idx, *bounds in (
                np.array([text_indices, positions, low, high]).T[is_candidate].tolist()
            ):
                window = words.normal[
                    words.offsets[word_idx] : words.offsets[word_idx + length]
                ]
                if window not in match_cache:
                    match_cache[window] = self._items_with(window, range(*bounds))
                if match_cache[window]:
                    yield text_idx, word_idx, word_idx + length, match_cache[window]

    def _items_with(self, window: bytes, entries: range) -> frozenset[str]:
        matches = (
            entry
            for entry in entries
            if self.normal[self.starts[entry] : self.ends[entry]] == window
        )
        return frozenset(self.item_ids[self.items[entry]] for entry in matches)


def _top_bits(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(65 - len(table).bit_length())).view(np.int64)


def _compute_overlaps(
    texts: list[bytes], earlier: list[dict | None], windows: _WindowSet
) -> list[tuple]:
    """Return one `_OVERLAP` per text, merged with the `earlier` results from previous benchmark chunks."""
    words = _Words.of(texts)
    bounds = words.firsts.tolist()
    is_hit = np.zeros(bounds[-1], bool)
    item_sets = [set() for _ in texts]
    for text_idx, first_word, end_word, item_ids in windows.occurrences(words):
        is_hit[first_word:end_word] = True
        item_sets[text_idx].add(item_ids)

    overlaps = []
    for text, prev_overlap, matched_id_sets, first_word, end_word in zip(
        texts, earlier, item_sets, bounds, bounds[1:]
    ):
        hit_mask = is_hit[first_word:end_word]
        for passage in prev_overlap["passages"] if prev_overlap else ():
            hit_mask[passage["first_word"] : passage["end_word"]] = True
        item_ids = sorted(
            set(prev_overlap["item_ids"] if prev_overlap else ()).union(
                *matched_id_sets
            )
        )
        passages = (
            _extract_matched_passages(text, words, first_word, hit_mask)
            if item_ids
            else []
        )
        overlaps.append(
            (end_word - first_word, np.count_nonzero(hit_mask), item_ids, passages)
        )
    return overlaps


def _extract_matched_passages(
    text: bytes, words: _Words, first_word: int, hit_mask: np.ndarray
) -> list[tuple]:
    """Return the spans of consecutive matched words in `text`, which starts at index `first_word` in `words`."""
    start_words, end_words = (
        np.flatnonzero(np.diff(hit_mask, prepend=False, append=False)).reshape(-1, 2).T
    )
    last_words = first_word + end_words - 1
    start_bytes = words.origins[first_word + start_words]
    end_bytes = (
        words.origins[last_words]
        + words.offsets[last_words + 1]
        - words.offsets[last_words]
        - 1
    )
    # Convert byte offsets to code point offsets by subtracting the preceding UTF-8 continuation bytes.
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 2)
    starts, ends = (
        offsets - np.searchsorted(continuation_offsets, offsets)
        for offsets in (start_bytes, end_bytes)
    )
    return list(
        zip(starts.tolist(), ends.tolist(), start_words.tolist(), end_words.tolist())
    )
